"""Models trained on the earlier part of the season and evaluated on the later part."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.plans import models
from matricula.plans.bachelor import typed as bachelor
from matricula.plans.master import typed as master
from matricula.queries.season import MID_SEASON, loaded_through_condition
from matricula.sources.exports import BAK_CONTRACTS, MAG_CONTRACTS
from matricula.sources.warehouse import Warehouse

_LAST_TRAINING_LOAD = date(2025, 7, 21)


def payment_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the payment probability of each master contract first loaded after mid-season."""
    warehouse = Warehouse.temporary(spark)
    contracts = master.CONTRACTS.upsert_loads(
        warehouse, MAG_CONTRACTS.read(spark, data_dir)
    )
    is_training_row = F.col("created_on") <= MID_SEASON
    model_path = f"{warehouse.root}/models/payment"
    models.train_payment_model(contracts.filter(is_training_row), model_path)
    probabilities = models.predict_payment_probabilities(
        contracts.filter(~is_training_row), model_path
    )
    models.compute_roc_auc(probabilities)
    return probabilities


def contract_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict totals for bachelor contracts loaded after the training cutoff or missing a total."""
    warehouse = Warehouse.temporary(spark)
    contracts = bachelor.CONTRACTS.rebuild(
        warehouse, BAK_CONTRACTS.read(spark, data_dir)
    )
    is_training_row = F.expr(
        f"{loaded_through_condition(_LAST_TRAINING_LOAD)} AND total IS NOT NULL"
    )
    model_path = f"{warehouse.root}/models/total"
    models.train_total_model(contracts.filter(is_training_row), model_path)
    predictions = models.predict_totals(contracts.filter(~is_training_row), model_path)
    models.compute_mean_absolute_errors(predictions, contracts.filter(is_training_row))
    return predictions
