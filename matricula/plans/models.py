"""Two small models for the admissions offices, trained with Spark ML.

Both use feature hashing to encode contract tokens such as 'city=…' as a fixed-size
vector, so null and unseen values need no special handling and no vocabulary has to be collected.
"""

import logging
from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import sql_literal
from matricula.operators.dedup import union_tables
from matricula.plans.master.measures import IS_PAID
from matricula.scratch import materialize

log = logging.getLogger(__name__)

_NUM_HASHED_FEATURES = 2**15
_CONVERGENCE_PARAMS = {"maxIter": 20, "tol": 1e-4}

# Amounts are binned on a log2 scale. Percentages and exam scores use bins of width ten.
_PAYMENT_FEATURES = {
    "state": "is_active",
    "method": "lower(payment_method)",
    "files": "has_files",
    "errors": "has_errors",
    "discount": "floor(discount_percent / 10)",
    "cost": "floor(log2(semester_cost))",
    "sum": "floor(log2(total_sum))",
}
_TOTAL_FEATURES = {
    "program": "program",
    "field": "specialization",
    "city": "city",
    "intake": "admission_plan",
    "waiver": "lower(bvi)",
    "points": "floor(ege / 10)",
    "bonus": "individual_achievements",
}


def _with_features(df: DataFrame, features: Mapping[str, str]) -> DataFrame:
    tokens = ", ".join(
        f"concat_ws('=', {sql_literal(name)}, string({expr}))"
        for name, expr in features.items()
    )
    hasher = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.transform(df.selectExpr("*", f"array({tokens}) AS tokens"))


def train_payment_model(contracts: DataFrame, path: str) -> None:
    """Train a paid/unpaid classifier on typed master contracts and save it to `path`."""
    labelled_df = contracts.selectExpr("*", f"double({IS_PAID}) AS label").filter(
        "label IS NOT NULL"
    )
    # Add one all-null example per class so the model is defined even if a class is missing.
    prior_df = contracts.sparkSession.sql("SELECT explode(array(0D, 1D)) AS label")
    training_df = _with_features(
        union_tables([labelled_df, prior_df]), _PAYMENT_FEATURES
    )
    estimator = LogisticRegression(
        regParam=0.01, standardization=False, **_CONVERGENCE_PARAMS
    )
    estimator.fit(
        materialize(training_df.select("features", "label"), "examples")
    ).save(path)


def predict_payment_probabilities(contracts: DataFrame, path: str) -> DataFrame:
    """Return (code, paid, probability) for typed master contracts using the model at `path`."""
    model = LogisticRegressionModel.load(path)
    predictions_df = model.transform(_with_features(contracts, _PAYMENT_FEATURES))
    probability = vector_to_array(F.col("probability"))[1]
    return predictions_df.select(
        "code", F.expr(IS_PAID).alias("paid"), probability.alias("probability")
    )


def compute_roc_auc(predictions_df: DataFrame) -> float:
    """Return the area under the ROC curve for contracts with a known outcome."""
    labelled_df = predictions_df.selectExpr(
        "double(paid) AS label", "probability"
    ).dropna()
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(
        labelled_df
    )
    log.info("Payment model: area under the curve %.3f", auc)
    return auc


def train_total_model(contracts: DataFrame, path: str) -> None:
    """Train a regression model for typed bachelor contract totals and save it to `path`.

    Discounts are multiplicative, so the model is linear in asinh(total). This approximates the
    logarithm up to a constant, but is also defined for zero and negative totals.
    Totals far outside the typical range are clipped so that outliers do not skew the model
    that is meant to detect them.
    """
    labelled_df = contracts.filter("total IS NOT NULL").selectExpr(
        "*", "asinh(total) AS label"
    )
    percentiles = labelled_df.agg(F.percentile_approx("label", [0.05, 0.95])).first()[0]
    if percentiles is None:
        labelled_df = union_tables(
            [labelled_df, contracts.sparkSession.sql("SELECT 0D AS label")]
        )
    low, high = percentiles or (0.0, 0.0)
    margin = (high - low) / 2
    clipped_label = F.least(
        F.greatest("label", F.lit(low - margin)), F.lit(high + margin)
    )
    training_df = _with_features(labelled_df, _TOTAL_FEATURES).select(
        "features", clipped_label.alias("label")
    )
    estimator = LinearRegression(regParam=0.001, solver="l-bfgs", **_CONVERGENCE_PARAMS)
    estimator.fit(materialize(training_df, "examples")).save(path)


def predict_totals(contracts: DataFrame, path: str) -> DataFrame:
    """(dogovor, total, estimate) for typed bachelor contracts, by the model stored at `path`."""
    predictions_df = LinearRegressionModel.load(path).transform(
        _with_features(contracts, _TOTAL_FEATURES)
    )
    return predictions_df.selectExpr("dogovor", "total", "sinh(prediction) AS estimate")


def compute_mean_absolute_errors(
    predictions_df: DataFrame, training_df: DataFrame
) -> tuple[float | None, float | None]:
    """Return the MAE of the model and of a baseline that always predicts the training median."""
    median = training_df.agg(F.percentile_approx("total", 0.5)).first()[0] or 0
    model_mae, baseline_mae = predictions_df.selectExpr(
        "avg(abs(double(total) - estimate))", f"avg(abs(double(total) - {median}))"
    ).first()
    log.info(
        "Total model: mean absolute error %s, against %s for the median",
        model_mae,
        baseline_mae,
    )
    return model_mae, baseline_mae
