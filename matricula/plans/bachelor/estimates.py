"""Approximate metrics from bounded-size sketches, for monitoring during the admissions season."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.operators.joins import with_key_in
from matricula.plans.bachelor import typed
from matricula.sources.warehouse import Warehouse

SKETCH_TABLE = "bak/applicant_sketches"
_SKETCH_KEY = ("program", "load_date")
# A theta sketch keeps the 2^13 smallest hashes: at most 64 kB, exact up to that many applicants,
# with about 1.1% error beyond. Unlike a HyperLogLog estimate, it does not depend on row order.
_SKETCH_LG_K = 13
# Quantiles have a relative rank error of at most 0.001.
_QUANTILE_ACCURACY = 1_000


def update_applicant_sketches(
    warehouse: Warehouse, raw_applications: DataFrame
) -> None:
    """Merge new rows into the sketch of each program and load date, without rereading old rows."""
    cleaned = typed.APPLICATIONS.clean(raw_applications)
    valid_applications = cleaned.dropna(subset=["program", "code_applicant"])
    # Hash the code first: sketches skip empty strings, but '' is a valid code.
    sketch = F.theta_sketch_agg(F.xxhash64("code_applicant"), _SKETCH_LG_K)
    sketches = valid_applications.groupBy(*_SKETCH_KEY).agg(sketch.alias("sketch"))
    table = warehouse.table(SKETCH_TABLE)
    if table.exists():
        combined = sketches.union(with_key_in(table.read(), sketches, _SKETCH_KEY))
        merged_sketch = F.theta_union_agg("sketch", _SKETCH_LG_K)
        sketches = combined.groupBy(*_SKETCH_KEY).agg(merged_sketch.alias("sketch"))
    table.upsert(sketches, _SKETCH_KEY)


def applicants_so_far(warehouse: Warehouse) -> DataFrame:
    """Estimate cumulative distinct applicants per program and load date from the sketches."""
    window = Window.partitionBy("program").orderBy("load_date")
    cumulative_sketch = F.theta_union_agg("sketch", _SKETCH_LG_K).over(window)
    estimate = F.theta_sketch_estimate(cumulative_sketch).alias("applicants_so_far")
    return warehouse.read(SKETCH_TABLE).select(*_SKETCH_KEY, estimate)


def score_quantiles(scores: DataFrame) -> DataFrame:
    """Return the approximate 10th, 50th and 90th percentiles of total points for each program."""
    quantiles = F.percentile_approx("rank2", [0.1, 0.5, 0.9], _QUANTILE_ACCURACY)
    return (
        scores.filter("rank2 IS NOT NULL")
        .groupBy("program")
        .agg(F.count("*").alias("scores"), quantiles.alias("at"))
        .selectExpr("program", "scores", "at[0] AS p10", "at[1] AS p50", "at[2] AS p90")
    )
