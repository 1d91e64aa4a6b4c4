"""Row numbers and running totals that never process a large group in a single task."""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.functions.text import sql_literal_list
from matricula.operators.joins import lookup_join
from matricula.scratch import materialize


def with_row_number(
    df: DataFrame, group_by: Sequence[str], order: Sequence[str], column: str
) -> DataFrame:
    """Add a `row_number` within groups of any size. `order` must be unique within a group.

    Rows are range-partitioned, so a large group spans several partitions. Each partition numbers
    its own rows, offset by the group's row count in the preceding partitions.
    """
    partitioned = _range_partition(df, [*group_by, *order])
    offset_window = Window.partitionBy(*group_by).orderBy("_slice")
    offsets = (
        partitioned.groupBy(*group_by, "_slice")
        .agg(F.count("*").alias("_size"))
        .select(
            *group_by,
            "_slice",
            (F.sum("_size").over(offset_window) - F.col("_size")).alias("_offset"),
        )
    )
    local_row_number = F.row_number().over(
        Window.partitionBy(*group_by, "_slice").orderBy(*order)
    )
    numbered = lookup_join(
        partitioned.withColumn(column, local_row_number), offsets, [*group_by, "_slice"]
    )
    return numbered.withColumn(column, F.col(column) + F.col("_offset")).drop(
        "_slice", "_offset"
    )


def with_running_counts(
    df: DataFrame, order: Sequence[str], conditions: Mapping[str, str]
) -> DataFrame:
    """Add a running count of the rows that satisfy each named SQL condition.

    `order` must be unique. Each partition counts its own rows and adds the totals of the preceding
    partitions. The totals are collected to the driver, one row per shuffle partition.
    """
    partitioned = _range_partition(df, order)
    count_exprs = {
        name: F.count_if(F.expr(condition)) for name, condition in conditions.items()
    }
    totals = partitioned.groupBy("_slice").agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    totals = {row["_slice"]: row for row in totals.collect()}
    window = Window.partitionBy("_slice").orderBy(*order)

    def get_offset(name: str) -> Column:
        partition_counts = (
            totals[n][name] if n in totals else 0 for n in range(max(totals, default=0))
        )
        return F.expr(
            f"array({', '.join(map(str, accumulate(partition_counts, initial=0)))})[_slice]"
        )

    running_counts = {
        name: expr.over(window) + get_offset(name) for name, expr in count_exprs.items()
    }
    return partitioned.withColumns(running_counts).drop("_slice")


def _range_partition(df: DataFrame, order: Sequence[str]) -> DataFrame:
    partitioned = df.repartitionByRange(*order).withColumn(
        "_slice", F.spark_partition_id()
    )
    # Range boundaries vary between evaluations, so materialize to keep the partition ids stable.
    return materialize(partitioned, "slices")


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Collect a column's distinct dates, sorted. The list stays small whatever the table's size."""
    return sorted(df.agg(F.collect_set(column)).first()[0])


def date_array_sql(dates: Sequence[date]) -> str:
    """Format `dates` as a SQL array expression."""
    return f"CAST(array({sql_literal_list(map(str, dates))}) AS ARRAY<DATE>)"


def explode_as_of_dates(versions: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Explode each row into one per `as_of` date in `dates` within [`valid_from`, `valid_to`)."""
    in_interval = "d -> d >= valid_from AND (valid_to IS NULL OR d < valid_to)"
    return versions.selectExpr(
        "*", f"explode(filter({date_array_sql(dates)}, {in_interval})) AS as_of"
    )


def intervals_to_deltas(versions: DataFrame) -> DataFrame:
    """Convert each interval to deltas: a `sign` of +1 on its start `day` and -1 on its end day."""
    deltas = versions.selectExpr(
        "*", "stack(2, valid_from, 1, valid_to, -1) AS (day, sign)"
    )
    return deltas.filter("day IS NOT NULL").drop("valid_from", "valid_to")


def totals_as_of(
    deltas: DataFrame,
    group_by: Sequence[str],
    measures: Sequence[str],
    dates: Sequence[date],
) -> DataFrame:
    """Return each group's cumulative sums of `deltas` through each `as_of` date in `dates`.

    Deltas are aggregated by group and `day` first, so only the totals are exploded by date, never
    the input rows. A group has no rows before its first delta.
    """
    daily_deltas = deltas.groupBy(*group_by, "day").agg(
        *(F.sum(m).alias(m) for m in measures)
    )
    window = Window.partitionBy(*group_by).orderBy("day")
    validity = {"valid_from": F.col("day"), "valid_to": F.lead("day").over(window)}
    totals = daily_deltas.withColumns(
        {m: F.sum(m).over(window) for m in measures} | validity
    )
    return explode_as_of_dates(totals, dates).select("as_of", *group_by, *measures)
