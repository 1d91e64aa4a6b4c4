"""Type 2 slowly changing dimension (SCD2) histories.

A version is valid from `valid_from` (inclusive) to `valid_to` (exclusive). The current version has
a null `valid_to` and `is_current` set. Only a change in a *tracked* column, compared null-safely,
opens a new version. Other changes are discarded, and a key missing from later loads stays current.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.functions.text import sql_literal, quote_identifier

VALIDITY_COLUMNS = ("valid_from", "valid_to", "is_current")


def get_current_versions(history: DataFrame) -> DataFrame:
    return history.filter("is_current")


def with_validity_columns(df: DataFrame, day: date | str) -> DataFrame:
    """Mark rows as current versions valid from `day`, which is a date or a date column's name."""
    valid_from = F.col(day) if isinstance(day, str) else F.lit(day)
    return df.withColumns(
        {
            "valid_from": valid_from,
            "valid_to": F.lit(None).cast("date"),
            "is_current": F.lit(True),
        }
    )


def build_history(
    snapshots: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    day: str = "load_date",
) -> DataFrame:
    """Build the full history in a single pass, equivalent to applying every load in order.

    `snapshots` has one row per key and day, so a key's window is bounded by the number of days.
    """
    window = Window.partitionBy(key).orderBy(day)
    tracked_values = F.struct(*tracked_columns)
    flagged = snapshots.withColumn(
        "_repeats", F.lag(tracked_values).over(window).eqNullSafe(tracked_values)
    )
    return (
        flagged.filter("NOT _repeats")
        .drop("_repeats")
        .withColumns({"valid_from": F.col(day), "valid_to": F.lead(day).over(window)})
        .withColumn("is_current", F.isnull("valid_to"))
    )


def classify_changes(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    how: str = "full",
) -> DataFrame:
    """Compare a batch that has one row per key with the current versions.

    `action` is 'insert', 'absent', 'replace' or 'unchanged'; `changed_columns` lists the tracked
    columns that caused a 'replace'. The current and incoming rows are in the `stored` and `offered`
    structs. When `how` is 'right', keys absent from the batch are omitted.
    """
    current = get_current_versions(history).select(key, F.struct("*").alias("stored"))
    incoming = batch.select(key, F.struct("*").alias("offered"))
    diff_exprs = ", ".join(
        f"if(stored.{quote_identifier(c)} <=> offered.{quote_identifier(c)}, NULL, {sql_literal(c)})"
        for c in tracked_columns
    )
    compared = current.join(incoming, key, how).selectExpr(
        "*",
        f"""CASE WHEN stored IS NOT NULL AND offered IS NOT NULL
            THEN nullif(concat_ws(',', {diff_exprs}), '') END AS changed_columns""",
    )
    return compared.selectExpr(
        quote_identifier(key),
        """CASE WHEN stored IS NULL THEN 'insert'
                WHEN offered IS NULL THEN 'absent'
                WHEN changed_columns IS NULL THEN 'unchanged'
                ELSE 'replace' END AS action""",
        "changed_columns",
        "stored",
        "offered",
    )


def compute_scd2_changes(
    history: DataFrame,
    batch: DataFrame,
    key: str,
    tracked_columns: Sequence[str],
    day: date,
) -> DataFrame:
    """Return the versions that a batch closes and opens on `day`.

    The result has the history's columns. Those missing from the batch, such as the id, are null in
    new versions. A second change on the same day leaves a zero-length version.
    """
    effective_date = f"DATE '{day}'"
    close_values = {"valid_to": effective_date, "is_current": "false"}
    open_values = {
        column: f"offered.{quote_identifier(column)}" for column in batch.columns
    }
    open_values |= {
        "valid_from": effective_date,
        "valid_to": "NULL",
        "is_current": "true",
    }
    # Keep the key outside the structs so Spark knows the changes are still partitioned by it.
    non_key_columns = [column for column in history.columns if column != key]
    closed_exprs = [
        f"{close_values.get(c, f'stored.{quote_identifier(c)}')} AS {quote_identifier(c)}"
        for c in non_key_columns
    ]
    opened_exprs = [
        f"{open_values.get(c, 'NULL')} AS {quote_identifier(c)}"
        for c in non_key_columns
    ]
    versions_expr = f"inline(array(struct({', '.join(closed_exprs)}), struct({', '.join(opened_exprs)})))"
    return (
        classify_changes(history, batch, key, tracked_columns, "right")
        .filter("action != 'unchanged'")
        .selectExpr(quote_identifier(key), versions_expr)
        .filter("valid_from IS NOT NULL")
        .selectExpr(*map(quote_identifier, history.columns))
    )


def with_version_numbers(
    history: DataFrame, key: str, column: str = "version_num"
) -> DataFrame:
    """Number each key's versions from 1. The current one is last, even after a same-day change."""
    window = Window.partitionBy(key).orderBy("valid_from", F.asc_nulls_last("valid_to"))
    return history.withColumn(column, F.row_number().over(window))
