"""Surrogate id generation without a global sort."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_surrogate_ids(
    df: DataFrame, id_column: str, key: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign a unique id greater than `after` to each row without one. Ids are not consecutive.

    Each partition numbers its own rows. They are sorted by their unique `key` first, so a task
    retried after an executor loss assigns the same ids. Ids are stable once they are written.
    """
    id_expr = F.monotonically_increasing_id() + (after + 1)
    if id_column in df.columns:
        id_expr = F.coalesce(id_column, id_expr)
    other_columns = [column for column in df.columns if column != id_column]
    return df.sortWithinPartitions(*key).select(
        id_expr.alias(id_column), *other_columns
    )


def get_max_id(df: DataFrame | None, id_column: str) -> int:
    """Return the highest id assigned so far, or 0 if there is none."""
    return 0 if df is None else df.agg(F.max(id_column)).first()[0] or 0
