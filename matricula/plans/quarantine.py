"""Quarantine rejected rows with a reason instead of failing the load."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.operators.joins import anti_join
from matricula.sources.warehouse import Table, Warehouse


def quarantine_of(warehouse: Warehouse, table: str) -> Table:
    return warehouse.table(f"quarantine/{table}")


def quarantine(
    warehouse: Warehouse,
    table: str,
    rows: DataFrame,
    reason: str | Column,
    key_columns: Sequence[str],
) -> None:
    """Quarantine rows rejected from `table`, skipping keys that are already quarantined."""
    if not warehouse.quarantines:
        return
    quarantine_table = quarantine_of(warehouse, table)
    existing_df = quarantine_table.read_if_exists()
    new_df = rows if existing_df is None else anti_join(rows, existing_df, key_columns)
    quarantine_table.append(new_df.withColumn("reason", F.lit(reason)))
