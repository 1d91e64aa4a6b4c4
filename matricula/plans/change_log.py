"""Log the dimension members and fact keys inserted, updated or versioned by each nightly load."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import concat_columns, sql_literal
from matricula.operators.dedup import union_tables
from matricula.operators.history import get_current_versions
from matricula.operators.joins import lookup_join
from matricula.plans.changes import Changes, get_pending_changes, get_watermarks
from matricula.plans.star import Dimension, Fact
from matricula.sources.warehouse import Table, Warehouse


def change_log(warehouse: Warehouse, feed: str) -> Table:
    """Return the feed's change log: (night, table_name, row_key, action, old_cells, new_cells).

    `old_cells` and `new_cells` hold '|'-delimited values: a dimension member's attributes, or a
    fact's subject columns followed by its tracked columns sorted by name. A table's initial load is
    the baseline and is not logged.
    """
    return warehouse.table(f"{feed}/change_log")


def log_changes(
    warehouse: Warehouse, day: date, feed: str, tables: Sequence[Dimension | Fact]
) -> None:
    """Append the tables' unlogged changes to the change log under the load date `day`."""
    log_table = change_log(warehouse, feed)
    changes = [
        (
            Changes.since(change_set.source, change_set.fresh[0])
            if change_set.is_whole
            else change_set
        )
        for change_set in get_pending_changes(
            log_table, (warehouse.table(spec.table) for spec in tables)
        )
    ]
    changed_tables = [pair for pair in zip(tables, changes) if pair[1].fresh]
    if changed_tables or not log_table.exists():
        entries = union_tables(
            _entries(*pair) for pair in changed_tables or [(tables[0], changes[0])]
        )
        log_table.append(
            entries.select(F.lit(day).alias("night"), "*"),
            progress=get_watermarks(changes),
        )


def _entries(spec: Dimension | Fact, change_set: Changes) -> DataFrame:
    if isinstance(spec, Fact):
        key = [spec.key]
        action = "version"
        value_columns = [*spec.subject, *sorted(spec.tracked)]
        old_rows, new_rows = map(
            get_current_versions, (change_set.displaced(key), change_set.rows)
        )
    else:
        key, action = spec.key, "update"
        old_rows = change_set.displaced(key)
        new_rows = change_set.rows
        value_columns = new_rows.drop(
            spec.id_column, key[0], "created_on", "updated_on"
        ).columns
    old_rows = old_rows.selectExpr(
        *key, f"{concat_columns(value_columns)} AS old_cells"
    )
    return lookup_join(new_rows, old_rows, key).selectExpr(
        f"{sql_literal(spec.table.rpartition('/')[2])} AS table_name",
        f"{key[0]} AS row_key",
        f"nvl2(old_cells, '{action}', 'insert') AS action",
        "old_cells",
        f"{concat_columns(value_columns)} AS new_cells",
    )
