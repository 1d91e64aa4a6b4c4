"""Incrementally load the bachelor program dimension from usage counts of uncorrected names.

A changed row decrements the count of its old program and increments that of its new one. The
spelling map is updated from the counts, and only programs whose count or spelling changed are
refreshed in the dimension. After a large batch, a full recount and refresh is cheaper.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.operators.bloom import bloom_semi_join
from matricula.operators.dedup import union_tables
from matricula.operators.joins import anti_join
from matricula.plans.bachelor import dimensions
from matricula.plans.bachelor.dimensions import PROGRAM_KEY
from matricula.plans.bachelor.spelling import (
    SPELLING_FIELDS,
    SPELLING_TABLE,
    update_spellings,
)
from matricula.plans.bachelor.typed import RECORD_TABLES
from matricula.plans.changes import Changes, get_pending_changes, get_watermarks
from matricula.scratch import materialize
from matricula.sources.warehouse import Warehouse

USAGE_COUNTS_TABLE = "bak/program_uses"


def load_programs(warehouse: Warehouse, day: date) -> None:
    usage_table = warehouse.table(USAGE_COUNTS_TABLE)
    spelling_table = warehouse.table(SPELLING_TABLE)
    _update_usage_counts(warehouse)
    (usage_changes,) = get_pending_changes(spelling_table, [usage_table])
    if usage_changes.fresh:
        update_spellings(warehouse, usage_table.read(), get_watermarks([usage_changes]))
    changes = get_pending_changes(
        warehouse.table(dimensions.PROGRAMS.table), [usage_table, spelling_table]
    )
    if any(change_set.fresh for change_set in changes):
        members = dimensions.programs(
            _get_affected_rows(*changes).filter("uses > 0"), spelling_table.read()
        )
        dimensions.PROGRAMS.refresh(warehouse, members, day, get_watermarks(changes))


def _update_usage_counts(warehouse: Warehouse) -> None:
    usage_table = warehouse.table(USAGE_COUNTS_TABLE)
    changes = get_pending_changes(
        usage_table, (warehouse.table(spec.table) for spec in RECORD_TABLES)
    )
    if not any(change_set.fresh for change_set in changes):
        return

    def sum_usage(*dfs: DataFrame) -> DataFrame:
        return union_tables(dfs).groupBy(*PROGRAM_KEY).agg(F.sum("uses").alias("uses"))

    def to_usage_deltas(df: DataFrame, sign: int) -> DataFrame:
        return df.selectExpr(*PROGRAM_KEY, f"{sign} AS uses")

    if any(change_set.is_whole or change_set.is_large for change_set in changes):
        full_counts = sum_usage(
            *(to_usage_deltas(change_set.source.read(), 1) for change_set in changes)
        )
        usage_table.replace(full_counts, progress=get_watermarks(changes))
        return
    decrements = (
        to_usage_deltas(change_set.displaced(spec.key), -1)
        for change_set, spec in zip(changes, RECORD_TABLES)
    )
    deltas = sum_usage(
        *decrements, *(to_usage_deltas(change_set.rows, 1) for change_set in changes)
    ).filter("uses != 0")
    if (deltas := materialize(deltas, "moves")).isEmpty():
        usage_table.note(get_watermarks(changes))
    else:
        updated_counts = sum_usage(
            usage_table.read(deltas.select(*PROGRAM_KEY)), deltas
        )
        usage_table.upsert(
            updated_counts, PROGRAM_KEY, progress=get_watermarks(changes)
        )


def _get_affected_rows(usage_changes: Changes, spelling_changes: Changes) -> DataFrame:
    """Return the usage count rows whose count or canonical spelling has changed."""
    usage_counts = usage_changes.source.read()
    if usage_changes.is_whole or spelling_changes.is_whole:
        return usage_counts
    previous_mappings = spelling_changes.displaced(["field", "value"])
    changed_mappings = anti_join(
        previous_mappings, spelling_changes.rows, ["field", "value", "canonical"]
    )
    changed_mappings = materialize(changed_mappings, "corrections")
    affected_dfs = [usage_changes.rows]
    for field in SPELLING_FIELDS:
        names = changed_mappings.filter(F.col("field") == field).select(
            F.col("value").alias(field)
        )
        affected_dfs.append(bloom_semi_join(usage_counts, names, [field]))
    return union_tables(affected_dfs)
