"""Map bachelor program and specialization names to their canonical spellings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.operators.fuzzy import FuzzySearch, apply_spelling_map, spelling_map
from matricula.operators.graph import find_chain_roots
from matricula.operators.ids import get_max_id, assign_surrogate_ids
from matricula.operators.joins import lookup_join, anti_join
from matricula.operators.rare_grams import GramFilter
from matricula.operators.spelling_index import (
    build_initial_spelling_map,
    build_index_entries,
    update_spelling_map,
)
from matricula.scratch import materialize
from matricula.session import run_concurrently
from matricula.sources.warehouse import Warehouse

SPELLING_TABLE = "bak/spelling_map"
INDEX_TABLE = "bak/spelling_index"
GRAM_TABLE = "bak/spelling_grams"
SPELLING_FIELDS = ("program", "specialization")
# Minimum similarity for two values to be treated as spellings of the same name.
NAME_CUTOFF = 0.88


def rebuild_spellings(warehouse: Warehouse, program_uses: DataFrame) -> DataFrame:
    """Rebuild the full spelling map from `dimensions.program_uses` and overwrite the stored one."""
    spellings = spelling_map(_count_value_usage(program_uses), NAME_CUTOFF)
    return warehouse.table(SPELLING_TABLE).replace(spellings)


def update_spellings(
    warehouse: Warehouse,
    program_uses: DataFrame,
    progress: Mapping[str, int] | None = None,
) -> None:
    """Incrementally update the stored map to match `rebuild_spellings`, plus a `similarity` column.

    Only new spellings are fuzzy-matched, and only changed rows are written.
    """
    table = warehouse.table(SPELLING_TABLE)
    key = ["field", "value"]
    usage_counts, existing_map = (
        _count_value_usage(program_uses),
        table.read_if_exists(),
    )
    if existing_map is None or "similarity" not in existing_map.columns:
        jobs = [
            lambda: table.replace(
                build_initial_spelling_map(usage_counts, NAME_CUTOFF), progress=progress
            )
        ]
        run_concurrently(
            warehouse.spark, [*jobs, lambda: _update_index(warehouse, usage_counts)]
        )
        return
    usage_counts = materialize(usage_counts, "value-uses")
    updated_map = update_spelling_map(
        existing_map, usage_counts, _update_index(warehouse, usage_counts), NAME_CUTOFF
    )
    changed_rows = anti_join(updated_map, existing_map, existing_map.columns)
    table.upsert(
        changed_rows,
        key,
        clearing=anti_join(existing_map, usage_counts, key),
        progress=progress,
    )


def _count_value_usage(program_uses: DataFrame) -> DataFrame:
    return (
        program_uses.unpivot("uses", list(SPELLING_FIELDS), "field", "value")
        .groupBy("field", "value")
        .agg(F.sum("uses").alias("uses"))
        .filter("value IS NOT NULL AND uses > 0")
    )


def _update_index(warehouse: Warehouse, usage_counts: DataFrame) -> DataFrame:
    """Append new values to the stored index and return the full index.

    An n-gram's frequency is frozen at the load in which it first appears. This keeps the n-gram
    order of each stored spelling stable, so existing index entries remain valid.
    """
    index_table = warehouse.table(INDEX_TABLE)
    gram_table = warehouse.table(GRAM_TABLE)
    existing_index = index_table.read_if_exists()
    texts = usage_counts.selectExpr("field", "value AS text")
    if existing_index is not None:
        texts = anti_join(texts, existing_index, texts.columns)
    search = FuzzySearch.among(
        assign_surrogate_ids(
            texts, "id", texts.columns, get_max_id(existing_index, "id")
        ),
        NAME_CUTOFF,
    )
    if existing_index is None or search.count:
        gram_frequencies = GramFilter(NAME_CUTOFF).frequencies(search.rows)
        existing_grams = gram_table.read_if_exists()
        gram_table.append(
            gram_frequencies
            if existing_grams is None
            else anti_join(gram_frequencies, existing_grams, ["key"])
        )
        index_table.append(build_index_entries(search, gram_table.read()))
    return index_table.read()


def respelled(df: DataFrame, spellings: DataFrame) -> DataFrame:
    return apply_spelling_map(df, spellings, *SPELLING_FIELDS)


def resolve_spelling_chains(spellings: DataFrame) -> DataFrame:
    """Resolve corrections transitively, so that a typo of a typo maps to the canonical name.

    Returns each value's `root`, the `hops` to it, and the total usage count for that root.
    """
    nodes = spellings.selectExpr(
        "*",
        "struct(field, value) AS node",
        "struct(field, canonical AS value) AS parent",
    )
    roots = find_chain_roots(
        nodes.filter("canonical != value").select("node", "parent")
    )
    resolved = lookup_join(nodes, roots, ["node"]).selectExpr(
        "field",
        "value",
        "coalesce(root.value, value) AS root",
        "coalesce(hops, 0) AS hops",
        "uses",
    )
    totals = resolved.groupBy("field", "root").agg(F.sum("uses").alias("root_uses"))
    return lookup_join(resolved.drop("uses"), totals, ["field", "root"])
