"""Attach per-key aggregates to every row, for keys that are mostly unique but sometimes skewed.

Joining an aggregate back to its rows computes them twice and, with mostly unique keys, also
shuffles them twice. A window needs one pass and one shuffle, but sends all rows of a key to one
task. Hot keys found by sampling are therefore salted in the window, and only those are aggregated
and joined back. The sample only determines which path a key takes, never its result.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.llm.tables import checkpoint

# Bounds both broadcasts, and leaves no unsalted key with much over 1 / MOST_HOT_KEYS of the rows.
MOST_HOT_KEYS = 100_000
SAMPLED_ONE_IN = 128
HOT_FROM = 4


def hot_keys(
    docs: DataFrame, extract_rows: Callable[[DataFrame], DataFrame], key: str
) -> DataFrame:
    """Return up to `MOST_HOT_KEYS` of the most frequent keys in the rows of a document sample."""
    sample_df = extract_rows(
        docs.filter(F.pmod(F.xxhash64("doc_id"), SAMPLED_ONE_IN) == 0)
    )
    frequent_keys = sample_df.groupBy(key).count().filter(F.col("count") >= HOT_FROM)
    return frequent_keys.orderBy(F.desc("count"), key).limit(MOST_HOT_KEYS)


def find_rows_with_shared_key(
    docs: DataFrame,
    extract_rows: Callable[[DataFrame], DataFrame],
    key: str,
    **aggregates: Column,
) -> DataFrame:
    """Return the rows of `extract_rows(docs)` whose `key` occurs more than once.

    Adds `holders`, the key's row count, and the `aggregates` over all of its rows. The key must be
    a non-null long. Both documents and rows must have a `doc_id`. Empty input gives empty output.
    """
    hot_keys_df = checkpoint(hot_keys(docs, extract_rows, key), "hot-keys")
    flagged_df = extract_rows(docs).join(
        F.broadcast(hot_keys_df.selectExpr(key, "true AS hot")), key, "left"
    )

    window = Window.partitionBy("lane")
    salted_df = flagged_df.withColumn(
        "lane", F.expr(f"if(hot, xxhash64({key}, doc_id), {key})")
    )
    shared_df = salted_df.withColumn("holders", F.count("*").over(window)).filter(
        "hot OR holders > 1"
    )
    shared_df = shared_df.withColumns(
        {name: agg.over(window) for name, agg in aggregates.items()}
    )
    shared_df = checkpoint(shared_df.drop("lane"), "shared-keys")

    hot_rows_df = shared_df.filter("hot").drop("holders", *aggregates)
    aggregates = {"holders": F.count("*"), **aggregates}
    agg_struct = F.struct(*(agg.alias(name) for name, agg in aggregates.items())).alias(
        "whole"
    )
    hot_totals_df = checkpoint(hot_rows_df.groupBy(key).agg(agg_struct), "hot-totals")
    # Hot and non-hot keys both go through this join, so consumers scan the checkpoint only once.
    shared_df = shared_df.join(F.broadcast(hot_totals_df), key, "left")
    shared_df = shared_df.withColumns(
        {name: F.expr(f"if(hot, whole.{name}, {name})") for name in aggregates}
    )
    return shared_df.filter("holders > 1").drop("hot", "whole")
