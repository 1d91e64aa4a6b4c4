"""Attribute document removals to each filter in a chain, for every possible filter order.

Filters are evaluated once per document. Before the shuffle, the corpus is pre-aggregated to one
count per group and combination of failed filters. These counts give the removals of every
coalition (subset) of filters. A step's removals are the difference between two coalitions, and a
filter's order-independent contribution is its Shapley value.
"""

import json
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import permutations
from math import factorial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.shapley import shapley_weights
from matricula.llm.tables import checkpoint, packed, unpack_row

# The number of coalitions doubles with each filter.
MAX_FILTERS = 12

_STEPS_SCHEMA = "array<struct<filter_order: string, step: int, filter: string, player: int, earlier: int>>"


def evaluate_filters(
    docs_df: DataFrame, conditions: Sequence[Column], keep: Sequence[str] = ()
) -> DataFrame:
    """Return each row's `doc_id`, the columns in `keep`, and a `failed` bitmask of the filters.

    Bit n is set if condition n is true; a null condition passes. One extra bit flags exact
    duplicates: a row with a smaller id has the same text, whether or not that row fails a filter.

    Null text is treated as empty. Rows with a null id are excluded from duplicate detection, and
    rows with the same id and text are not duplicates of each other. Texts of any length are read
    once, and their digests are shuffled in their place.
    """
    failure_bits = (
        F.coalesce(c, F.lit(False)).cast("int") * (1 << n)
        for n, c in enumerate(conditions)
    )
    evaluated_df = docs_df.select(
        F.struct("doc_id", *keep).alias("row"),
        F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest"),
        sum(failure_bits, F.lit(0)).alias("failed"),
    )
    evaluated_df = checkpoint(evaluated_df, "judged").withColumn(
        "doc_id", F.col("row.doc_id")
    )
    # Include doc_id in the join key so that a heavily duplicated text does not skew the join.
    originals_df = evaluated_df.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    flagged_df = evaluated_df.join(
        originals_df.withColumn("original", F.lit(True)), originals_df.columns, "left"
    )
    is_duplicate = F.expr("int(original IS NULL AND doc_id IS NOT NULL)")
    return unpack_row(
        flagged_df, failed=F.col("failed") + is_duplicate * (1 << len(conditions))
    )


def count_coalition_removals(
    evaluated_df: DataFrame,
    num_filters: int,
    group_col: Column,
    tracked_conditions: Sequence[Column] = (),
) -> DataFrame:
    """Count the `documents` in each group (`part`) and the `removals` of each filter coalition.

    `removals[c][0]` counts the rows whose `failed` bitmask shares a bit with c. The remaining
    entries count how many of those rows satisfy each of the `tracked_conditions`.
    """
    flags = F.array(F.lit(True), *tracked_conditions)
    packed_df = packed(
        evaluated_df, part=group_col, failed=F.zeroifnull("failed"), flags=flags
    )
    metric_indices = range(len(tracked_conditions) + 1)
    counts = F.array(*(F.count_if(F.col("flags")[n]) for n in metric_indices)).alias(
        "counts"
    )
    patterns_df = packed_df.groupBy("part", "failed").agg(counts)
    # The collected list is bounded: a group has at most one failure pattern per coalition.
    grouped_df = patterns_df.groupBy("part").agg(
        F.expr("sum(counts[0]) AS documents"),
        F.expr("collect_list(struct(failed, counts)) AS patterns"),
    )
    removals_sql = f"""transform(sequence(0, {(1 << num_filters) - 1}), coalition -> aggregate(
        filter(patterns, pattern -> (pattern.failed & coalition) != 0),
        array_repeat(0L, {len(metric_indices)}),
        (sums, pattern) -> zip_with(sums, pattern.counts, (so_far, more) -> so_far + more)))"""
    return grouped_df.selectExpr("part", "documents", f"{removals_sql} AS removals")


def audit_filters(
    evaluated_df: DataFrame,
    filter_names: Sequence[str],
    group_col: Column,
    loss_conditions: Mapping[str, Column] | None = None,
    filter_orders: Iterable[Sequence[str]] | None = None,
    separator: str = "",
) -> DataFrame:
    """Return removal statistics for each group (`part`), filter order and step.

    `evaluated_df` must have the `failed` bitmask from `evaluate_filters`, and `filter_names` names
    its bits. `filter_orders` defaults to all permutations. Each output row has `filter_order`,
    `step` (1-based), the step's `filter`, and these document counts:

    - `kept`: remaining after the step;
    - `removed`: removed by the step;
    - `redundant`: fail this filter, but were removed by an earlier step;
    - `unique_fails`: fail only this filter;
    - one column per entry in `loss_conditions`: removed by the step and satisfy that condition.

    `shapley` is the filter's removals summed over all possible orders. This equals its Shapley
    value times the number of orders, so it is an integer. Null is a valid group, duplicate rows
    are each counted, other columns are ignored, and empty input returns no rows.
    """
    if not 1 <= len(set(filter_names)) == len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"Name from 1 to {MAX_FILTERS} different filters")
    loss_conditions, all_filters_mask = (
        loss_conditions or {},
        (1 << len(filter_names)) - 1,
    )
    steps = _iter_steps(
        list(filter_names), filter_orders or permutations(filter_names), separator
    )
    weights = [
        [int(w * factorial(len(filter_names))) for w in row]
        for row in shapley_weights(len(filter_names))
    ]
    shapley_sql = """transform(weights, own -> aggregate(
        zip_with(own, removals, (weight, gone) -> weight * gone[0]), 0L, (a, b) -> a + b))"""

    def marginal_removals(coalition: str, metric_index: int = 0) -> Column:
        with_filter = f"({coalition}) | (1 << player)"
        return F.expr(
            f"removals[{with_filter}][{metric_index}] - removals[{coalition}][{metric_index}]"
        )

    return (
        count_coalition_removals(
            evaluated_df, len(filter_names), group_col, list(loss_conditions.values())
        )
        .withColumn(
            "weights", F.from_json(F.lit(json.dumps(weights)), "array<array<long>>")
        )
        .withColumn("shares", F.expr(shapley_sql))
        .select(
            "*", F.inline(F.from_json(F.lit(json.dumps(list(steps))), _STEPS_SCHEMA))
        )
        .select(
            "part",
            "filter_order",
            "step",
            F.expr("documents - removals[earlier | (1 << player)][0]").alias("kept"),
            marginal_removals("earlier").alias("removed"),
            (marginal_removals("0") - marginal_removals("earlier")).alias("redundant"),
            marginal_removals(f"{all_filters_mask} ^ (1 << player)").alias(
                "unique_fails"
            ),
            *(
                marginal_removals("earlier", n).alias(name)
                for n, name in enumerate(loss_conditions, start=1)
            ),
            F.expr("shares[player]").alias("shapley"),
            "filter",
        )
    )


def _iter_steps(
    filter_names: list[str], filter_orders: Iterable[Sequence[str]], separator: str
) -> Iterator[dict]:
    """Yield each step of each order, with its filter's bit index and the `earlier` filters' mask."""
    for order in filter_orders:
        for step_index, name in enumerate(order):
            yield {
                "filter_order": separator.join(order),
                "step": step_index + 1,
                "filter": name,
                "player": filter_names.index(name),
                "earlier": sum(
                    1 << filter_names.index(earlier_name)
                    for earlier_name in set(order[:step_index])
                ),
            }
