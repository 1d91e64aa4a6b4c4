"""Incremental updates to a spelling map as its vocabulary changes, using a fingerprint index.

The index has one immutable row for each spelling ever seen. New spellings probe it both to find
their own closest match and to replace that of an existing spelling. Two existing spellings are
compared again only when the closest match of one of them is no longer in use.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.operators.bloom import BloomFilter, bloom_semi_join
from matricula.operators.dedup import keep_last, union_tables
from matricula.operators.fuzzy import (
    AT_CUTOFF,
    MATCH_TIERS,
    FuzzySearch,
    explode_fingerprint_keys,
    with_canonical,
)
from matricula.operators.joins import TILE_ROWS, lookup_join
from matricula.operators.rare_grams import GRAM_FIELDS, GramFilter

_TEXT_KEY = ("field", "text")


def build_index_entries(search: FuzzySearch, frequencies: DataFrame) -> DataFrame:
    """Build index rows for a search's texts: `id`, `field`, `text` and keys for each match tier.

    `frequencies` must match the gram frequencies used for the existing rows of the index.
    """
    texts = search.rows.select("id", "field", "text")
    prefixes = GramFilter(search.cutoff).prefixes(texts, frequencies)
    grams = prefixes.groupBy("id").agg(
        F.collect_list(F.struct("key", *GRAM_FIELDS)).alias("grams")
    )
    repartitioned = texts.join(grams, "id", "left").repartition(search.tasks, "id")
    return repartitioned.withColumns(
        {tier: search.fingerprints(tier) for tier in MATCH_TIERS}
    )


def build_initial_spelling_map(usage_counts: DataFrame, cutoff: float) -> DataFrame:
    """Build a `spelling_map` with each closest match's `similarity`, for `update_spelling_map`."""
    search = FuzzySearch.among(usage_counts.withColumnRenamed("value", "text"), cutoff)
    return with_canonical(search.closest(), search.rows)


def update_spelling_map(
    previous_map: DataFrame,
    usage_counts: DataFrame,
    index: DataFrame,
    cutoff: float,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Incrementally update `previous_map` to equal `build_initial_spelling_map` of `usage_counts`.

    `index` must contain the `build_index_entries` rows for all values in `usage_counts`.
    """
    active_values = usage_counts.selectExpr(
        "field", "value AS closest", "true AS is_used"
    )
    valid_matches = lookup_join(
        previous_map, active_values, ["field", "closest"]
    ).filter("is_used OR closest IS NULL")
    previous_matches = valid_matches.selectExpr(
        "field", "value AS text", "struct(similarity, closest) AS held"
    )
    texts = lookup_join(
        usage_counts.withColumnRenamed("value", "text"),
        index.select("id", *_TEXT_KEY),
        _TEXT_KEY,
    )
    search = _IndexedSearch.among(
        lookup_join(texts, previous_matches, _TEXT_KEY), cutoff, tile_rows, index=index
    )
    matches = (
        search.closest() if search.newcomers else search.rows.select("*", "held.*")
    )
    return with_canonical(matches, search.rows)


@dataclass(frozen=True)
class _IndexedSearch(FuzzySearch):
    """A fuzzy search over stored index keys.

    When set, `held` is a row's previously computed best match among all rows with `held` set.
    """

    index: DataFrame

    @cached_property
    def newcomers(self) -> int:
        return self.rows.filter("held IS NULL").count()

    def _is_crowded(self) -> bool:
        return self.newcomers * self.count > self.tile_rows**2 and super()._is_crowded()

    def _sides(self, tier: str) -> Iterator[tuple[DataFrame, DataFrame]]:
        keys = _get_index_keys(self.index, tier)
        if self.count > self.tile_rows:
            probe_entries = bloom_semi_join(
                self.index, self.rows.filter("held IS NULL"), ["id"]
            )
            bloom_filter = BloomFilter.of(_get_index_keys(probe_entries, tier), ["key"])
            keys = self._shared(bloom_filter.possible(keys))
        yield self._of(keys, "is_value AND held IS NULL"), self._of(
            keys, "is_candidate"
        )
        yield self._of(keys, "is_value AND held IS NOT NULL"), self._of(
            keys, "held IS NULL"
        )

    def _best_of(self, pairs: DataFrame) -> DataFrame:
        """Return each value's best match, scoring only pairs that could tie or beat its last one."""
        previous_matches = self.rows.filter(
            "is_value AND held.closest IS NOT NULL"
        ).select("id", "held.*")
        candidate_pairs = lookup_join(pairs, previous_matches, ["id"]).filter(
            "ceiling >= zeroifnull(similarity)"
        )
        new_matches = super()._best_of(candidate_pairs.select(*pairs.columns))
        return keep_last(
            union_tables([previous_matches, new_matches]),
            ["id"],
            ["similarity", "closest"],
        )


def _get_index_keys(index: DataFrame, tier: str) -> DataFrame:
    keys = explode_fingerprint_keys(index.withColumn("found", F.col(tier)))
    if tier != AT_CUTOFF:
        return keys
    return union_tables(
        [keys, index.selectExpr("id", "length(text) AS length", "inline(grams)")]
    )
