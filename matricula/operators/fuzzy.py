"""String similarity joins for fuzzy matching.

Candidate pairs come from an equi-join on blocking keys that similar texts are guaranteed to share:
fingerprints, and the rarest n-grams of longer texts. Cheap bounds in the join prune most of these
pairs, and only the rest are scored in Python. Candidate lists are never truncated, and no pair
that meets the cutoff is missed.
"""

from collections.abc import Iterator
from dataclasses import KW_ONLY, dataclass, replace
from functools import partial
from math import ceil, isqrt
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.functions.fingerprints import (
    UNMATCHED_PER_TYPO,
    cutoff_fingerprints,
    two_typo_fingerprints,
    typo_fingerprints,
)
from matricula.functions.masked_pairs import find_similar_pairs, max_short_text_length
from matricula.functions.similarity import (
    LONG_PAIR_THRESHOLD,
    select_best_candidates,
    similarity,
)
from matricula.operators.bloom import BloomFilter
from matricula.operators.dedup import union_tables
from matricula.operators.joins import TILE_ROWS, tiled_join, lookup_join, with_key_in
from matricula.operators.rare_grams import GramFilter
from matricula.scratch import materialize

# Search tiers, from the narrowest to the widest match radius.
MATCH_TIERS = ONE_TYPO, TWO_TYPOS, AT_CUTOFF = ("one_typo", "two_typos", "at_cutoff")

# Texts are small but expensive to match, so a task gets far fewer characters than Spark's default.
_MIN_ROWS_PER_TASK = 6_000
_MAX_ROWS_PER_TASK = 500_000
# The narrow tiers pay off once the pairs that share a word would fill this fraction of a tile.
_SKEW_FRACTION = 1 / 8
# Masks prune so many pairs that a block can hold this many times the rows of a join tile.
_TILES_PER_BLOCK = 128

_ROLE_COLUMNS = ("is_value", "is_candidate")


@dataclass(frozen=True)
class FuzzySearch:
    """A fuzzy search over distinct, materialized (field, text) rows, each with a unique id.

    Rows flagged `is_value` are matched against rows of the same field flagged `is_candidate`.
    """

    rows: DataFrame
    count: int
    characters: int
    cutoff: float
    tile_rows: int
    _: KW_ONLY
    # Whether a narrow tier has already resolved values, which usually leaves few to search.
    is_remainder: bool = False

    @classmethod
    def among(
        cls, texts: DataFrame, cutoff: float, tile_rows: int = TILE_ROWS, **kwargs
    ) -> Self:
        """Build a search over `texts`. Missing ids are generated and role flags default to true."""
        if "id" not in texts.columns:
            texts = texts.withColumn("id", F.monotonically_increasing_id())
        rows = materialize(texts, "spellings")
        if "is_value" not in rows.columns:
            rows = rows.selectExpr("*", "true AS is_value", "true AS is_candidate")
        row_count, char_count = rows.selectExpr(
            "count(*)", "coalesce(sum(length(text)), 0)"
        ).first()
        return cls(rows, row_count, char_count, cutoff, tile_rows, **kwargs)

    @property
    def tasks(self) -> int:
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        target_tasks = min(cores, ceil(self.characters / _MIN_ROWS_PER_TASK))
        return max(1, target_tasks, ceil(self.characters / _MAX_ROWS_PER_TASK))

    @property
    def allowance(self) -> str:
        """SQL for the maximum number of unmatched characters in a pair of length `total`."""
        return f"int(total * {1 - self.cutoff}D + 1e-9)"

    def closest(self) -> DataFrame:
        """Return each value with its `closest` candidate and `similarity`, null below the cutoff.

        The misspellings of a name are all within the cutoff of each other, so searching at the
        cutoff is quadratic in their number. But the more there are, the more of them have a
        neighbour just one or two typos away. The narrow tiers resolve those first, and only the
        rest are searched at the cutoff.
        """
        search, matches = self, []
        for typos, tier in enumerate((ONE_TYPO, TWO_TYPOS), start=1):
            is_large = not matches and self.count > self.tile_rows
            if not (is_large or search._is_crowded()):
                break
            matches.append(search._settle(tier, typos * UNMATCHED_PER_TYPO))
            search = search._without_values(matches[-1])
        if not matches or not search.rows.where("is_value").isEmpty():
            matches.append(search._best_of(search._pairs(AT_CUTOFF, self.allowance)))
        accepted = union_tables(matches).where(F.col("similarity") >= self.cutoff)
        return lookup_join(self.rows.where("is_value"), accepted, ["id"])

    def alike(self) -> DataFrame:
        """Return all (text, other_text, similarity) pairs that meet the cutoff."""
        long_texts = self.rows.where(
            F.length("text") > max_short_text_length(self.cutoff)
        )
        long_texts = FuzzySearch.among(long_texts, self.cutoff, self.tile_rows)
        pairs = self._short_pairs()
        if long_texts.count:
            pairs = union_tables([pairs, long_texts._pairs(AT_CUTOFF, self.allowance)])
        scored = pairs.repartition(self.tasks, "id", "other_id").select(
            "text",
            "other_text",
            similarity("text", "other_text", self.cutoff).alias("similarity"),
        )
        return materialize(scored, "scored").where(F.col("similarity") >= self.cutoff)

    def fingerprints(self, tier: str) -> Column:
        if tier == AT_CUTOFF:
            return cutoff_fingerprints("text", self.cutoff)
        return (
            typo_fingerprints("text")
            if tier == ONE_TYPO
            else two_typo_fingerprints("text")
        )

    def meetings(self, tier: str, max_unmatched: str) -> DataFrame:
        """Return the candidate pairs from the blocking join: (id, other_id, total, unmatched).

        `max_unmatched` is a SQL expression over `total`, the combined length of a pair.
        `unmatched` is a lower bound on the pair's unmatched characters.
        """

        def join_on_key(values: DataFrame, candidates: DataFrame) -> DataFrame:
            values, candidates = (
                keys.withColumnsRenamed(
                    {c: f"{side}_{c}" for c in keys.columns if c != "key"}
                )
                for keys, side in ((values, "own"), (candidates, "other"))
            )
            if self.count <= self.tile_rows:
                return values.join(candidates.hint("shuffle_hash"), "key")
            return tiled_join(values, candidates, ["key"], self.tile_rows)

        joined = union_tables(
            join_on_key(*sides) for sides in self._sides(tier)
        ).selectExpr(
            "*",
            "own_id AS id",
            "own_length + other_length AS total",
            "greatest(bit_count(own_bits ^ other_bits), abs(own_length - other_length)) unmatched",
        )
        filtered = joined.where(f"id != other_id AND unmatched <= {max_unmatched}")
        if tier == AT_CUTOFF:
            anchor_condition = GramFilter(self.cutoff).may_anchor(max_unmatched)
            filtered = filtered.where(f"own_place IS NULL OR {anchor_condition}")
        pairs = filtered.groupBy("id", "other_id", "total")
        return pairs.agg(F.max("unmatched").alias("unmatched"))

    def _is_crowded(self) -> bool:
        """Estimate from shared words whether a search at the cutoff would generate many pairs.

        This only selects the execution strategy and does not affect the result.
        """
        words = F.explode(
            F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}{4,}"), 0))
        )
        pair_counts = (
            self.rows.select("field", *_ROLE_COLUMNS, words.alias("word"))
            .groupBy("field", "word")
            .agg(F.expr("double(count_if(is_value)) * count_if(is_candidate) AS pairs"))
        )
        return (
            pair_counts.agg(F.sum("pairs")).first()[0] or 0
        ) > self.tile_rows**2 * _SKEW_FRACTION

    def _settle(self, tier: str, max_unmatched: int) -> DataFrame:
        """Return a narrow tier's best matches that no candidate outside it could tie or beat."""
        best_matches = self._best_of(self._pairs(tier, str(max_unmatched)))
        upper_bound = f"2 * length(text) / (2 * length(text) + {max_unmatched + 1})"
        resolved = lookup_join(best_matches, self.rows, ["id"]).where(
            f"similarity > {upper_bound}"
        )
        return materialize(resolved.select(*best_matches.columns), "settled")

    def _without_values(self, settled: DataFrame) -> Self:
        """Return a copy of the search in which the `settled` values are only candidates."""
        joined = lookup_join(self.rows, settled.select("id", "closest"), ["id"])
        rows = joined.withColumn("is_value", F.expr("is_value AND closest IS NULL"))
        return replace(self, rows=rows.drop("closest"), is_remainder=True)

    def _pairs(self, tier: str, max_unmatched: str) -> DataFrame:
        """Prune candidate pairs by edit distance, giving (id, text, other_id, other_text, ceiling).

        `ceiling` is an upper bound on the pair's similarity.
        """
        texts = self.rows.select("id", "text")
        text_pairs = lookup_join(self.meetings(tier, max_unmatched), texts, ["id"])
        text_pairs = lookup_join(
            text_pairs, texts.toDF("other_id", "other_text"), ["other_id"]
        )
        # Matched characters form a common subsequence, so the edit distance is a bound as well.
        distance = f"levenshtein(text, other_text, {max_unmatched})"
        edits = f"if(total < {LONG_PAIR_THRESHOLD}, {distance}, 0) AS edits"
        upper_bound = "(total - greatest(unmatched, edits)) / total AS ceiling"
        filtered = text_pairs.selectExpr("*", edits).where("edits >= 0")
        return filtered.selectExpr("id", "text", "other_id", "other_text", upper_bound)

    def _short_pairs(self) -> DataFrame:
        """Return the candidate pairs that include a short text: (id, text, other_id, other_text).

        A name has hundreds of fingerprints at the cutoff, and a constant fraction of all pairs
        shares one, so neither fingerprints nor those pairs are shuffled. Instead, the texts are
        hash-partitioned into blocks, each pair of blocks is compared in one tile, and only the
        pairs that may meet the cutoff are emitted.
        """
        cutoff = self.cutoff
        cores = self.rows.sparkSession.sparkContext.defaultParallelism
        max_match_length = ceil(max_short_text_length(cutoff) * (2 - cutoff) / cutoff)
        texts = self.rows.where(F.length("text") <= max_match_length)
        size_in_tiles = texts.count() / self.tile_rows
        num_blocks = max(
            1,
            ceil(size_in_tiles / _TILES_PER_BLOCK),
            min(ceil(size_in_tiles), isqrt(4 * cores)),
        )
        replicated = texts.selectExpr(
            "*",
            f"pmod(xxhash64(text), {num_blocks}) AS own",
            f"explode(sequence(0, {num_blocks - 1})) AS other",
        ).selectExpr(
            "field",
            "id",
            "text",
            "tinyint(sign(own - other)) AS side",
            "int(greatest(own, other) * (greatest(own, other) + 1) DIV 2 + least(own, other)) tile",
        )

        def compare_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return find_similar_pairs(batches, cutoff)

        tiles = replicated.repartitionById(
            num_blocks * (num_blocks + 1) // 2, "tile"
        ).groupBy("tile", "field")
        pairs = tiles.applyInArrow(
            compare_tile, "id bigint, other_id bigint"
        ).distinct()
        values, candidates = (
            self.rows.where(role).select("id", "text") for role in _ROLE_COLUMNS
        )
        text_pairs = lookup_join(pairs, values, ["id"], "inner")
        return lookup_join(
            text_pairs, candidates.toDF("other_id", "other_text"), ["other_id"], "inner"
        )

    def _keys(self, tier: str) -> DataFrame:
        """Return one row per blocking key of each text."""
        partitioned = self.rows.select("id", "field", "text").repartition(
            self.tasks, "id"
        )
        keys = [
            explode_fingerprint_keys(
                partitioned.withColumn("found", self.fingerprints(tier))
            )
        ]
        if tier == AT_CUTOFF:
            gram_filter = GramFilter(self.cutoff)
            keys.append(
                gram_filter.prefixes(partitioned, gram_filter.frequencies(self.rows))
            )
        return (
            union_tables(keys)
            if self.count <= self.tile_rows
            else materialize(union_tables(keys), "keys")
        )

    def _sides(self, tier: str) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the two sides of the blocking join: value keys and candidate keys."""
        keys = self._keys(tier)
        keys = keys if self.count <= self.tile_rows else self._shared(keys)
        yield self._of(keys, "is_value"), self._of(keys, "is_candidate")

    def _shared(self, keys: DataFrame) -> DataFrame:
        """Drop the keys of a single text or of no value, so most keys skip the next shuffle."""
        if self.is_remainder:
            value_keys = BloomFilter.packed(self.rows.where("is_value"), "id").possible(
                keys
            )
            keys = BloomFilter.stored(value_keys, ["key"]).possible(keys)
        by_key = lookup_join(
            keys, self.rows.select("id", "is_value"), ["id"], "inner"
        ).groupBy("key")
        shared_keys = by_key.agg(
            F.expr("count(*) > 1 AND any(is_value) AS shared")
        ).where("shared")
        return materialize(with_key_in(keys, shared_keys, ["key"]), "shared")

    def _of(self, keys: DataFrame, condition: str) -> DataFrame:
        return keys.join(self.rows.where(condition).select("id"), "id", "left_semi")

    def _best_of(self, pairs: DataFrame) -> DataFrame:
        """Return each value's best (id, similarity, closest), streaming candidates in batches."""
        select_best = partial(select_best_candidates, cutoff=self.cutoff)
        return (
            pairs.drop("other_id")
            .repartition(self.tasks, "id")
            .sortWithinPartitions("id", F.desc("ceiling"), F.desc("other_text"))
            .mapInPandas(select_best, "id bigint, similarity double, closest string")
        )


def explode_fingerprint_keys(texts: DataFrame) -> DataFrame:
    """Return an (id, length, bits, key) row for each fingerprint in the `found` column."""
    # When Spark can infer a null check on a UDF's result, it evaluates the UDF again for the check.
    # The outer explode and the coalesce prevent that inference.
    exploded = texts.withColumn("one", F.explode_outer("found.fingerprints")).where(
        "one IS NOT NULL"
    )
    return exploded.selectExpr(
        "id",
        "length(text) AS length",
        "coalesce(found.letter_bits, 0) AS bits",
        "xxhash64(field, one) AS key",
    )


def find_closest_matches(
    values: DataFrame, candidates: DataFrame, cutoff: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Fuzzy-match one text column to another: (text, similarity, closest) per distinct value.

    A text never matches itself, and ties go to the candidate that sorts last. If no candidate
    meets `cutoff`, the last two columns are null.
    """
    combined = union_tables(
        [values.toDF("text"), candidates.toDF("text")], rank_column="side"
    ).dropna()
    role_exprs = [
        "any(side = 0) AS is_value",
        "any(side = 1) AS is_candidate",
        "'' AS field",
    ]
    search = FuzzySearch.among(
        combined.groupBy("text").agg(*map(F.expr, role_exprs)), cutoff, tile_rows
    )
    return search.closest().select("text", "similarity", "closest")


def spelling_map(
    value_counts: DataFrame, cutoff: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Add `closest` and `canonical` to distinct (field, value, uses) rows.

    A value maps to the closest other value of its field only if that one is strictly more frequent.
    The mapping is not transitive and never falls back to the second-best match.
    """
    search = FuzzySearch.among(
        value_counts.withColumnRenamed("value", "text"), cutoff, tile_rows
    )
    return with_canonical(search.closest(), search.rows).drop("similarity")


def with_canonical(matches: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Build spelling map rows from texts with their `uses`, `closest` and `similarity`."""
    candidate_counts = vocabulary.selectExpr(
        "field", "text AS closest", "uses AS closest_uses"
    )
    return lookup_join(matches, candidate_counts, ["field", "closest"]).selectExpr(
        "field",
        "text AS value",
        "uses",
        "closest",
        "if(closest_uses > uses, closest, text) AS canonical",
        "similarity",
    )


def apply_spelling_map(
    rows: DataFrame, spellings: DataFrame, *fields: str
) -> DataFrame:
    """Replace the values in the `fields` columns with their canonical form in a `spelling_map`."""
    corrections = spellings.where("canonical != value")
    for field in fields:
        field_map = corrections.where(F.col("field") == field)
        joined = lookup_join(
            rows, field_map.select(F.col("value").alias(field), "canonical"), [field]
        )
        rows = joined.withColumn(field, F.coalesce("canonical", field)).drop(
            "canonical"
        )
    return rows


def similar_records(
    records: DataFrame, cutoff: float, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Find all pairs of (code, text) records whose texts meet `cutoff`, smaller code first.

    Returns (code_a, code_b, text_a, text_b, similarity), with `text_a` as the candidate. The search
    runs over distinct texts, so a common text costs no more than a rare one.
    """
    records = materialize(records.toDF("code", "text").dropna(), "records")
    text_counts = records.groupBy("text").agg(
        F.count("*").alias("holders"), F.lit("").alias("field")
    )
    search = FuzzySearch.among(text_counts, cutoff, tile_rows)
    exact_matches = search.rows.where("holders > 1").selectExpr("text", "text", "1D")
    text_pairs = (
        search.alike().union(exact_matches).toDF("text_a", "text_b", "similarity")
    )

    left = lookup_join(
        records.toDF("code_a", "text_a"), text_pairs, ["text_a"], "inner"
    )
    right = with_key_in(records.toDF("code_b", "text_b"), text_pairs, ["text_b"])
    pairs = tiled_join(left, right, ["text_b"], tile_rows).where("code_a < code_b")
    return pairs.select("code_a", "code_b", "text_a", "text_b", "similarity")
