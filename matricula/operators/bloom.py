"""A Bloom filter for pre-filtering a large table by key at scan time, before any shuffle.

The filter is register-blocked (Putze, Sanders and Singler, 2007): a key's hash selects one 64-bit
word and four bits within it. Only non-zero words are stored, so a small batch gives a small filter.
It never exceeds `BLOOM_WORDS` rows, which makes it always safe to broadcast.

The false positive rate is 1 in 10,000 at one million keys and 1 in 100 at ten million. Far beyond
that the filter saturates and passes every row, leaving all filtering to the exact join downstream.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.functions.text import quote_identifier
from matricula.operators.joins import can_broadcast, with_key_in
from matricula.scratch import materialize

BLOOM_WORDS = 1 << 21
PACKED_ROWS = 1 << 13

_WORDS_PER_ROW = 128


@dataclass(frozen=True)
class BloomFilter:
    """A null-safe Bloom filter. The probe side must have the same key column names and types."""

    words: DataFrame
    # SQL join condition between a probe row and a row of `words`: all of the key's bits are set.
    holds_key: str

    @classmethod
    def of(
        cls, rows: DataFrame, key: Sequence[str], num_words: int = BLOOM_WORDS
    ) -> "BloomFilter":
        word_index, mask = _bloom_word_and_mask(
            ", ".join(map(quote_identifier, key)), min(num_words, BLOOM_WORDS)
        )
        return cls(
            _build_bloom_words(rows, word_index, mask),
            f"_word = {word_index} AND (~_bits & ({mask})) = 0",
        )

    @classmethod
    def packed(cls, rows: DataFrame, key: str) -> "BloomFilter":
        """Build a filter on the SQL expression `key`, packing many words into each row.

        Packing costs an extra shuffle but shrinks the broadcast, where a row takes ten times the
        space of a single word. A full packed filter takes 10 MB.
        """
        word_index, mask = _bloom_word_and_mask(key, PACKED_ROWS * _WORDS_PER_ROW)
        map_entry = f"struct(tinyint(_word DIV {PACKED_ROWS}), _bits)"
        by_block = _build_bloom_words(rows, word_index, mask).groupBy(
            F.expr(f"_word % {PACKED_ROWS} AS _block")
        )
        blocks = by_block.agg(
            F.expr(f"map_from_entries(collect_list({map_entry})) AS _words")
        )
        stored_bits = f"zeroifnull(try_element_at(_words, tinyint({word_index} DIV {PACKED_ROWS})))"
        return cls(
            blocks,
            f"_block = {word_index} % {PACKED_ROWS} AND (~{stored_bits} & ({mask})) = 0",
        )

    @classmethod
    def stored(cls, rows: DataFrame, key: Sequence[str]) -> "BloomFilter":
        """Eagerly materialize a `packed` filter on the `key` columns for reuse across scans."""
        bloom = cls.packed(rows, ", ".join(map(quote_identifier, key)))
        return replace(bloom, words=materialize(bloom.words, "filter"))

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives."""
        return rows.join(F.broadcast(self.words), F.expr(self.holds_key), "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the filter."""
        return rows.join(F.broadcast(self.words), F.expr(self.holds_key), "left_anti")


def bloom_semi_join(rows: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Semi-join a large table like `with_key_in`, shuffling at most its Bloom filter matches."""
    keys = batch.select(*key)
    if can_broadcast(keys):
        return with_key_in(rows, keys, key)
    return with_key_in(BloomFilter.of(keys, key).possible(rows), keys.distinct(), key)


def _bloom_word_and_mask(key: str, num_words: int) -> tuple[str, str]:
    hash_expr = f"xxhash64({key})"
    mask = " | ".join(
        f"shiftleft(1L, int(({hash_expr} >> {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    return f"pmod({hash_expr}, {num_words})", mask


def _build_bloom_words(rows: DataFrame, word_index: str, mask: str) -> DataFrame:
    return rows.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({mask}) AS _bits")
    )
