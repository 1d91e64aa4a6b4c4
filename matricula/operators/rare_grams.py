"""A prefix filter on positional q-grams, ordered by their frequency in the vocabulary.

An unmatched character affects only the few grams around it, so two similar texts must share at
least t grams. With all grams sorted globally, rarest first, the first shared gram is followed by
t - 1 more in both texts. Each text can therefore drop its t - 1 most frequent grams without losing
a match (Chaudhuri, Ganti and Kaushik, 2006). The dropped grams are those of common words.

The first shared gram also aligns the two texts. Its position can differ by at most the number of
unmatched characters, and the characters before and after it must each nearly match (Xiao, Wang and
Lin, 2008). The join checks both conditions, which prunes pairs that merely share a word.
"""

from dataclasses import dataclass
from math import ceil

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matricula.functions.fingerprints import (
    MAX_SKIP_GRAM_SIZE,
    MAX_MASKED_UNMATCHED,
    max_unmatched_ratio,
)
from matricula.operators.joins import lookup_join

# A gram's position, its frequency rank in the text, and bitmasks of the characters on either side.
GRAM_FIELDS = ("place", "commoner", "before", "after")


@dataclass(frozen=True)
class GramFilter:
    """Prefix filter for pairs at `cutoff` that are too long for masks but too short for skip-grams.

    Its methods take rows of `id`, `field` and `text`, and skip texts that cannot form such a pair.
    """

    cutoff: float

    @property
    def size(self) -> int:
        """The largest gram size for which a third of the grams are guaranteed to stay intact."""
        return 1 + int(2 / (3 * max_unmatched_ratio(self.cutoff)))

    def frequencies(self, texts: DataFrame) -> DataFrame:
        """Return (key, frequency) for each gram."""
        grams = self._places(texts).filter("key IS NOT NULL")
        return grams.groupBy("key").agg(F.count("*").alias("frequency"))

    def prefixes(self, texts: DataFrame, frequencies: DataFrame) -> DataFrame:
        """Return (id, length, key, *GRAM_FIELDS) for each text's rarest grams.

        No pair is missed as long as all texts use the same `frequencies`. Unknown grams sort first.
        """
        forward_window = Window.partitionBy("id").orderBy("place")
        backward_window = Window.partitionBy("id").orderBy(F.desc("place"))
        # As in `letter_bits`, the n-th occurrence of a letter toggles its own bit.
        bitmask_template = """bit_xor(shiftleft(1L,
            (ascii(letter) + 32 * (length({0}) - length(replace({0}, letter)))) % 63))"""
        preceding_window = forward_window.rowsBetween(Window.unboundedPreceding, -1)
        bitmasks = {
            "before": F.zeroifnull(
                F.expr(bitmask_template.format("left(text, place)")).over(
                    preceding_window
                )
            ),
            "after": F.expr(bitmask_template.format("substring(text, place)")).over(
                backward_window
            ),
        }
        frequency_window = Window.partitionBy("id").orderBy(
            F.desc_nulls_last("frequency"), "key"
        )
        ranked = lookup_join(self._places(texts), frequencies, ["key"]).withColumns(
            {**bitmasks, "commoner": F.count("key").over(frequency_window)}
        )
        gram_loss_ratio = (self.size - 1) * max_unmatched_ratio(self.cutoff)
        min_matched = (
            f"greatest(length * {self._shortest_share}D, {self._fewest_matched})"
        )
        min_overlap = f"{min_matched} * {1 - gram_loss_ratio}D - {self.size - 1} - 1e-6"
        prefix = ranked.filter(f"key IS NOT NULL AND commoner >= {min_overlap}")
        return prefix.select("id", "length", "key", *GRAM_FIELDS)

    def may_anchor(self, max_unmatched: str) -> str:
        """Return a SQL predicate for whether a gram can be the first one shared by two texts.

        It compares two `prefixes` rows, with columns prefixed `own_` and `other_`. `max_unmatched`
        is SQL for the maximum number of unmatched characters in a pair of combined length `total`.
        """
        min_matched = f"((total - {max_unmatched} + 1) DIV 2)"
        min_overlap = (
            f"{min_matched} - {self.size - 1} * (total - 2 * {min_matched} + 1)"
        )
        return f"""least(own_commoner, other_commoner) >= {min_overlap}
            AND other_place - own_place BETWEEN {min_matched} - own_length AND other_length - {min_matched}
            AND bit_count(own_before ^ other_before) + bit_count(own_after ^ other_after)
                <= {max_unmatched}"""

    @property
    def _shortest_share(self) -> float:
        """The minimum fraction of a text that a similar text must match."""
        return self.cutoff / (2 - self.cutoff)

    @property
    def _fewest_matched(self) -> int:
        return ceil((MAX_MASKED_UNMATCHED + 1) / max_unmatched_ratio(self.cutoff))

    def _places(self, texts: DataFrame) -> DataFrame:
        """Return a row per `letter`, with its 1-based `place` and the gram `key` starting there."""
        max_matched = (MAX_SKIP_GRAM_SIZE + 1) / max_unmatched_ratio(self.cutoff)
        length_bounds = self._fewest_matched, ceil(max_matched / self._shortest_share)
        gram_hash = f"xxhash64(field, substring(text, place, {self.size}))"
        return (
            texts.filter(F.length("text").between(*length_bounds))
            .selectExpr(
                "id", "field", "text", "explode(sequence(1, length(text))) AS place"
            )
            .selectExpr(
                "id",
                "text",
                "length(text) AS length",
                "place",
                "substring(text, place, 1) AS letter",
                f"if(place + {self.size - 1} <= length(text), {gram_hash}, NULL) AS key",
            )
        )
