"""Survivorship rules that select one record per key and maintain it incrementally as rows change."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from matricula.operators.dedup import keep_first, keep_last, union_tables


@dataclass(frozen=True)
class SurvivorshipRule:
    """Selects the top-ranked candidate record for each `key` from one or more source tables.

    `claims` maps those tables to candidates: the key, the `attributes` and then the ranking columns.
    """

    key: tuple[str, ...]
    attributes: tuple[str, ...]
    claims: Callable[..., DataFrame]
    lowest_wins: bool = False

    def members(self, *tables: DataFrame) -> DataFrame:
        """Return each key with the attributes of its surviving record."""
        return self.described(self.winners(self.claims(*tables)))

    def described(self, survivors: DataFrame) -> DataFrame:
        return survivors.select(*self.key, *self.attributes)

    def winners(self, candidates: DataFrame) -> DataFrame:
        ranking_cols = [
            c for c in candidates.columns if c not in (*self.key, *self.attributes)
        ]
        deduplicate = keep_first if self.lowest_wins else keep_last
        return deduplicate(candidates, self.key, ranking_cols or self.key)

    def challenged(
        self, current: DataFrame, retracted: DataFrame, added: DataFrame
    ) -> DataFrame:
        """Return the top candidate per key, using only the `current` survivors and the changes.

        If `is_withdrawn` is true, the survivor was retracted and no added candidate ranks as high,
        so the key must be recomputed from all remaining candidates. Otherwise the row is the key's
        survivor.
        """
        ordered_sources = (
            [added, retracted, current]
            if self.lowest_wins
            else [current, retracted, added]
        )
        top_candidates = self.winners(
            union_tables(ordered_sources, rank_column="_turn")
        )
        return top_candidates.selectExpr(
            "* EXCEPT (_turn)", "_turn = 1 AS is_withdrawn"
        )
