"""Incremental dimension loads: recompute only members that changed rows reference or referenced."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from matricula.operators.bloom import bloom_semi_join
from matricula.operators.contest import SurvivorshipRule
from matricula.operators.dedup import union_tables
from matricula.plans.changes import get_pending_changes, get_watermarks
from matricula.plans.star import Dimension
from matricula.plans.typed import TypedTable
from matricula.scratch import materialize
from matricula.sources.warehouse import Warehouse


@dataclass(frozen=True)
class DimensionLoader:
    """Loads dimension members from typed tables using a survivorship rule.

    Each member's surviving record is stored with its rank, so changed rows are compared only with
    that record. The typed tables are scanned only for members whose survivor was retracted, without
    shuffling other rows. Large batches nearly always retract some, so they recompute all survivors
    in one pass. Members that are no longer referenced by any row remain in the dimension.
    """

    dimension: Dimension
    contest: SurvivorshipRule
    sources: Sequence[TypedTable]

    @property
    def winners_table(self) -> str:
        return f"{self.dimension.table}_winners"

    def rebuilt(self, warehouse: Warehouse) -> DataFrame:
        """Recompute all members from the full typed tables."""
        return self.contest.members(
            *(warehouse.read(source.table) for source in self.sources)
        )

    def load(self, warehouse: Warehouse, day: date) -> None:
        self._revise_winners(warehouse)
        survivors_table, target = map(
            warehouse.table, (self.winners_table, self.dimension.table)
        )
        (change_set,) = get_pending_changes(target, [survivors_table])
        if change_set.fresh:
            self.dimension.refresh(
                warehouse,
                self.contest.described(change_set.rows),
                day,
                get_watermarks([change_set]),
            )

    def _revise_winners(self, warehouse: Warehouse) -> None:
        rule = self.contest
        table = warehouse.table(self.winners_table)
        change_sets = get_pending_changes(
            table, (warehouse.table(source.table) for source in self.sources)
        )
        write_options = {
            "progress": get_watermarks(change_sets),
            "bucket_by": self.dimension.bucket_by,
        }

        def read_all_candidates() -> DataFrame:
            return rule.claims(
                *(change_set.source.read() for change_set in change_sets)
            )

        if any(
            change_set.is_whole or change_set.is_large for change_set in change_sets
        ):
            table.replace(rule.winners(read_all_candidates()), **write_options)
        elif any(change_set.fresh for change_set in change_sets):
            preimages = (
                change_set.displaced(source.key)
                for change_set, source in zip(change_sets, self.sources)
            )
            retracted_df = materialize(rule.claims(*preimages), "withdrawn")
            incoming_df = rule.claims(*(change_set.rows for change_set in change_sets))
            existing_df = table.read(
                union_tables([retracted_df, incoming_df]).select(*rule.key)
            )
            top_ranked_df = materialize(
                rule.challenged(existing_df, retracted_df, incoming_df), "challenged"
            )
            survivors_df = top_ranked_df.filter("NOT is_withdrawn").drop("is_withdrawn")
            if not (invalidated_df := top_ranked_df.filter("is_withdrawn")).isEmpty():
                replacements_df = rule.winners(
                    bloom_semi_join(read_all_candidates(), invalidated_df, rule.key)
                )
                survivors_df = union_tables([survivors_df, replacements_df])
            table.upsert(
                survivors_df, rule.key, clearing=invalidated_df, **write_options
            )
