"""Track source table changes for incremental loads.

Each derived table keeps a watermark per source: the last write it has processed. Watermarks are
committed together with the resulting rows, so every change is applied exactly once, even if a run
is interrupted.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from matricula.sources.warehouse import Table

# Progress key of a compacted table: the pre-compaction write whose state its first write copies.
_COPY_OF = "copy_of"


@dataclass(frozen=True)
class Changes:
    """A source table's writes, split into processed (`seen`) and pending (`fresh`)."""

    source: Table
    seen: Sequence[int]
    fresh: Sequence[int]

    @classmethod
    def since(cls, source: Table, watermark: int | None) -> "Changes":
        state = source.state()
        if watermark is not None and watermark == state.progress.get(_COPY_OF):
            watermark = state.writes[0]
        split_index = (
            state.writes.index(watermark) + 1 if watermark in state.writes else 0
        )
        return cls(source, state.writes[:split_index], state.writes[split_index:])

    @property
    def is_whole(self) -> bool:
        """True if a full reload is needed: the consumer is new, or the source was overwritten."""
        return not self.seen

    @cached_property
    def rows(self) -> DataFrame:
        """The current rows for the keys written since the watermark."""
        df = self.source.read(writes=self.fresh or self.seen[-1:])
        return df if self.fresh else df.limit(0)

    @cached_property
    def is_large(self) -> bool:
        """True if looking up the changed keys costs more than a full scan of the source."""
        return bool(self.fresh) and self.source.is_swept_by(self.rows)

    def displaced(self, key: Sequence[str]) -> DataFrame:
        """Return the rows for the changed keys as they were before the pending writes."""
        if not (self.seen and self.fresh):
            return self.rows.limit(0)
        changed_keys = self.rows.select(*key)
        if list(key) == list(self.source.state().bucket_by) and self.is_large:
            return self.source.read(writes=self.seen).join(
                changed_keys, list(key), "left_semi"
            )
        return self.source.read(changed_keys, self.seen)


def get_pending_changes(target: Table, sources: Iterable[Table]) -> list[Changes]:
    progress = target.state().progress
    return [Changes.since(source, progress.get(source.name)) for source in sources]


def get_watermarks(changes: Iterable[Changes]) -> dict[str, int]:
    """Return the per-source watermarks to store once these changes are applied."""
    return {
        change_set.source.name: max([*change_set.seen, *change_set.fresh], default=0)
        for change_set in changes
    }


def compact(table: Table) -> None:
    """Rewrite a table as a single write, using the warehouse's bucket count.

    Readers no longer have to scan superseded rows. Up-to-date downstream tables stay up to date.
    """
    state = table.state()
    if len(state.writes) > 1:
        table.replace(
            table.read(), progress={**state.progress, _COPY_OF: state.last_write}
        )
