"""Dimensional layer: SCD Type 1 dimensions and SCD Type 2 fact tables."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from matricula.operators.history import (
    VALIDITY_COLUMNS,
    build_history,
    with_validity_columns,
    compute_scd2_changes,
)
from matricula.operators.ids import assign_surrogate_ids
from matricula.operators.joins import anti_join
from matricula.operators.merge import upsert_members
from matricula.plans.changes import get_pending_changes, get_watermarks
from matricula.plans.quarantine import quarantine
from matricula.scratch import materialize
from matricula.sources.warehouse import Table, Warehouse

type Progress = Mapping[str, int] | None

_EPOCH = date(1970, 1, 1)


class BackdatedRunError(ValueError):
    """Raised when a run predates the latest stored version and would corrupt the history."""


class OrphanError(ValueError):
    """A fact is offered rows of unknown applicants, and the load was told to stop on those."""

    def __init__(self, table: str, orphan_count: int):
        super().__init__(
            f"Layer dds stopped at {table}: {orphan_count} rows name an unknown applicant"
        )
        self.table, self.orphans = table, orphan_count


def _get_high_water_marks(table: Table, **expressions: str) -> dict[str, int]:
    """Return each SQL expression's all-time maximum in a table (default 0) as progress metadata.

    Only writes made since the marks were last saved are scanned.
    """
    (pending,) = get_pending_changes(table, [table])
    marks = {name: table.state().progress.get(name, 0) for name in expressions}
    if pending.fresh:
        new_maxima = pending.rows.selectExpr(
            *(f"max({expr})" for expr in expressions.values())
        ).first()
        marks = {
            name: max(previous, new or 0)
            for (name, previous), new in zip(marks.items(), new_maxima)
        }
    return marks | get_watermarks([pending])


def _write_with_high_water_marks(
    table: Table,
    write: Callable[[DataFrame], object],
    rows: DataFrame,
    **expressions: str,
) -> None:
    """Write `rows` and save the new high-water marks, using an Observation to avoid a re-read."""
    previous_marks = _get_high_water_marks(table, **expressions)
    observation = Observation()
    write(
        rows.observe(
            observation,
            *(F.expr(f"max({expr}) AS {name}") for name, expr in expressions.items()),
        )
    )
    try:
        marks = {
            name: max(previous_marks[name], observation.get[name] or 0)
            for name in expressions
        }
    except (KeyError, Py4JJavaError):
        # Spark prunes stages that turn out to be empty, along with their observed metrics.
        marks = _get_high_water_marks(table, **expressions)
    table.note(marks | {table.name: table.state().last_write})


@dataclass(frozen=True)
class Dimension:
    table: str
    id_column: str
    key: tuple[str, ...]
    # Enable for dimensions that grow with the fact tables. Requires a non-null key.
    bucketed: bool = False

    @property
    def bucket_by(self) -> tuple[str, ...]:
        return self.key if self.bucketed else ()

    @property
    def stored_key(self) -> tuple[str, ...]:
        return self.key

    def numbered(self, members: DataFrame) -> DataFrame:
        """Assign surrogate IDs to members for an ad hoc result that is not persisted."""
        return assign_surrogate_ids(members, self.id_column, self.key)

    def load(
        self,
        warehouse: Warehouse,
        members: DataFrame,
        day: date,
        progress: Progress = None,
    ) -> DataFrame:
        """Upsert members, preserving existing surrogate IDs, and return the full dimension."""
        table = warehouse.table(self.table)
        last_id = _get_high_water_marks(table, last_id=self.id_column)["last_id"]
        existing_df = table.read_if_exists(members.select(*self.key))
        merged_df = upsert_members(
            existing_df, members, self.key, self.id_column, day, last_id
        )
        write = partial(
            table.upsert, key=self.key, bucket_by=self.bucket_by, progress=progress
        )
        _write_with_high_water_marks(table, write, merged_df, last_id=self.id_column)
        return table.read()

    def refresh(
        self,
        warehouse: Warehouse,
        members: DataFrame,
        day: date,
        progress: Progress = None,
    ) -> DataFrame:
        """Upsert only new or changed members and return the full dimension."""
        table = warehouse.table(self.table)
        if table.exists():
            prune_by_key = self.bucketed and not table.is_swept_by(members)
            existing_df = table.read(
                members.select(*self.key) if prune_by_key else None
            )
            members = materialize(
                anti_join(members, existing_df, members.columns), "members"
            )
            if members.isEmpty():
                table.note(progress or {})
                return table.read()
        return self.load(warehouse, members, day, progress)


@dataclass(frozen=True)
class Fact:
    """An SCD Type 2 fact table, bucketed by key so that only the incoming batch is shuffled."""

    table: str
    id_column: str
    key: str
    attributes: tuple[str, ...]
    # Attributes that trigger a new version when they change.
    tracked: tuple[str, ...]
    # Foreign keys to dimensions. These exist only in warehouse tables.
    links: tuple[str, ...] = ()
    # Attributes shown in the change log to identify who and what a version refers to.
    subject: tuple[str, ...] = ()

    @property
    def stored_key(self) -> tuple[str, ...]:
        """The upsert key, which overwrites the current version and retains all closed versions."""
        return self.key, "is_current", f"if(is_current, NULL, {self.id_column})"

    def history(self, offers: DataFrame) -> DataFrame:
        """Build the version history, with surrogate IDs, from one row per key and `load_date`."""
        versions = build_history(offers, self.key, self.tracked)
        versions = versions.select(self.key, *self.attributes, *VALIDITY_COLUMNS)
        return assign_surrogate_ids(versions, self.id_column, [self.key, "valid_from"])

    def rebuild(self, warehouse: Warehouse, offers: DataFrame) -> DataFrame:
        """Overwrite the table with the `history` of multiple loads and return the stored rows."""
        return warehouse.table(self.table).replace(self.history(offers), **self._layout)

    def start(self, warehouse: Warehouse, offers: DataFrame) -> None:
        """Overwrite the table with one current version per key, valid from its `load_date`."""
        columns = (self.key, *self.links, *self.attributes, *VALIDITY_COLUMNS)
        current_df = with_validity_columns(offers, "load_date").select(*columns)
        versions = assign_surrogate_ids(current_df, self.id_column, [self.key])
        warehouse.table(self.table).replace(versions, **self._layout)

    def load(self, warehouse: Warehouse, offers: DataFrame, day: date) -> None:
        """Merge a batch with one row per key, effective on `day`.

        Only newly closed and newly opened versions are written, in a single write.
        """
        self._apply(warehouse, offers, day, in_bulk=False)

    def load_from(
        self, warehouse: Warehouse, source: DataFrame, offers: DataFrame, day: date
    ) -> None:
        """Load `offers`, a batch derived from the stored rows in `source`.

        If `source` is large, join to all current versions without materializing or pruning by key.
        """
        if warehouse.table(self.table).is_swept_by(source):
            self._apply(warehouse, offers, day, in_bulk=True)
        else:
            self.load(warehouse, offers, day)

    def _apply(
        self, warehouse: Warehouse, offers: DataFrame, day: date, in_bulk: bool
    ) -> None:
        batch_df = offers.select(self.key, *self.links, *self.attributes)
        table = warehouse.table(self.table)
        self.refuse_if_backdated(warehouse, day)
        if table.exists():
            batch_df = batch_df if in_bulk else materialize(batch_df, "offers")
            needs_full_scan = in_bulk or table.is_swept_by(batch_df)
            existing_df = table.read(
                None if needs_full_scan else batch_df.select(self.key)
            )
            changes = compute_scd2_changes(
                existing_df, batch_df, self.key, self.tracked, day
            )
        else:
            changes = with_validity_columns(batch_df, day)
        last_id = self._newest(table)["last_id"]
        # Sort by the partition column first to match the write order of an unbucketed table.
        changes = assign_surrogate_ids(
            changes, self.id_column, ["is_current", self.key], after=last_id
        )
        write = partial(table.upsert, key=self.stored_key, **self._layout)
        _write_with_high_water_marks(table, write, changes, **self._watermarks)

    def set_aside(
        self, warehouse: Warehouse, rows: DataFrame, reason_expr: str, day: date
    ) -> None:
        """Quarantine typed rows rejected on `day`, with the reason given as a SQL expression.

        The rows remain in their typed table and are retried when they change.
        """
        rejected_df = rows.withColumn("rejected_on", F.lit(day))
        key_columns = [self.key, "load_date", "rejected_on"]
        quarantine(warehouse, self.table, rejected_df, F.expr(reason_expr), key_columns)

    def refuse_if_backdated(self, warehouse: Warehouse, day: date) -> None:
        latest_date = _EPOCH + timedelta(
            self._newest(warehouse.table(self.table))["last_day"]
        )
        if day < latest_date:
            raise BackdatedRunError(
                f"{self.table} has versions from {latest_date}, later than {day}"
            )

    def _newest(self, table: Table) -> dict[str, int]:
        return _get_high_water_marks(table, **self._watermarks)

    @property
    def _watermarks(self) -> dict[str, str]:
        """SQL expressions for the high-water marks that the next load resumes from."""
        return {"last_day": "unix_date(valid_from)", "last_id": self.id_column}

    @property
    def _layout(self) -> dict[str, list[str]]:
        """Storage layout, partitioned by `is_current` as most reads need only current versions."""
        return {"bucket_by": [self.key], "partition_by": ["is_current"]}
