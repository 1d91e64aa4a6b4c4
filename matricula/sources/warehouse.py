"""Warehouse tables stored as plain Parquet, partitioned by write number.

    ods_contracts/rows/write_no=2/...    immutable data files of one write
    ods_contracts/log/000000002.json     active writes; committed once the data is fully written

The latest write of a key wins, so tables are also readable with plain SQL. A failed write leaves
the table unchanged. Each table allows one writer at a time. No files are deleted; see
`Table.superseded`.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matricula.filesystem import FileSystem
from matricula.operators.bloom import bloom_semi_join
from matricula.operators.dedup import union_tables
from matricula.operators.joins import estimate_size_bytes
from matricula.scratch import create_scratch_folder
from matricula.sources.buckets import (
    KEY_HASH,
    WRITE_NO,
    BucketedFiles,
    get_default_bucket_count,
)

_CLEARED_COLUMN = "_cleared"
# A batch is a bulk load if it is at least 1/divisor of its table and has enough bytes per bucket.
_BULK_THRESHOLD_DIVISOR = 4
_BULK_BUCKET_BYTES = 1 << 14


@dataclass(frozen=True)
class TableLogEntry:
    """An entry in a table's commit log."""

    entry: int = 0
    schema: str = ""
    writes: Sequence[int] = ()
    # The writes that supersede earlier rows with the same `key`, a list of SQL expressions.
    upserts: Sequence[int] = ()
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    buckets: int = 0
    # Checkpoint state of the job that loads the table, such as its source offsets.
    progress: Mapping[str, int] = field(default_factory=dict)

    @property
    def last_write(self) -> int:
        return max(self.writes, default=0)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(json.loads(self.schema))


class Table:
    """A warehouse table. Use `Warehouse.table` to get an instance.

    Every write accepts `progress`. The first write also sets `partition_by` and `bucket_by`.
    """

    def __init__(self, warehouse: "Warehouse", name: str, base: "Table | None"):
        self.name = name
        self.path = f"{warehouse.root}/{name}"
        self._warehouse = warehouse
        self._files = warehouse.files
        self._base = base

    def state(self) -> TableLogEntry:
        if latest_log_path := self._files.last(f"{self.path}/log/*.json"):
            return TableLogEntry(**json.loads(self._files.read_text(latest_log_path)))
        return replace(self._base.state(), buckets=0) if self._base else TableLogEntry()

    def exists(self) -> bool:
        return bool(self.state().writes)

    def read(
        self, keys: DataFrame | None = None, writes: Sequence[int] = ()
    ) -> DataFrame:
        """Read a snapshot of the table, optionally restricted to the given `keys` or `writes`.

        Later writes don't affect the returned DataFrame. Rows with other keys are not shuffled.
        """
        if (rows := self.read_if_exists(keys, writes)) is None:
            raise FileNotFoundError(f"No table has been written to {self.path}")
        return rows

    def read_if_exists(
        self, keys: DataFrame | None = None, writes: Sequence[int] = ()
    ) -> DataFrame | None:
        state = self.state()
        if not (writes := list(writes or state.writes)):
            return None
        rows = self._scan(state, writes, keys)
        if upserts := ", ".join(str(n) for n in writes[1:] if n in state.upserts):
            latest_upsert = f"max(if({WRITE_NO} IN ({upserts}), {WRITE_NO}, 0))"
            is_current = f"{WRITE_NO} >= {latest_upsert} OVER (PARTITION BY {', '.join(state.key)})"
            rows = rows.selectExpr("*", f"{is_current} AS _stands").filter("_stands")
        rows = rows.filter(f"{_CLEARED_COLUMN} IS NULL").drop(
            _CLEARED_COLUMN, WRITE_NO, KEY_HASH, "_stands"
        )
        return (
            rows
            if rows.columns == state.columns.names
            else rows.select(*state.columns.names)
        )

    def is_swept_by(self, batch: DataFrame) -> bool:
        """Return whether a stored batch is so large that a full scan is cheaper than key lookups.

        This affects only the read strategy, not the result. A sandbox uses its base's bucket count.
        """
        if not (buckets := (self._base or self).state().buckets):
            return False
        if (batch_bytes := estimate_size_bytes(batch)) < buckets * _BULK_BUCKET_BYTES:
            return False
        return batch_bytes * _BULK_THRESHOLD_DIVISOR >= estimate_size_bytes(self.read())

    def replace(self, rows: DataFrame, **how) -> DataFrame:
        """Overwrite the table with `rows` and return the written rows."""
        return self._write(
            rows, replace(self.state(), writes=(), upserts=(), progress={}), **how
        )

    def append(self, rows: DataFrame, **how) -> DataFrame:
        """Append `rows` without modifying existing files and return the written rows."""
        return self._write(rows, self.state(), **how)

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        clearing: DataFrame | None = None,
        **how,
    ) -> DataFrame:
        """Upsert `rows` by `key`, also deleting existing rows whose keys are in `clearing`."""
        state = self.state()
        if state.upserts and list(key) != list(state.key):
            raise ValueError(f"{self.name} is keyed by {', '.join(state.key)}")
        if clearing is not None:
            rows = union_tables(
                [rows, clearing.select(*key, F.lit(True).alias(_CLEARED_COLUMN))]
            )
        return self._write(rows, replace(state, key=key), supersedes=True, **how)

    def note(self, progress: Mapping[str, int]) -> None:
        """Commit `progress` to the log without writing any rows."""
        self._log(self.state(), progress)

    def superseded(self) -> list[str]:
        """List folders predating the last overwrite. They can be deleted once active reads end."""
        first_write = min(self.state().writes, default=0)
        return [
            path
            for n in range(1, first_write)
            if self._files.exists(path := self._folder(n))
        ]

    def _write(
        self,
        rows: DataFrame,
        state: TableLogEntry,
        supersedes: bool = False,
        progress: Mapping[str, int] | None = None,
        **layout: Sequence[str],
    ) -> DataFrame:
        state = replace(
            state, schema=rows.drop(_CLEARED_COLUMN).schema.toNullable().json()
        )
        if not state.writes:
            state = replace(state, **layout)
            state = replace(
                state, buckets=self._warehouse.buckets if state.bucket_by else 0
            )
        write_no = state.entry + 1
        # Never reuse a failed write's number, or its orphaned files would be read as committed.
        while not self._files.claim(self._folder(write_no)):
            write_no += 1
        if state.buckets:
            flagged = (
                rows
                if _CLEARED_COLUMN in rows.columns
                else rows.withColumn(_CLEARED_COLUMN, F.lit(None))
            )
            self._bucketed(state).write(flagged, write_no, state.last_write)
        else:
            rows.write.parquet(
                self._folder(write_no), "append", list(state.partition_by)
            )
        upserts = [*state.upserts, write_no] if supersedes else state.upserts
        state = replace(
            state, entry=write_no - 1, writes=[*state.writes, write_no], upserts=upserts
        )
        self._log(state, progress or {})
        return self.read(writes=[write_no])

    def _log(self, state: TableLogEntry, progress: Mapping[str, int]) -> None:
        state = replace(
            state, entry=state.entry + 1, progress={**state.progress, **progress}
        )
        self._files.write_text(
            f"{self.path}/log/{state.entry:09d}.json", json.dumps(asdict(state))
        )

    def _scan(
        self, state: TableLogEntry, writes: list[int], keys: DataFrame | None
    ) -> DataFrame:
        base_state = self._base.state() if self._base else TableLogEntry()
        local_writes = [
            n for n in writes if not self._base or self._files.exists(self._folder(n))
        ]
        if inherited_writes := [n for n in writes if n not in local_writes]:
            rows = self._base._scan(base_state, inherited_writes, keys)
            return (
                union_tables([rows, self._scan(state, local_writes, keys)])
                if local_writes
                else rows
            )
        if state.buckets and (keys is None or keys.columns == list(state.bucket_by)):
            return self._bucketed(state).scan(writes, keys)
        reader = self._warehouse.spark.read.schema(_file_schema(state))
        rows = reader.option("basePath", f"{self.path}/rows").parquet(
            *map(self._folder, writes)
        )
        return rows if keys is None else bloom_semi_join(rows, keys, keys.columns)

    def _bucketed(self, state: TableLogEntry) -> BucketedFiles:
        layout = (list(state.bucket_by), state.buckets, list(state.partition_by))
        folder = self._files.qualified(f"{self.path}/rows")
        files = BucketedFiles(
            self._warehouse.spark, folder, _file_schema(state), *layout
        )
        return self._warehouse.declared.setdefault(
            repr((folder, state.schema, layout)), files
        )

    def _folder(self, write_no: int) -> str:
        return f"{self.path}/rows/{WRITE_NO}={write_no}"


def _file_schema(state: TableLogEntry) -> StructType:
    return state.columns.add(_CLEARED_COLUMN, "boolean").add(WRITE_NO, "integer")


class Warehouse:
    """A directory of tables on any file system shared by all executors.

    `buckets` is the bucket count for keyed tables it creates or overwrites; 0 disables bucketing.
    """

    def __init__(
        self, spark: SparkSession, root: str, buckets: int | None = None, base=None
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = FileSystem(spark, root)
        self.buckets = get_default_bucket_count(spark) if buckets is None else buckets
        self.base: Warehouse | None = base
        self.declared: dict[str, BucketedFiles] = {}
        # Whether rejected rows are written to quarantine.
        self.quarantines = True

    @classmethod
    def temporary(cls, spark: SparkSession, bucketed: bool = False) -> "Warehouse":
        """Create an empty, application-scoped warehouse. Bucketing only benefits later loads."""
        return cls(
            spark, create_scratch_folder(spark, "warehouse"), None if bucketed else 0
        )

    def sandbox(self, quarantines: bool = True) -> "Warehouse":
        """Create a temporary warehouse that inherits this one's tables and isolates its writes."""
        sandbox = Warehouse(
            self.spark, create_scratch_folder(self.spark, "sandbox"), 0, base=self
        )
        sandbox.quarantines = quarantines
        return sandbox

    def table(self, name: str) -> Table:
        """Return a table by name, e.g. ``bak/dim_programs``, whether or not it exists yet."""
        return Table(self, name, self.base and self.base.table(name))

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, views: Mapping[str, DataFrame]) -> None:
        """Register temp views for ``spark.sql`` in this session. No-op for a sandbox."""
        for name, df in ({} if self.base else views).items():
            df.createOrReplaceTempView(name)
