"""Shared streaming helpers: landing folder reads, stateful deduplication and batch merges."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matricula.operators.dedup import union_tables
from matricula.scratch import materialize
from matricula.sources.drop_folder import NO_FILE_AGE_LIMIT_OPTIONS
from matricula.sources.warehouse import Table, Warehouse


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files in `folder` with the given schema, regardless of file age."""
    batch_options = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    return (
        spark.readStream.schema(schema)
        .options(**batch_options, **NO_FILE_AGE_LIMIT_OPTIONS)
        .parquet(folder)
    )


def run_deduplicated_stream(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
    key: Sequence[str],
    order: Sequence[str],
    last: bool = False,
) -> None:
    """Deduplicate `stream` by `key` and process it with `run_available_batches`.

    For each key in a micro-batch, emit the first row seen so far by `order`, or the last if `last`
    is set. Both `key` and `order` are SQL expressions.

    Spark keeps those rows in its state store, so late or duplicate rows are resolved without a
    table read. There is no watermark: the state has one row per key, and no row is dropped as late.
    """
    selected_row = (F.max_by if last else F.min_by)(F.struct("*"), F.struct(*order))
    deduplicated_df = (
        stream.groupBy(*map(F.expr, key)).agg(selected_row.alias("row")).select("row.*")
    )
    # Reading a batch updates the state store, so it must be evaluated exactly once and in full.
    run_available_batches(
        warehouse,
        job_name,
        deduplicated_df,
        lambda batch: process_batch(materialize(batch, "winners")),
    )


def run_available_batches(
    warehouse: Warehouse,
    job_name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame], None],
) -> None:
    """Call `process_batch` on every micro-batch the job has not yet committed, then stop.

    The job's checkpoint is stored in the warehouse, alongside the tables whose progress it tracks.
    """
    query = (
        stream.writeStream.foreachBatch(lambda batch, _: process_batch(batch))
        .outputMode("update")
        .option("checkpointLocation", f"{warehouse.root}/stream_progress/{job_name}")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def merge_batch(
    table: Table,
    batch: DataFrame,
    key: Sequence[str],
    resolve: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert `batch` into `table`, using `resolve` to deduplicate existing and incoming rows.

    Use this when other jobs also write to the table, so no single stream's state reflects it. A
    table created here is bucketed by `key`, so a batch reads only the partitions for its keys.
    `resolve` must select rows by their values alone. This lets it deduplicate the batch before the
    union with existing rows, and makes the merge idempotent and independent of batch order.
    """
    updates_df = resolve(batch)
    existing_df = table.read_if_exists(batch.select(*key))
    if existing_df is not None:
        updates_df = resolve(union_tables([existing_df, updates_df]))
    table.upsert(updates_df, key, bucket_by=key)
