"""DataFrame helpers shared by the corpus operators. All of them run entirely in the JVM."""

from collections.abc import Iterator, Mapping, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.functions.text import quote_identifier
from matricula.operators.bloom import BloomFilter
from matricula.scratch import create_scratch_folder

# Broadcasting this many ids takes as much space as the largest packed Bloom filter.
BROADCAST_IDS = 100_000
ARROW_BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_BROADCAST_THRESHOLD_CONF = "spark.sql.autoBroadcastJoinThreshold"
_AQE_BROADCAST_THRESHOLD_CONF = "spark.sql.adaptive.autoBroadcastJoinThreshold"


@contextmanager
def _override_conf(
    spark: SparkSession, values: Mapping[str, str | int]
) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily choose broadcast joins from AQE runtime statistics instead of file sizes.

    Compressed near-duplicate rows can be 100 times smaller on disk than in memory.
    """
    threshold = spark.conf.get(_AQE_BROADCAST_THRESHOLD_CONF, None) or spark.conf.get(
        _BROADCAST_THRESHOLD_CONF
    )
    return _override_conf(
        spark, {_AQE_BROADCAST_THRESHOLD_CONF: threshold, _BROADCAST_THRESHOLD_CONF: -1}
    )


def checkpoint(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize `rows` as Parquet in the shared scratch folder, where they survive executor loss.

    Upstream shuffle files are cleaned up immediately. Otherwise the shuffle files of every step,
    each about as large as the corpus, accumulate until the next garbage collection.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, purpose)}/rows"
    with _override_conf(spark, {_SHUFFLE_CLEANUP_CONF: "true"}):
        rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to `ARROW_BATCH_BYTES` for the rest of the session.

    A vectorized UDF returns a whole batch at once, and token ids are larger than their source text.
    """
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, ARROW_BATCH_BYTES)


def limited_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Apply `limit_arrow_batches` temporarily. A task holds several off-heap copies of a batch."""
    return _override_conf(spark, {_ARROW_BATCH_BYTES_CONF: ARROW_BATCH_BYTES})


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def split_by_ids(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split `docs` into (matched, unmatched) by whether `doc_id` is in the single-column `ids`.

    Counts the ids eagerly. Up to `BROADCAST_IDS` are broadcast to avoid shuffling text just to
    filter it out. Larger sets use a sort-merge join on the candidates from `split_by_ids_approx`.
    """
    ids = checkpoint(ids.toDF("doc_id").distinct(), "ids")
    if ids.count() <= BROADCAST_IDS:
        return _semi_and_anti_join(docs, F.broadcast(ids))
    candidates, non_candidates = split_by_ids_approx(docs, ids)
    matched, false_positives = _semi_and_anti_join(candidates, ids.hint("merge"))
    return matched, non_candidates.union(false_positives)


def split_by_ids_approx(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Approximate `split_by_ids` with a Bloom filter. The matched rows may include false positives.

    No text is shuffled, and the broadcast size is bounded regardless of the number of ids.
    """
    ids = ids.toDF("doc_id")
    bloom = BloomFilter.packed(ids, f"CAST(doc_id AS {ids.dtypes[0][1]})")
    bloom = replace(bloom, words=checkpoint(bloom.words, "id-filter"))
    return bloom.possible(docs), bloom.ruled_out(docs)


def _semi_and_anti_join(docs: DataFrame, ids: DataFrame) -> tuple[DataFrame, DataFrame]:
    join_condition = docs["doc_id"] == ids["doc_id"]
    return docs.join(ids, join_condition, "left_semi"), docs.join(
        ids, join_condition, "left_anti"
    )


def packed(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest the input columns in a `row` struct and add `extra_cols`, avoiding name collisions."""
    return rows.select(
        F.struct("*").alias("row"), *(c.alias(name) for name, c in extra_cols.items())
    )


def unpack_row(rows: DataFrame, **result_cols: Column) -> DataFrame:
    """Flatten the `row` struct and append `result_cols`, replacing same-named fields in place."""
    field_names = rows.schema["row"].dataType.names
    columns = [
        result_cols.pop(n.lower(), F.col(f"row.{quote_identifier(n)}")).alias(n)
        for n in field_names
    ]
    return rows.select(
        *columns, *(column.alias(name) for name, column in result_cols.items())
    )


def bucket_index(value: Column, boundaries: Sequence[int]) -> Column:
    """Count the ascending `boundaries` less than `value` by binary search. Returns 0 for null."""
    boundary_array = F.expr(
        f"CAST(array({', '.join(map(str, boundaries))}) AS ARRAY<BIGINT>)"
    )
    steps = F.lit([1 << power for power in range(len(boundaries).bit_length(), -1, -1)])

    def advance(index: Column, step: Column) -> Column:
        return F.when(
            F.get(boundary_array, index + step - 1) < value, index + step
        ).otherwise(index)

    return F.aggregate(steps, F.lit(0), advance)
