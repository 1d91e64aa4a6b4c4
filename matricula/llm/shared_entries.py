"""Per-key aggregates over the many small entries derived from texts in Python, e.g. hashed offsets.

A text has hundreds of entries, and Spark's per-row overhead far exceeds the cost of the few numbers
in each. A task's entries for one shard are therefore packed into one binary row (`parcel`) for the
shuffle. Entries are partitioned by key for aggregation, then by text for downstream use. The shard
count scales with the input, so a task holds about `ENTRIES_PER_SHARD` entries at any corpus size.

Entries of `hot_keys` are salted across all shards, and their partial aggregates merged afterwards.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import Ragged, index_in, hash64, arrow_to_numpy, run_starts
from matricula.llm.shared_keys import hot_keys
from matricula.llm.tables import checkpoint, get_shuffle_partitions

ENTRIES_PER_SHARD = 1 << 19

_PACKED_SCHEMA = "shard int, parcel binary"
# Sentinel shard ID for packed rows that hold one shard's partial aggregates of hot keys.
_SUBTOTALS_SHARD = -1

type Step = Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]]


@dataclass(frozen=True)
class SharedEntries:
    """Checkpointed entries whose `key` occurs more than once, each with its key's aggregates."""

    parcels: DataFrame
    shards: int
    layout: np.dtype
    key: str
    hot_totals: np.ndarray

    def each(self, func: Step, schema: str) -> DataFrame:
        """Apply `func` to batches of entries, in arbitrary order and without a shuffle."""
        read_entries = self._reader()

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from func(read_entries([batch]))

        return self.parcels.mapInArrow(apply, schema)

    def by_text(self, func: Step, schema: str) -> DataFrame:
        """Apply `func` to unsorted batches, with all entries of a text in the same batch."""
        read_entries = self._reader()

        def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            yield from func(read_entries(batches))

        return _apply_by_shard(self.parcels, self.shards, apply, schema)

    def _reader(self) -> Callable[[Iterable[pa.RecordBatch]], pa.RecordBatch]:
        dtype = self.layout
        key = self.key
        hot_totals = self.hot_totals

        def read_entries(batches: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
            entries = _unpack_records(batches, dtype)
            hot_index = index_in(
                np.ascontiguousarray(entries[key]),
                np.ascontiguousarray(hot_totals[key]),
            )
            hot_rows = np.flatnonzero(hot_index >= 0)
            for name in set(hot_totals.dtype.names) & set(dtype.names):
                entries[name][hot_rows] = hot_totals[name][hot_index[hot_rows]]
            return _to_record_batch(entries)

        return read_entries


def find_shared_entries(
    texts: DataFrame,
    extract_entries: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    dtype: np.dtype,
    key: str,
    aggregates: Sequence[str],
    estimated_entries: Column,
) -> SharedEntries:
    """Extract entries and checkpoint those whose `key`, a 64-bit hash, occurs more than once.

    Entries have the integer fields of `dtype`, starting with the text's `doc_id` and `edition`.
    `aggregates` selects from `holders` (the key's entry count), `top` (its maximum `doc_id`) and
    `origin_<field>` (the fields of its lexicographically smallest entry). `estimated_entries` is
    the approximate number of entries per text and is only used to size the tasks.
    """
    value_fields = [name for name in dtype.names if name != key]
    origin_fields = [(f"origin_{name}", dtype[name]) for name in value_fields]
    agg_dtype = np.dtype(
        [(key, "i8"), ("holders", "i8"), ("top", "i8"), *origin_fields]
    )
    output_dtype = np.dtype(
        [*dtype.descr, *((name, agg_dtype[name]) for name in aggregates)]
    )

    hot_keys_df = hot_keys(
        texts,
        lambda sample: sample.mapInArrow(extract_entries, _to_ddl_schema(dtype)),
        key,
    )
    hot_key_values = hot_keys_df.toArrow()[key].to_numpy()
    num_shards = _estimate_shard_count(texts, estimated_entries)

    def partition_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(extract_entries(batches)):
            rows = _to_structured_array(batch, dtype)
            partition_keys = arrow_to_numpy(batch[key]).copy()
            hot_rows = np.flatnonzero(index_in(partition_keys, hot_key_values) >= 0)
            partition_keys[hot_rows] = _text_partition_keys(rows.take(hot_rows))
            yield _pack_by_shard(rows, _hash_partition(partition_keys, num_shards))

    def aggregate_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _unpack_records(batches, dtype)
        keys = np.ascontiguousarray(rows[key])
        order = np.argsort(keys)
        keys = keys[order]
        is_group_start = run_starts(keys)
        is_hot = index_in(keys, hot_key_values) >= 0
        keep_mask = is_hot | ~(is_group_start & np.roll(is_group_start, -1))
        if keep_mask.any():
            rows, group_starts = rows.take(order[keep_mask]), np.flatnonzero(
                is_group_start[keep_mask]
            )
            key_aggs = _aggregate_by_key(rows, group_starts, key, agg_dtype)
            columns = {name: rows[name] for name in dtype.names}
            columns |= {
                name: np.repeat(key_aggs[name], key_aggs["holders"])
                for name in aggregates
            }
            yield _pack_by_shard(
                _to_structured_array(columns, output_dtype),
                _hash_partition(_text_partition_keys(rows), num_shards),
            )
            if len(
                partial_aggs := key_aggs.compress(is_hot[keep_mask & is_group_start])
            ):
                yield _pack_by_shard(
                    partial_aggs, np.full(len(partial_aggs), _SUBTOTALS_SHARD, np.int32)
                )

    def unpack_subtotals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _to_record_batch(_unpack_records([batch], agg_dtype)) for batch in batches
        )

    packed_df = _apply_by_shard(
        texts.mapInArrow(partition_by_key, _PACKED_SCHEMA),
        num_shards,
        aggregate_shard,
        _PACKED_SCHEMA,
    )
    packed_df = checkpoint(packed_df, "shared-entries")
    hot_totals = np.empty(0, agg_dtype)
    if len(hot_key_values):
        subtotals_df = packed_df.filter(F.col("shard") == _SUBTOTALS_SHARD).mapInArrow(
            unpack_subtotals, _to_ddl_schema(agg_dtype)
        )
        min_origin = F.min(F.struct(*(name for name, _ in origin_fields))).alias(
            "least"
        )
        totals_df = subtotals_df.groupBy(key).agg(
            F.expr("sum(holders) holders"), F.expr("max(top) top"), min_origin
        )
        hot_totals = _to_structured_array(
            totals_df.select(key, "holders", "top", "least.*").toArrow(), agg_dtype
        )
    return SharedEntries(
        packed_df.filter(F.col("shard") != _SUBTOTALS_SHARD),
        num_shards,
        output_dtype,
        key,
        hot_totals,
    )


def _estimate_shard_count(texts: DataFrame, estimated_entries: Column) -> int:
    total_entries = texts.agg(F.sum(estimated_entries)).first()[0] or 0
    parallelism = min(
        get_shuffle_partitions(texts),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    return max(parallelism, ceil(total_entries / ENTRIES_PER_SHARD))


def _apply_by_shard(
    packed_df: DataFrame, num_shards: int, func: Callable, schema: str
) -> DataFrame:
    return (
        packed_df.repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(func, schema)
    )


def _aggregate_by_key(
    rows: np.ndarray, group_starts: np.ndarray, key: str, agg_dtype: np.dtype
) -> np.ndarray:
    """Aggregate `rows` per key. Each key's rows are contiguous and begin at its group start."""
    counts = np.diff(group_starts, append=len(rows))
    max_doc_ids = np.maximum.reduceat(rows["doc_id"], group_starts)
    key_aggs = {key: rows[key][group_starts], "holders": counts, "top": max_doc_ids}
    is_min = True
    for name in (name for name in rows.dtype.names if name != key):
        candidates = np.where(is_min, rows[name], np.iinfo(rows.dtype[name]).max)
        minima = key_aggs[f"origin_{name}"] = np.minimum.reduceat(
            candidates, group_starts
        )
        is_min &= candidates == np.repeat(minima, counts)
    return _to_structured_array(key_aggs, agg_dtype)


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach `ENTRIES_PER_SHARD` rows."""
    buffer, num_rows = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        if (num_rows := num_rows + len(batch)) >= ENTRIES_PER_SHARD:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def _text_partition_keys(rows: np.ndarray) -> np.ndarray:
    return rows["doc_id"] ^ rows["edition"]


def _hash_partition(partition_keys: np.ndarray, num_shards: int) -> np.ndarray:
    return ((hash64(partition_keys.view(np.uint64)) >> 32) * num_shards >> 32).astype(
        np.min_scalar_type(num_shards)
    )


def _pack_by_shard(rows: np.ndarray, shard_ids: np.ndarray) -> pa.RecordBatch:
    order = np.argsort(shard_ids, kind="stable")
    group_starts = np.flatnonzero(run_starts(shard_ids[order]))
    payloads = Ragged(
        rows.take(order).view(np.uint8),
        np.append(group_starts, len(rows)) * rows.itemsize,
    )
    unique_shard_ids = shard_ids[order[group_starts]].astype(np.int32)
    return pa.record_batch({"shard": unique_shard_ids, "parcel": payloads.to_binary()})


def _unpack_records(batches: Iterable[pa.RecordBatch], dtype: np.dtype) -> np.ndarray:
    buffers = (payload.as_buffer() for batch in batches for payload in batch["parcel"])
    return np.frombuffer(bytearray().join(buffers), dtype)


def _to_structured_array(
    columns: dict | pa.RecordBatch | pa.Table, dtype: np.dtype
) -> np.ndarray:
    rows = np.empty(len(columns[dtype.names[0]]), dtype)
    for name in dtype.names:
        rows[name] = np.asarray(columns[name])
    return rows


def _to_record_batch(rows: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {name: np.ascontiguousarray(rows[name]) for name in rows.dtype.names}
    )


def _to_ddl_schema(dtype: np.dtype) -> str:
    return ", ".join(
        f"{name} {'long' if dtype[name].itemsize == 8 else 'int'}"
        for name in dtype.names
    )
