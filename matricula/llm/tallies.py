"""Corpus-wide count aggregation by hashed key, using binary-packed request and response rows.

Each corpus block sends its distinct keys with their local counts, and receives the global sums in
the same order. Keys are hash-partitioned into shards. A key has at most one entry per block, which
limits the skew from hot keys. All entries from one block to one shard are packed into a single row,
at about seven bytes per key. One row per key would take three times the space and be much slower.

A shard receives requests from at most about `fan_in` blocks. Beyond that, aggregation is
hierarchical: blocks are grouped into regions, whose shards send requests to the next level as if
they were blocks. Each task therefore holds about one block's worth of entries, regardless of corpus
size or key frequency, and rows stay densely packed.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import (
    Ragged,
    factorize,
    hash64,
    arrow_to_numpy,
    run_starts,
    prefix_sums,
)
from matricula.llm.tables import checkpoint

COUNT_REQUEST_SCHEMA = "block long, shard long, keys binary, counts binary"

_COUNT_RESPONSE_SCHEMA = "block long, shard long, sums binary, owned long"
# A key's high bits select its shard. The low 48 bits identify it among the shard's ~1M keys.
_KEY_BYTES = 6


def encode_varints(values: Ragged) -> Ragged:
    """Encode rows of non-negative integers as varints (7 data bits and a continuation bit)."""
    byte_counts = np.ones(len(values.values), np.int8)
    for shift in range(7, int(values.values.max(initial=0)).bit_length(), 7):
        byte_counts += values.values >= 1 << shift
    offsets = prefix_sums(byte_counts)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    remaining = values.values
    while len(remaining):
        has_more = remaining >= 0x80
        data[positions] = remaining.astype(np.uint8) | has_more.view(np.uint8) * 0x80
        positions = positions[has_more] + 1
        remaining = remaining[has_more] >> 7
    return Ragged(data, offsets[values.bounds])


def decode_varints(data: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data < 0x80)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] >= 0x80)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 0x7F
        has_more = data[positions - 1] >= 0x80
        pending = pending[has_more]
        positions = positions[has_more] - 1
    return values


def build_count_requests(
    block: int, keys: np.ndarray, counts: Sequence[np.ndarray], num_shards: int
) -> pa.RecordBatch:
    """Build a block's `COUNT_REQUEST_SCHEMA` rows from its distinct keys and count columns."""
    order, shard_ids = _sort_by_shard(keys, num_shards)
    starts = np.flatnonzero(run_starts(shard_ids))
    bounds = np.append(starts, len(keys))
    truncated_keys = (
        keys[order].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_KEY_BYTES]
    )
    flat_counts = np.column_stack([column[order] for column in counts]).ravel()
    return pa.record_batch(
        {
            "block": np.full(len(starts), block),
            "shard": shard_ids[starts].astype(np.int64),
            "keys": Ragged(truncated_keys.ravel(), bounds * _KEY_BYTES).to_binary(),
            "counts": encode_varints(
                Ragged(flat_counts, bounds * len(counts))
            ).to_binary(),
        }
    )


def aggregate_count_requests(
    requests: DataFrame, num_blocks: int, fan_in: int
) -> DataFrame:
    """Sum counts across blocks and return one (block, shard, sums, owned) response per request.

    `num_blocks` is the input size measured in full blocks. Each key is owned by exactly one of the
    blocks whose first count for it is positive, so aggregating over the owned keys of all blocks
    counts each key once.
    """
    if num_blocks > fan_in:
        return _aggregate_by_region(requests, -(-num_blocks // fan_in), fan_in)

    def aggregate_shard(shard_requests: pa.Table) -> pa.Table:
        shard_counts = _ShardCounts(shard_requests)
        return shard_counts.answers(shard_counts.sums[0] > 0, shard_counts.sums)

    return requests.groupBy("shard").applyInArrow(
        aggregate_shard, _COUNT_RESPONSE_SCHEMA
    )


def group_responses_by_block(responses: DataFrame, output_col: str) -> DataFrame:
    """Collect each block's responses into `output_col`, in the shard order that `read` expects."""
    sorted_responses = F.sort_array(F.collect_list(F.struct("shard", "sums")))
    return responses.groupBy("block").agg(sorted_responses["sums"].alias(output_col))


def read(
    responses: pa.Array, keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block's responses into an ownership mask over `keys` and a row of sums per count."""
    decoded = decode_varints(Ragged.of_bytes(responses).values).reshape(len(keys), -1)
    sums = np.empty(decoded.T.shape, np.int64)
    sums[:, _sort_by_shard(keys, num_shards)[0]] = decoded.T
    is_owner = sums[0] & 1 == 1
    sums[0] >>= 1
    return is_owner, sums


class _ShardCounts:
    """One shard's aggregated requests: the distinct `keys` and a row of `sums` per count column."""

    def __init__(self, requests: pa.Table):
        requests = requests.sort_by("block")
        truncated_keys = Ragged.of_bytes(requests["keys"])
        keys = np.zeros((len(truncated_keys.values) // _KEY_BYTES, 8), np.uint8)
        keys[:, :_KEY_BYTES] = truncated_keys.values.reshape(-1, _KEY_BYTES)
        codes, self.keys = factorize(keys.view("<u8").ravel())
        counts = decode_varints(Ragged.of_bytes(requests["counts"]).values).reshape(
            len(codes), -1
        )
        self.sums = np.array(
            [np.bincount(codes, column) for column in counts.T], np.int64
        )
        self._askers = requests.select(["block", "shard"])
        self._entries = Ragged(codes, truncated_keys.bounds // _KEY_BYTES)
        self._holders = np.flatnonzero(counts[:, 0])

    def answers(self, owned_mask: np.ndarray, totals: np.ndarray) -> pa.Table:
        """Build a response for each block with the `totals` of its keys.

        Each key in `owned_mask` is assigned to the first block whose first count for it is positive.
        """
        entries = self._entries
        codes = self._entries.values
        owner_indices = np.full(len(self.keys), len(codes))
        np.minimum.at(owner_indices, codes[self._holders], self._holders)
        is_owner = np.zeros(len(codes), bool)
        is_owner[owner_indices[owned_mask]] = True
        payload = np.column_stack(
            [totals[0][codes] << 1 | is_owner, *(row[codes] for row in totals[1:])]
        )
        sums = encode_varints(
            Ragged(payload.ravel(), entries.bounds * len(totals))
        ).to_binary()
        columns = [*self._askers.columns, sums, entries.sums(is_owner)]
        return pa.table(columns, ["block", "shard", "sums", "owned"])


def _aggregate_by_region(
    requests: DataFrame, num_regions: int, fan_in: int
) -> DataFrame:
    """Pre-aggregate per region, sum across regions, and propagate the totals back to the blocks."""
    num_subshards = min(num_regions, fan_in)

    def get_parent_keys(shard_counts: _ShardCounts) -> np.ndarray:
        return (
            shard_counts.keys | hash64(shard_counts.keys, num_regions) << 8 * _KEY_BYTES
        )

    def build_parent_requests(shard_requests: pa.Table) -> pa.Table:
        shard_counts = _ShardCounts(shard_requests)
        region = shard_requests["region"][0].as_py()
        shard = shard_requests["shard"][0].as_py()
        parent_requests = pa.table(
            build_count_requests(
                region, get_parent_keys(shard_counts), shard_counts.sums, num_subshards
            )
        )
        return parent_requests.set_column(
            1,
            "shard",
            pa.array(shard * num_subshards + arrow_to_numpy(parent_requests["shard"])),
        )

    def propagate_totals(
        shard_requests: pa.Table, parent_responses: pa.Table
    ) -> pa.Table:
        shard_counts = _ShardCounts(shard_requests)
        return shard_counts.answers(
            *read(
                parent_responses.sort_by("part")["sums"],
                get_parent_keys(shard_counts),
                num_subshards,
            )
        )

    with_region = requests.withColumn(
        "region", F.pmod(F.xxhash64("block"), F.lit(num_regions))
    )
    by_region = checkpoint(with_region, "questions").groupBy("region", "shard")
    responses = aggregate_count_requests(
        by_region.applyInArrow(build_parent_requests, COUNT_REQUEST_SCHEMA),
        num_regions,
        fan_in,
    )
    responses = checkpoint(
        responses.selectExpr("block AS region", "shard AS part", "sums"), "replies"
    )
    responses = responses.withColumn("shard", F.expr(f"part DIV {num_subshards}"))
    return by_region.cogroup(responses.groupBy("region", "shard")).applyInArrow(
        propagate_totals, _COUNT_RESPONSE_SCHEMA
    )


def _sort_by_shard(keys: np.ndarray, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
    shard_ids = ((keys >> 32) * np.uint64(num_shards) >> 32).astype(
        np.min_scalar_type(num_shards)
    )
    order = np.argsort(shard_ids, kind="stable")
    return order, shard_ids[order]
