"""Arrow batch kernels for `substring_dedup`: windowing, interval joins, verification and removal.

Positions are shingle offsets within a text, so position `i` is also word `i`. A run is the shingles
of `min_words` consecutive words, and is identified by its start position.
"""

from dataclasses import dataclass
from math import comb

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from matricula.llm.arrays import (
    Ragged,
    index_in,
    flatten_struct_lists,
    hash64,
    arrow_to_numpy,
    overlapping_combinations,
    find_overlaps,
    batch_slices,
    run_starts,
    prefix_sums,
    concat_ranges,
    build_struct_lists,
)
from matricula.llm.compact_windows import compact_windows, sliding_extreme
from matricula.llm.words import build_shingles, split_words, build_text_shingles

SHINGLES_PER_CHUNK = 64
MAX_WINDOW_GROUPS_PER_RUN = 256

# The row index is packed into the high 32 bits of a position, so one sweep handles many rows.
_POSITION_MASK = (1 << 32) - 1
_RUN_BATCH_SIZE = 8192


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Similarity threshold and MinHash settings for detecting repeated passages.

    Two runs of `min_words` words match if the Jaccard similarity of their shingles is at least
    `percent`. They are compared if at least `enough` of their `hashes` min-hashes collide. With the
    defaults, recall is 98% for runs at exactly 80% similarity; a longer passage contains many runs,
    each with that chance of being detected.
    """

    min_words: int = 50
    shingle_words: int = 5
    percent: int = 80
    hashes: int = 6
    enough: int = 3

    def __post_init__(self):
        if not (
            0 < self.shingle_words <= self.min_words and 0 < self.enough <= self.hashes
        ):
            raise ValueError(
                "A shingle must fit a passage, and `enough` must not exceed `hashes`"
            )
        if comb(self.hashes, self.enough) > MAX_WINDOW_GROUPS_PER_RUN:
            raise ValueError(
                f"Over {MAX_WINDOW_GROUPS_PER_RUN} ways to choose `enough` of `hashes`"
            )

    @property
    def width(self) -> int:
        """The number of shingles in a run."""
        return self.min_words - self.shingle_words + 1


def compute_windows(docs: pa.RecordBatch, rule: SubstringDedupConfig) -> pa.RecordBatch:
    """Return the min-hash and range of run starts of each compact window, per hash function."""
    stream, offsets = build_text_shingles(docs["text"], rule.shingle_words).spaced(1)
    windows = []
    for hash_idx, multiplier in enumerate(
        hash64(np.arange(rule.hashes, dtype=np.uint64)) | 1
    ):
        ranks = np.maximum((stream * multiplier >> 32).astype(np.uint32), stream > 0)
        nodes = compact_windows(ranks, rule.width)
        windows.append(
            (
                hash64(stream[nodes.first], hash_idx).view(np.int64),
                *nodes.starts(rule.width),
            )
        )
    min_hashes, starts, ends = map(np.concatenate, zip(*windows))
    rows = np.searchsorted(offsets, starts, "right") - 1
    return _with_text_key(
        docs,
        rows,
        min_hash=min_hashes,
        first=(starts - offsets[rows]).astype(np.int32),
        end=(ends - offsets[rows]).astype(np.int32),
    )


def interval_join(docs: pa.RecordBatch, rule: SubstringDedupConfig) -> pa.RecordBatch:
    """Join each document's `collisions`, which must be sorted by source, across hash functions.

    The result has these columns in addition to the text key:

    - `wanted`: chunks of earlier documents to verify, where enough colliding windows overlap in
      both documents.
    - `contested`: runs with so many min-hashes attributed to earlier windows that a later duplicate
      could not find them.
    - `joints`: window groups whose windows first occurred in different runs.
    - `together`: runs covered by window groups whose windows first occurred in the same run.
    """
    rows, collisions = flatten_struct_lists(docs["collisions"])
    rows = rows[arrow_to_numpy(collisions["later"])]
    later = collisions.filter(collisions["later"])
    source, edition, source_first, source_end, first, end = map(
        arrow_to_numpy, later.columns[:6]
    )
    contested = find_overlaps(
        rows << 32 | first, rows << 32 | end, rule.hashes - rule.enough + 1
    )

    is_new_pair = run_starts(rows, source, edition)
    pair_key = (np.cumsum(is_new_pair) - 1) << 32
    overlap_first, overlap_end = find_overlaps(
        pair_key | first, pair_key | end, rule.enough
    )
    num_started = np.searchsorted(overlap_first, pair_key | end)
    intersects = num_started > np.searchsorted(overlap_end, pair_key | first, "right")
    eligible = intersects & (source != arrow_to_numpy(docs["doc_id"])[rows])
    low, high = find_overlaps(
        (pair_key | source_first)[eligible],
        (pair_key | source_end)[eligible],
        rule.enough,
    )

    # Pad by one run so that a match can extend through regions where fewer hashes collide.
    base = low & ~_POSITION_MASK
    low = base | np.maximum(low - base - rule.width, 0) // SHINGLES_PER_CHUNK
    high = base | (high - base + 2 * rule.width) // SHINGLES_PER_CHUNK + 1
    low, high = find_overlaps(low, high)
    chunk_keys = concat_ranges(low, high - low)
    pair_idx = np.flatnonzero(is_new_pair)[chunk_keys >> 32]
    candidates = {
        "source": source[pair_idx],
        "source_edition": edition[pair_idx],
        "piece": chunk_keys & _POSITION_MASK,
    }
    return _with_text_key(
        docs,
        np.arange(len(docs)),
        wanted=build_struct_lists(rows[pair_idx], len(docs), **candidates),
        contested=build_struct_lists(
            contested[0] >> 32,
            len(docs),
            first=contested[0] & _POSITION_MASK,
            end=contested[1] & _POSITION_MASK,
        ),
        **_find_window_groups(docs, rule),
    )


def explode_window_groups(docs: pa.RecordBatch) -> pa.RecordBatch:
    """Explode `joints` into one row per window group, casting the `asks` flag to 1 or 0."""
    rows, groups = flatten_struct_lists(docs["joints"])
    columns = {name: groups[name] for name in ("min_hash", "first", "end")}
    return _with_text_key(docs, rows, **columns, asks=groups["asks"].cast(pa.int32()))


def aggregate_window_groups(groups: pa.RecordBatch) -> pa.RecordBatch:
    """Aggregate window groups per text into covered runs (`scattered`) and requested `origins`."""
    groups = groups.sort_by([("doc_id", "ascending"), ("edition", "ascending")])
    location_cols = ("doc_id", "edition", "first", "end")
    doc_id, edition, first, end = (
        arrow_to_numpy(groups[name]) for name in location_cols
    )
    is_new_text = run_starts(doc_id, edition)
    rows = np.cumsum(is_new_text) - 1
    starts = np.flatnonzero(is_new_text)
    low, high = find_overlaps(rows << 32 | first, rows << 32 | end)
    scattered = build_struct_lists(
        low >> 32, len(starts), first=low & _POSITION_MASK, end=high & _POSITION_MASK
    )

    origin = {name: arrow_to_numpy(groups[f"origin_{name}"]) for name in location_cols}
    lookups = np.flatnonzero(
        (arrow_to_numpy(groups["asks"]) > 0) & (origin["doc_id"] < doc_id)
    )
    lookups = lookups[
        np.lexsort([column[lookups] for column in (*origin.values(), rows)])
    ]
    lookups = lookups[
        run_starts(*(column[lookups] for column in (*origin.values(), rows)))
    ]
    origins = build_struct_lists(
        rows[lookups], len(starts), **{n: origin[n][lookups] for n in location_cols}
    )
    return _with_text_key(groups, starts, scattered=scattered, origins=origins)


def chunk_shingles(docs: pa.RecordBatch, rule: SubstringDedupConfig) -> pa.RecordBatch:
    """Split each text's shingles into numbered chunks, one per row."""
    hashes = build_text_shingles(docs["text"], rule.shingle_words)
    counts = -(-hashes.sizes // SHINGLES_PER_CHUNK)
    rows = np.repeat(np.arange(len(docs)), counts)
    chunk_idx = concat_ranges(np.zeros_like(counts), counts)
    bounds = np.append(
        hashes.bounds[rows] + chunk_idx * SHINGLES_PER_CHUNK, len(hashes.values)
    )
    return _with_text_key(
        docs, rows, piece=chunk_idx, shingles=Ragged(hashes.values, bounds).to_lists()
    )


def verify_candidates(
    docs: pa.RecordBatch, rule: SubstringDedupConfig
) -> pa.RecordBatch:
    """Compare each text with its sorted candidate chunks (`pieces`) from earlier documents.

    The result has these columns in addition to the text key:

    - `matches`: consecutive runs found in one `source`, with the shared words from `low` to `high`.
    - `verbatim`: runs with an exact match.
    - `unsettled`: hashes of the `contested` runs without an exact match.
    """
    width, num_docs = rule.width, len(docs)
    stream, offsets, salts = _salted_shingles(docs, rule)
    source_stream, source_ids = _concat_source_chunks(docs["pieces"], salts, width)

    run_hashes = _rolling_sums(stream, width)
    match_pos = index_in(run_hashes, _rolling_sums(source_stream, width)).astype(
        np.int64
    )
    is_exact = match_pos >= 0
    source_pos = index_in(stream, source_stream)
    fuzzy_runs, fuzzy_match_pos = _find_matching_runs(
        stream, source_stream, source_pos, ~is_exact, rule
    )
    match_pos[fuzzy_runs] = fuzzy_match_pos

    starts = np.flatnonzero(match_pos >= 0)
    shared = np.flatnonzero(source_pos >= 0)
    source = source_ids[match_pos[starts]]
    is_new_span = run_starts(source, starts - np.arange(len(starts)))
    first_runs = starts[is_new_span]
    last_runs = starts[np.roll(is_new_span, -1)]
    low = shared[np.searchsorted(shared, first_runs)]
    high = shared[np.searchsorted(shared, last_runs + width) - 1] + rule.shingle_words
    rows, spans = _to_row_positions(
        offsets, first=first_runs, end=last_runs + 1, low=low, high=high
    )
    first, end = find_overlaps(np.flatnonzero(is_exact), np.flatnonzero(is_exact) + 1)
    exact_rows, exact_spans = _to_row_positions(offsets, first=first, end=end)

    run_rows, contested = flatten_struct_lists(docs["contested"])
    first, end = map(arrow_to_numpy, contested.columns)
    run_pos = concat_ranges(offsets[run_rows] + first, end - first)
    run_rows = np.repeat(run_rows, end - first)
    run_pos, run_rows = run_pos[~is_exact[run_pos]], run_rows[~is_exact[run_pos]]
    unresolved = Ragged.of_owners(
        run_hashes[run_pos] - salts[run_rows] * np.uint64(width), run_rows, num_docs
    )
    return _with_text_key(
        docs,
        np.arange(num_docs),
        matches=build_struct_lists(rows, num_docs, **spans, source=source[is_new_span]),
        verbatim=build_struct_lists(exact_rows, num_docs, **exact_spans),
        unsettled=unresolved.distinct().to_lists(),
    )


def build_postings(docs: pa.RecordBatch, rule: SubstringDedupConfig) -> pa.RecordBatch:
    """Build an inverted index posting for each `shingle` in an original run.

    `place` is its position, and `fewest` is the minimum set size of the original runs covering it.
    """
    stream, offsets, salts = _salted_shingles(docs, rule)
    is_original = _original_runs(docs, stream, offsets, salts, rule.width)
    starts = np.flatnonzero(is_original)
    span_starts, span_ends = find_overlaps(starts, starts + rule.width)
    positions = concat_ranges(span_starts, span_ends - span_starts)
    rows, row_positions = _to_row_positions(offsets, first=positions)
    sizes = _distinct_counts(stream, stream != 0, rule.width)
    return _with_text_key(
        docs,
        rows,
        shingle=(stream[positions] - salts[rows]).view(np.int64),
        fewest=_min_covering_size(positions, sizes, is_original, rule.width).astype(
            np.int32
        ),
        place=row_positions["first"].astype(np.int32),
    )


def build_probes(docs: pa.RecordBatch, rule: SubstringDedupConfig) -> pa.RecordBatch:
    """Build index probes from the rarest shingles of each unmatched original `run`.

    Runs with too few shared (`borrowed`) shingles to reach the similarity threshold are skipped.
    """
    stream, offsets, salts = _salted_shingles(docs, rule)
    unmatched = _original_runs(docs, stream, offsets, salts, rule.width)
    unmatched[_interval_mask(docs["matches"], offsets)] = False
    rows, shared = flatten_struct_lists(docs["borrowed"])
    frequencies = np.zeros(len(stream), np.int64)
    capped_counts = np.minimum(arrow_to_numpy(shared["holders"]), _POSITION_MASK >> 1)
    frequencies[offsets[rows] + arrow_to_numpy(shared["place"])] = capped_counts
    sizes, num_shared = _count_distinct_and_shared(
        stream, stream != 0, frequencies > 0, rule.width
    )
    starts = np.flatnonzero(unmatched & (100 * num_shared >= rule.percent * sizes))
    starts, positions, max_sizes = _select_prefix_shingles(
        stream, starts, frequencies, rule
    )
    rows, row_positions = _to_row_positions(offsets, first=starts)
    shingle = (stream[positions] - salts[rows]).view(np.int64)
    return _with_text_key(
        docs, rows, run=row_positions["first"], shingle=shingle, largest=max_sizes
    )


def match_tile(tile: pa.RecordBatch, rule: SubstringDedupConfig) -> pa.RecordBatch:
    """Compare one tile's query `runs` (in `own_pieces`) with source runs containing its `shingle`.

    Returns each `run` that matches one in the chunks (`pieces`) of an earlier document, with the
    earliest such `source` and the words from `low` to `high` shared with those earlier chunks.
    """
    width, percent = rule.width, rule.percent
    queries, query_shingles = _extract_query_runs(tile, width)
    doc_id = arrow_to_numpy(queries["doc_id"])
    run = arrow_to_numpy(queries["run"])
    source_stream, source_ids = _concat_source_chunks(
        tile["pieces"], np.zeros(1, np.uint64), 1
    )
    is_valid = source_stream != 1
    is_key = source_stream.view(np.int64) == tile["shingle"][0].as_py()
    starts = np.flatnonzero(
        (_rolling_sums(is_valid, width) == width) & (_rolling_sums(is_key, width) > 0)
    )
    size_sums = (
        _distinct_counts(source_stream, is_valid, width)[starts, None]
        + _set_sizes(query_shingles)
    ).astype("i4")

    # Prefix sums of shingle membership bound each query run's overlap with all source runs at once.
    vocabulary = np.unique(query_shingles)
    membership = np.zeros(
        (len(vocabulary) + 1, len(query_shingles)), np.min_scalar_type(width)
    )
    membership[
        np.searchsorted(vocabulary, query_shingles),
        np.arange(len(query_shingles))[:, None],
    ] = 1
    totals = membership[index_in(source_stream, vocabulary)].cumsum(
        axis=0, dtype=membership.dtype
    )
    max_overlap = (totals[starts + width - 1] - totals[starts - 1]).astype("i4")
    is_candidate = ((100 + percent) * max_overlap >= percent * size_sums) & (
        source_ids[starts, None] < doc_id
    )

    no_match = len(starts)
    pairs = np.flatnonzero(is_candidate)
    match_idx = np.full(len(query_shingles), no_match)
    source_runs = sliding_window_view(source_stream, width)
    for offset in range(0, len(pairs), _RUN_BATCH_SIZE):
        batch = pairs[offset : offset + _RUN_BATCH_SIZE]
        source_idx, query_idx = np.divmod(
            batch[match_idx[batch % len(query_shingles)] == no_match],
            len(query_shingles),
        )
        union = _set_sizes(
            np.hstack([query_shingles[query_idx], source_runs[starts[source_idx]]])
        )
        is_similar = 100 * (size_sums[source_idx, query_idx] - union) >= percent * union
        np.minimum.at(match_idx, query_idx[is_similar], source_idx[is_similar])

    matched = np.flatnonzero(match_idx != no_match)
    source_pos = index_in(query_shingles[matched].ravel(), source_stream).reshape(
        -1, width
    )
    is_shared = (source_pos >= 0) & (source_ids[source_pos] < doc_id[matched, None])
    return _with_text_key(
        queries,
        matched,
        run=run[matched],
        low=run[matched] + is_shared.argmax(axis=1),
        high=run[matched] + rule.min_words - is_shared[:, ::-1].argmax(axis=1),
        source=source_ids[starts[match_idx[matched]]],
    )


def merge_matches(docs: pa.RecordBatch, rule: SubstringDedupConfig) -> pa.RecordBatch:
    """Merge overlapping `matches`; return spans of at least `min_words` words and `source_ids`."""
    rows, matches = flatten_struct_lists(docs["matches"])
    first, end, low, high, source = map(arrow_to_numpy, matches.columns)
    span_starts, _ = find_overlaps(
        rows << 32 | first, rows << 32 | end - 1 + rule.width
    )
    span_idx = np.searchsorted(span_starts, rows << 32 | first, "right") - 1
    lows = np.full_like(span_starts, _POSITION_MASK)
    highs = np.zeros_like(span_starts)
    np.minimum.at(lows, span_idx, low)
    np.maximum.at(highs, span_idx, high)
    is_long = highs - lows >= rule.min_words
    in_long_span = is_long[span_idx]
    return _with_text_key(
        docs,
        np.arange(len(docs)),
        matches=build_struct_lists(
            span_starts[is_long] >> 32,
            len(docs),
            first=lows[is_long],
            end=highs[is_long],
        ),
        source_ids=Ragged.of_owners(source[in_long_span], rows[in_long_span], len(docs))
        .distinct()
        .to_lists(),
    )


def remove_spans(
    texts: pa.Array, matches: pa.Array, repeated: pa.Array, rule: SubstringDedupConfig
) -> pa.StructArray:
    """Remove the word spans in `matches` and the runs whose hash is in `repeated`."""
    words = split_words(texts)
    word_offsets = words.hashes.bounds
    rows, spans = flatten_struct_lists(matches)
    starts, ends = (
        word_offsets[rows] + arrow_to_numpy(column) for column in spans.columns
    )

    shingles = build_shingles(words.hashes, rule.shingle_words)
    repeated_hashes = Ragged.of_lists(repeated)
    counts = np.maximum(shingles.sizes - rule.width + 1, 0) * (
        repeated_hashes.sizes > 0
    )
    rows, positions = np.repeat(np.arange(len(shingles)), counts), concat_ranges(
        shingles.bounds[:-1], counts
    )
    run_hashes = _rolling_sums(shingles.values, rule.width)[positions].view(np.int64)
    is_repeated = (
        index_in(run_hashes + rows, repeated_hashes.values + repeated_hashes.owners())
        >= 0
    )
    repeat_starts = (positions + (word_offsets - shingles.bounds)[rows])[is_repeated]

    # Leave a gap after each text so that spans of adjacent texts are not merged.
    starts = np.append(starts, repeat_starts)
    ends = np.append(ends, repeat_starts + rule.min_words)
    rows = np.searchsorted(word_offsets, starts, "right") - 1
    starts, ends = find_overlaps(rows << 32 | starts, rows << 32 | ends)
    rows, starts, ends = starts >> 32, starts & _POSITION_MASK, ends & _POSITION_MASK

    data = words.text.values
    bounds = words.text.bounds
    byte_starts = words.starts[starts]
    byte_ends = np.minimum(np.append(words.starts, len(data))[ends], bounds[rows + 1])
    edges = np.concatenate(
        [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
    )
    keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
    removed = Ragged.of_owners(byte_ends - byte_starts, rows, len(shingles))
    remaining = Ragged(
        data[keep_mask], bounds - prefix_sums(removed.sums(removed.values))
    )
    continuation_bytes = np.flatnonzero(data & 0xC0 == 0x80)

    def to_char_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuation_bytes, byte_offsets)

    text_starts = to_char_offsets(bounds[rows])
    spans = {
        "start": to_char_offsets(byte_starts) - text_starts,
        "end": to_char_offsets(byte_ends) - text_starts,
    }
    result = {
        "text": remaining.to_binary().view(pa.string()),
        "removed_words": removed.sums(ends - starts),
        "spans": build_struct_lists(rows, len(shingles), **spans),
    }
    return pa.record_batch(result).to_struct_array()


def _with_text_key(docs: pa.RecordBatch, rows: np.ndarray, **columns) -> pa.RecordBatch:
    """Build a batch from `columns`, preceded by the `doc_id` and `edition` of the given `rows`."""
    key_columns = {name: docs[name].take(rows) for name in ("doc_id", "edition")}
    return pa.record_batch(key_columns | columns)


def _salted_shingles(
    docs: pa.RecordBatch, rule: SubstringDedupConfig
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the salted shingles with `width` zeros around each row, the row offsets and salts."""
    shingles = build_text_shingles(docs["text"], rule.shingle_words)
    # Salt each row's shingles differently so that a single lookup can cover the whole batch.
    salts = hash64(np.arange(len(docs), dtype=np.uint64))
    return (
        *Ragged(shingles.values + salts[shingles.owners()], shingles.bounds).spaced(
            rule.width
        ),
        salts,
    )


def _to_row_positions(
    offsets: np.ndarray, **positions: np.ndarray
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return the row of each `first` stream position, and all `positions` relative to that row."""
    rows = np.searchsorted(offsets, positions["first"], "right") - 1
    return rows, {name: pos - offsets[rows] for name, pos in positions.items()}


def _interval_mask(intervals: pa.Array, offsets: np.ndarray) -> np.ndarray:
    """Return the stream positions covered by each row's `intervals`."""
    rows, fields = flatten_struct_lists(intervals)
    first, end = map(arrow_to_numpy, fields.columns[:2])
    return concat_ranges(offsets[rows] + first, end - first)


def _original_runs(
    docs: pa.RecordBatch,
    stream: np.ndarray,
    offsets: np.ndarray,
    salts: np.ndarray,
    width: int,
) -> np.ndarray:
    """Return a mask of the `alike` runs that have no exact duplicate in an earlier text."""
    run_hashes = _rolling_sums(stream, width)
    is_original = np.zeros(len(run_hashes), bool)
    is_original[_interval_mask(docs["alike"], offsets)] = True
    is_original[_interval_mask(docs["verbatim"], offsets)] = False
    repeated = Ragged.of_lists(docs["repeated"])
    salted = repeated.values.view(np.uint64) + salts[repeated.owners()] * np.uint64(
        width
    )
    starts = np.flatnonzero(is_original)
    is_original[starts] = index_in(run_hashes[starts], salted) < 0
    return is_original


def _find_window_groups(
    docs: pa.RecordBatch, rule: SubstringDedupConfig
) -> dict[str, pa.ListArray]:
    """Find each text's window groups, split by whether their windows first occurred in one run.

    A window group is `enough` overlapping windows, and represents the runs that have all of their
    min-hashes. Groups whose windows did not first occur in one run of one text are returned as
    `joints`. Their `asks` flag requests a lookup of the group's earliest occurrence, unless all of
    its runs already have a candidate source. For the other groups only the runs are returned, as
    `together`.
    """
    rows, collisions = flatten_struct_lists(docs["collisions"])
    ordered = collisions.take(
        np.argsort(rows << 32 | arrow_to_numpy(collisions["first"]))
    )
    source, edition, source_first, source_end, first, end = map(
        arrow_to_numpy, ordered.columns[:6]
    )
    first, end = rows << 32 | first, rows << 32 | end
    members = overlapping_combinations(first, end, rule.enough)
    first = first[members[-1]]
    end = end[members].min(axis=0)

    colocated = source_first[members].max(axis=0) < source_end[members].min(axis=0)
    for column in (source, edition):
        colocated &= (column[members[1:]] == column[members[0]]).all(axis=0)
    is_external = (source != arrow_to_numpy(docs["doc_id"])[rows])[members].all(axis=0)
    covered_first, covered_end = find_overlaps(
        first[colocated & is_external], end[colocated & is_external]
    )
    low, high = find_overlaps(first[colocated], end[colocated])

    first, end = first[~colocated], end[~colocated]
    is_covered = (
        end
        <= np.append(covered_end, 0)[np.searchsorted(covered_first, first, "right") - 1]
    )
    scattered = build_struct_lists(
        first >> 32,
        len(docs),
        min_hash=arrow_to_numpy(ordered["min_hash"])[members[:, ~colocated]].sum(
            axis=0
        ),
        first=(first & _POSITION_MASK).astype(np.int32),
        end=(end & _POSITION_MASK).astype(np.int32),
        asks=is_external[~colocated] & ~is_covered,
    )
    runs = build_struct_lists(
        low >> 32, len(docs), first=low & _POSITION_MASK, end=high & _POSITION_MASK
    )
    return {"joints": scattered, "together": runs}


def _rolling_sums(values: np.ndarray, width: int) -> np.ndarray:
    totals = prefix_sums(values)
    return totals[width:] - totals[:-width]


def _concat_source_chunks(
    chunks: pa.Array, salts: np.ndarray, gap: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all chunks' salted shingles, joining consecutive chunks, and each position's source."""
    rows, fields = flatten_struct_lists(chunks)
    source, edition, chunk_idx = map(arrow_to_numpy, fields.columns[:3])
    hashes = Ragged.of_lists(fields["shingles"])
    is_new_segment = run_starts(
        rows, source, edition, chunk_idx - np.arange(len(chunk_idx))
    )
    bounds = np.append(hashes.bounds[:-1][is_new_segment], len(hashes.values))
    salted = hashes.values.view(np.uint64) + np.repeat(salts[rows], hashes.sizes)
    sources = Ragged(np.repeat(source, hashes.sizes), bounds)
    return Ragged(salted, bounds).spaced(gap, filler=1)[0], sources.spaced(gap)[0]


def _extract_query_runs(
    tile: pa.RecordBatch, width: int
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return a tile's query `runs` and a matrix with one row of shingles per run."""
    queries = flatten_struct_lists(tile["runs"])[1]
    fields = flatten_struct_lists(tile["own_pieces"])[1]
    hashes = Ragged.of_lists(fields["shingles"])
    chunk_offsets = dict(
        zip(
            zip(*(arrow_to_numpy(c).tolist() for c in fields.columns[:3])),
            hashes.bounds,
        )
    )
    starts = [
        chunk_offsets[doc_id, edition, run // SHINGLES_PER_CHUNK]
        + run % SHINGLES_PER_CHUNK
        for doc_id, edition, run in zip(
            *(arrow_to_numpy(c).tolist() for c in queries.columns)
        )
    ]
    return queries, sliding_window_view(hashes.values.view(np.uint64), width)[starts]


def _find_matching_runs(
    stream: np.ndarray,
    source_stream: np.ndarray,
    source_pos: np.ndarray,
    run_mask: np.ndarray,
    rule: SubstringDedupConfig,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs in `run_mask` that match a run of `source_stream`, and one match for each.

    Most runs match when aligned on the first occurrence of their middle shingle. The rest are
    compared with every source run that contains one of their rarest shingles, until one matches.
    """
    width, percent = rule.width, rule.percent
    sizes, num_shared = _count_distinct_and_shared(
        stream, stream != 0, source_pos >= 0, width
    )
    starts = np.flatnonzero(
        run_mask & (num_shared > 0) & (100 * num_shared >= percent * sizes)
    )
    if not len(starts):
        return starts, starts
    codes = index_in(source_stream, stream).astype(np.int64)
    source_sizes, source_num_shared = _count_distinct_and_shared(
        source_stream, source_stream != 1, codes >= 0, width
    )
    query_runs, source_runs = (
        sliding_window_view(x.astype(np.uint32), width) for x in (stream, source_stream)
    )
    no_match = len(source_stream)
    match_pos = np.full(len(sizes), no_match)

    def verify_pairs(query_idx: np.ndarray, source_idx: np.ndarray) -> None:
        max_overlap = np.minimum(num_shared[query_idx], source_num_shared[source_idx])
        is_candidate = (100 + percent) * max_overlap >= percent * (
            sizes[query_idx] + source_sizes[source_idx]
        )
        pairs = np.sort(query_idx[is_candidate] << 32 | source_idx[is_candidate])
        pairs = pairs[run_starts(pairs)]
        for offset in range(0, len(pairs), _RUN_BATCH_SIZE):
            query_idx, source_idx = np.divmod(
                pairs[offset : offset + _RUN_BATCH_SIZE], 1 << 32
            )
            union = _set_sizes(
                np.hstack([query_runs[query_idx], source_runs[source_idx]])
            )
            is_similar = (
                100 * (sizes[query_idx] + source_sizes[source_idx] - union)
                >= percent * union
            )
            np.minimum.at(match_pos, query_idx[is_similar], source_idx[is_similar])

    shared = np.flatnonzero(source_pos >= 0)
    midpoints = shared[np.searchsorted(shared, starts) + num_shared[starts] // 2]
    verify_pairs(starts, source_pos[midpoints] - (midpoints - starts))

    postings = np.flatnonzero(codes >= 0)
    keys = codes[postings] << 32 | _min_covering_size(
        postings, source_sizes, source_num_shared > 0, width
    )
    order = np.argsort(keys, kind="stable")
    postings, keys = postings[order], keys[order]
    frequencies = np.where(
        source_pos >= 0, np.bincount(codes[postings])[codes[source_pos]], 0
    )
    probe_runs, probe_codes, max_sizes = _select_prefix_shingles(
        stream, starts[match_pos[starts] == no_match], frequencies, rule
    )
    low = np.searchsorted(keys, probe_codes << 32)
    high = np.searchsorted(keys, probe_codes << 32 | max_sizes, "right")
    step = 1
    while (pending := (low < high) & (match_pos[probe_runs] == no_match)).any():
        probe_runs = probe_runs[pending]
        low = low[pending]
        high = high[pending]
        counts = np.minimum(high - low, step)
        for batch in batch_slices(counts, _RUN_BATCH_SIZE):
            candidates = postings[
                concat_ranges(low[batch], counts[batch]), None
            ] - np.arange(width)
            verify_pairs(
                np.repeat(probe_runs[batch], counts[batch] * width), candidates.ravel()
            )
        low = low + counts
        step = min(2 * step, _RUN_BATCH_SIZE)
    matched = np.flatnonzero(match_pos != no_match)
    return matched, match_pos[matched]


def _select_prefix_shingles(
    stream: np.ndarray,
    starts: np.ndarray,
    frequencies: np.ndarray,
    rule: SubstringDedupConfig,
) -> np.ndarray:
    """Apply prefix filtering: select each run's rarest shingles, one of which any match must have.

    Returns three rows: the run, the shingle's first position in `stream`, and the maximum set size
    of a matching run that is missing all rarer shingles. Shingles with a frequency of zero count
    as missing.
    """
    ranks = sliding_window_view(
        frequencies << 32 | index_in(stream, stream), rule.width
    )
    prefixes = [np.empty((3, 0), np.int64)]
    for offset in range(0, len(starts), _RUN_BATCH_SIZE):
        batch = starts[offset : offset + _RUN_BATCH_SIZE]
        ordered = np.sort(ranks[batch], axis=1)
        is_distinct = np.diff(ordered, axis=1, prepend=-1) != 0
        num_rarer = np.cumsum(is_distinct, axis=1) - 1
        sizes = num_rarer[:, -1:] + 1
        remaining = sizes - num_rarer
        selected = np.nonzero(
            is_distinct
            & (ordered > _POSITION_MASK)
            & (100 * remaining >= rule.percent * sizes)
        )
        max_sizes = np.minimum(
            100 * remaining[selected] // rule.percent - num_rarer[selected], rule.width
        )
        prefixes.append(
            np.stack(
                [batch[selected[0]], ordered[selected] & _POSITION_MASK, max_sizes]
            )
        )
    return np.hstack(prefixes)


def _count_distinct_and_shared(
    values: np.ndarray, is_valid: np.ndarray, is_shared: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count each run's distinct shingles, and how many are shared (0 if the run has padding)."""
    all_valid = _rolling_sums(is_valid, width) == width
    return (
        _distinct_counts(values, is_valid, width),
        _distinct_counts(values, is_shared, width) * all_valid,
    )


def _distinct_counts(values: np.ndarray, mask: np.ndarray, width: int) -> np.ndarray:
    """Count the distinct values in each run, considering only positions where `mask` is true."""
    positions = np.flatnonzero(mask)
    keys = np.sort(values[positions].view(np.int64) << 32 | positions)
    positions = keys & _POSITION_MASK
    is_duplicate = ~run_starts(keys >> 32)[1:] & (np.diff(positions) < width)
    deltas = np.bincount(
        np.maximum(positions[1:][is_duplicate] - width + 1, 0), minlength=len(values)
    )
    deltas -= np.bincount(positions[:-1][is_duplicate] + 1, minlength=len(values))
    counts = _rolling_sums(mask, width)
    return counts - np.cumsum(deltas)[: len(counts)]


def _min_covering_size(
    positions: np.ndarray, sizes: np.ndarray, run_mask: np.ndarray, width: int
) -> np.ndarray:
    """Return, for each position, the minimum size of the runs in `run_mask` that cover it."""
    return sliding_extreme(np.minimum, np.where(run_mask, sizes, width + 1), width)[
        positions - width + 1
    ]


def _set_sizes(rows: np.ndarray) -> np.ndarray:
    ordered = np.sort(rows, axis=1)
    return 1 + np.count_nonzero(ordered[:, 1:] != ordered[:, :-1], axis=1)
