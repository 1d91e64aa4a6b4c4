"""Substring deduplication: remove passages that exactly or nearly match an earlier document.

1. Each text is converted to compact windows, each a group of subsequences with the same min-hash.
2. A window initially collides only with the earliest window that has its min-hash (its origin). A
   passage shared by a third of the corpus thus costs one row per copy.
3. An interval join finds where enough of a document's collisions with one source overlap.
4. The larger the corpus, the more min-hashes first occur in unrelated texts. Overlapping windows
   with scattered origins are therefore combined into window groups (`joints`), which are used to
   look up the earliest run that contains them all.
5. Only the relevant source chunks (`pieces`) are shuffled to the document to verify the match.
6. Runs whose min-hashes mostly originate in earlier texts are also matched on a whole-run hash.
7. Unmatched runs that share a window group are compared with all other earlier runs that could
   match. Identical runs are deduplicated to the earliest, and the rest are joined on their rarest
   shingles. Each posting list is scanned in rounds of growing size, so a run stops at its first
   match and otherwise covers the whole list. After the first few postings, blocks of runs are
   compared with blocks of postings in tiles, so individual pairs are never materialized as rows.

Every exact duplicate is therefore found. At any corpus size, a run is also found if it matches any
run of an earlier document with which it shares enough min-hashes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matricula.llm import passages
from matricula.llm.arrays import arrow_to_numpy, batch_slices, run_starts
from matricula.llm.passages import SubstringDedupConfig
from matricula.llm.shared_entries import SharedEntries, find_shared_entries
from matricula.llm.shared_keys import find_rows_with_shared_key
from matricula.llm.tables import (
    checkpoint,
    adaptive_broadcasts_only,
    packed,
    split_by_ids_approx,
    limited_arrow_batches,
    unpack_row,
)
from matricula.llm.words import TEXT_CHUNK_BYTES, split_record_batches, iter_text_slices
from matricula.operators.bloom import BloomFilter
from matricula.operators.joins import tiled_join, lookup_join, anti_join
from matricula.scratch import scratch_scope

_TEXT_KEY = ["doc_id", "edition"]
_CHUNK_KEY = ["source", "source_edition", "piece"]
_POSTING_LIST_KEY = ["shingle", "fewest"]
_INTERVALS_SCHEMA = "array<struct<first: long, end: long>>"
_SPANS_SCHEMA = "array<struct<start: long, end: long>>"
_CANDIDATES_SCHEMA = (
    "doc_id long, edition long,"
    " wanted array<struct<source: long, source_edition: long, piece: long>>,"
    f" contested {_INTERVALS_SCHEMA},"
    " joints array<struct<min_hash: long, first: int, end: int, asks: boolean>>,"
    f" together {_INTERVALS_SCHEMA}"
)
_SHARED_WINDOW_GROUPS_SCHEMA = (
    f"doc_id long, edition long, scattered {_INTERVALS_SCHEMA},"
    " origins array<struct<doc_id: long, edition: long, first: int, end: int>>"
)
_VERIFIED_SCHEMA = (
    "doc_id long, edition long,"
    " matches array<struct<first: long, end: long, low: long, high: long, source: long>>,"
    f" verbatim {_INTERVALS_SCHEMA}, unsettled array<long>"
)
_TEXT_FIELDS = [(name, "i8") for name in _TEXT_KEY]
_WINDOW_DTYPE = np.dtype(
    [*_TEXT_FIELDS, ("min_hash", "i8"), ("first", "i4"), ("end", "i4")]
)
_WINDOW_GROUP_DTYPE = np.dtype([*_WINDOW_DTYPE.descr, ("asks", "i4")])
_POSTING_DTYPE = np.dtype(
    [*_TEXT_FIELDS, ("shingle", "i8"), ("fewest", "i4"), ("place", "i4")]
)
_LOCATION_COLUMNS = [*_TEXT_KEY, "first", "end"]
_ORIGIN_COLUMNS = [f"origin_{name}" for name in _LOCATION_COLUMNS]
_SOURCE_LOCATION_COLUMNS = ["source", "source_edition", "source_first", "source_end"]
_BYTES_PER_WORD = 6
_WINDOW_BATCH_SIZE = 1 << 14
_POSTING_BATCH_SIZE = 8
_ROUND_GROWTH_FACTOR = 32
_BLOCK_SIZE = 256
_BLOCKS_PER_BATCH = 8

type _TextStep = Callable[[pa.RecordBatch, SubstringDedupConfig], pa.RecordBatch]


def remove_repeated_passages(
    docs: DataFrame, rule: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove from each row's `text` the passages that also occur under a smaller `doc_id`.

    Keeps every row and adds `removed_words`, the removed `spans` as half-open character ranges of
    the original text, and the `source_ids` of the documents in which they were found. A span
    includes its trailing whitespace, and a fully duplicated text becomes empty.

    Duplicates within one document are kept. Null, blank and short texts are returned unchanged, as
    are rows with a null ID. Rows that share an ID are each deduplicated, but never against one
    another. Empty input gives empty output.
    """
    id_counts = docs.groupBy("doc_id").count()
    ids_are_unique = id_counts.filter("doc_id IS NOT NULL AND count > 1").isEmpty()
    # `edition` distinguishes texts with the same ID. As a constant, it adds no shuffle cost.
    edition = F.lit(0).cast("long") if ids_are_unique else F.xxhash64("text")
    key_columns = {"doc_id": F.col("doc_id").cast("long"), "edition": edition}
    texts = (
        docs.select("doc_id", "text")
        .filter("doc_id IS NOT NULL")
        .withColumns(key_columns)
    )
    texts = texts if ids_are_unique else texts.distinct()

    spark = docs.sparkSession
    with adaptive_broadcasts_only(spark), limited_arrow_batches(spark):
        duplicate_spans = _materialize_matches(texts, rule)

    @F.arrow_udf(f"text string, removed_words long, spans {_SPANS_SCHEMA}")
    def remove_spans_udf(
        text: pa.Array, matches: pa.Array, repeated: pa.Array
    ) -> pa.Array:
        return pa.concat_arrays(
            [
                passages.remove_spans(text[rows], matches[rows], repeated[rows], rule)
                for rows in iter_text_slices(text)
            ]
        )

    candidate_docs, unaffected_docs = split_by_ids_approx(
        docs, duplicate_spans.select("doc_id")
    )
    candidate_docs = lookup_join(
        packed(candidate_docs, **key_columns), duplicate_spans.hint("merge"), _TEXT_KEY
    )
    empty_source_ids = F.array().cast("array<long>")
    # Mark the UDF nondeterministic, or a downstream filter would make Spark evaluate it twice.
    remove_spans_once = remove_spans_udf.asNondeterministic()
    deduplicated_docs = unpack_row(
        candidate_docs.withColumn(
            "cut", remove_spans_once("row.text", "matches", "repeated")
        ),
        text=F.when(F.col("row.text").isNotNull(), F.col("cut.text")),
        removed_words=F.col("cut.removed_words"),
        spans=F.col("cut.spans"),
        source_ids=F.coalesce("source_ids", empty_source_ids),
    )
    default_columns = {
        "removed_words": F.lit(0).cast("long"),
        "spans": F.array().cast(_SPANS_SCHEMA),
    }
    return unpack_row(
        packed(unaffected_docs), **default_columns, source_ids=empty_source_ids
    ).union(deduplicated_docs)


def _materialize_matches(texts: DataFrame, rule: SubstringDedupConfig) -> DataFrame:
    with scratch_scope() as free_intermediates:
        candidates = checkpoint(
            _find_candidates(_find_colliding_windows(texts, rule), rule), "leads"
        )
        window_groups = checkpoint(_find_shared_window_groups(candidates), "joints")
        verified = checkpoint(
            _verify_candidate_texts(texts, candidates, window_groups, rule), "matches"
        )
        exact_duplicates = checkpoint(_repeats(verified), "repeats")
        candidate_texts = checkpoint(
            _collect_candidate_texts(
                texts, candidates, window_groups, verified, exact_duplicates
            ),
            "cases",
        )
        matches = verified.select(*_TEXT_KEY, "matches")
        for round_matches in _iter_remaining_matches(candidate_texts, rule):
            matches = matches.union(round_matches)
    duplicate_spans = checkpoint(
        _collect_duplicate_spans(matches, exact_duplicates, rule), "cuts"
    )
    free_intermediates()
    return duplicate_spans


def _make_batch_mapper(step: _TextStep, rule: SubstringDedupConfig) -> Callable:
    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (step(batch, rule) for batch in split_record_batches(batches))

    return apply


def _map_texts(
    rows: DataFrame, step: _TextStep, rule: SubstringDedupConfig, schema: str
) -> DataFrame:
    return rows.mapInArrow(
        _make_batch_mapper(step, rule), f"doc_id long, edition long, {schema}"
    )


def _find_colliding_windows(
    texts: DataFrame, rule: SubstringDedupConfig
) -> SharedEntries:
    """Find windows whose min-hash occurs more than once, with its earliest location as origin."""
    extract_windows = _make_batch_mapper(passages.compute_windows, rule)
    estimated_windows = (
        F.octet_length("text") / _BYTES_PER_WORD * 2 * rule.hashes / (rule.width + 1)
    )
    return find_shared_entries(
        texts,
        extract_windows,
        _WINDOW_DTYPE,
        "min_hash",
        _ORIGIN_COLUMNS,
        estimated_windows,
    )


def _collect_by_text(rows: pa.RecordBatch, name: str) -> pa.RecordBatch:
    """Group rows by text, collecting the other columns into a sorted list column `name`."""
    rows = rows.sort_by([(column, "ascending") for column in rows.column_names])
    group_starts = np.flatnonzero(
        run_starts(*(arrow_to_numpy(rows[column]) for column in _TEXT_KEY))
    )
    offsets = np.append(group_starts, len(rows)).astype(np.int32)
    lists = pa.ListArray.from_arrays(
        offsets, rows.drop_columns(_TEXT_KEY).to_struct_array()
    )
    return rows.select(_TEXT_KEY).take(group_starts).append_column(name, lists)


def _find_candidates(windows: SharedEntries, rule: SubstringDedupConfig) -> DataFrame:
    """Find candidates with the interval join. A document has at most one collision per window."""
    min_collisions = min(rule.enough, rule.hashes - rule.enough + 1)

    def join_collisions(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        origin_arrays = batch.select(_ORIGIN_COLUMNS).columns
        differs_from_origin = [
            arrow_to_numpy(batch[name]) != arrow_to_numpy(origin)
            for name, origin in zip(_LOCATION_COLUMNS, origin_arrays)
        ]
        columns = {name: batch[name] for name in _TEXT_KEY} | dict(
            zip(_SOURCE_LOCATION_COLUMNS, origin_arrays)
        )
        columns |= {name: batch[name] for name in ("first", "end", "min_hash")}
        docs = _collect_by_text(
            pa.record_batch(columns | {"later": np.any(differs_from_origin, 0)}),
            "collisions",
        )
        docs = docs.filter(
            pc.greater_equal(docs["collisions"].value_lengths(), min_collisions)
        )
        for rows in batch_slices(
            arrow_to_numpy(docs["collisions"].value_lengths()), _WINDOW_BATCH_SIZE
        ):
            yield passages.interval_join(docs[rows], rule)

    return windows.by_text(join_collisions, _CANDIDATES_SCHEMA).filter(
        "size(wanted) + size(contested) + size(joints) > 0"
    )


def _find_shared_window_groups(candidates: DataFrame) -> DataFrame:
    """Find each text's runs with a shared scattered window group, and the origins to fetch."""

    def explode_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(passages.explode_window_groups, batches)

    def aggregate_groups(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield passages.aggregate_window_groups(_filter_cross_document(batch))

    window_groups = candidates.select(*_TEXT_KEY, "joints")
    aggregates = [*_ORIGIN_COLUMNS, "top"]
    shared_groups = find_shared_entries(
        window_groups,
        explode_groups,
        _WINDOW_GROUP_DTYPE,
        "min_hash",
        aggregates,
        F.size("joints"),
    )
    return shared_groups.by_text(aggregate_groups, _SHARED_WINDOW_GROUPS_SCHEMA)


def _filter_cross_document(entries: pa.RecordBatch) -> pa.RecordBatch:
    return entries.filter(pc.less(entries["origin_doc_id"], entries["top"]))


def _build_chunk_requests(
    candidates: DataFrame, joints: DataFrame, rule: SubstringDedupConfig
) -> DataFrame:
    """List the chunks found by the interval join, plus those around window group origins."""
    chunks_expr = _explode_chunks_between(
        f"origin.first - {rule.width}", f"origin.end + {2 * rule.width}"
    )
    origins = joints.select(*_TEXT_KEY, F.explode("origins").alias("origin"))
    origin_requests = origins.selectExpr(
        *_TEXT_KEY, "origin.doc_id", "origin.edition", chunks_expr
    )
    return (
        candidates.select(*_TEXT_KEY, F.inline("wanted"))
        .union(origin_requests)
        .distinct()
    )


def _explode_chunks_between(first: str, last: str) -> str:
    chunk_size = passages.SHINGLES_PER_CHUNK
    return f"explode(sequence(greatest({first}, 0) DIV {chunk_size}, ({last}) DIV {chunk_size})) AS piece"


def _explode_chunks_around(rule: SubstringDedupConfig) -> str:
    return _explode_chunks_between(
        f"place - {rule.width - 1}", f"place + {rule.width - 1}"
    )


def _fetch_chunks(
    texts: DataFrame, wanted: DataFrame, rule: SubstringDedupConfig
) -> DataFrame:
    """Fetch the chunks in `wanted` as sorted `pieces` arrays, grouped by its other columns."""
    return _join_and_collect_chunks(wanted, _build_source_chunks(texts, wanted, rule))


def _build_source_chunks(
    texts: DataFrame, wanted: DataFrame, rule: SubstringDedupConfig
) -> DataFrame:
    source_texts, _ = split_by_ids_approx(texts, wanted.select("source"))
    chunks = _map_texts(
        source_texts, passages.chunk_shingles, rule, "piece long, shingles array<long>"
    )
    return chunks.toDF(*_CHUNK_KEY, "shingles")


def _join_and_collect_chunks(wanted: DataFrame, pieces: DataFrame) -> DataFrame:
    return (
        lookup_join(wanted, pieces, _CHUNK_KEY, "inner")
        .groupBy(*wanted.drop(*_CHUNK_KEY).columns)
        .agg(
            F.sort_array(F.collect_list(F.struct(*_CHUNK_KEY, "shingles"))).alias(
                "pieces"
            )
        )
    )


def _run_verification(
    candidate_texts: DataFrame, rule: SubstringDedupConfig
) -> DataFrame:
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_record_batches(batches):
            chunk_counts = arrow_to_numpy(
                pc.list_value_length(batch["pieces"]).fill_null(0)
            )
            for rows in batch_slices(
                chunk_counts, TEXT_CHUNK_BYTES // passages.SHINGLES_PER_CHUNK
            ):
                yield passages.verify_candidates(batch[rows], rule)

    return candidate_texts.mapInArrow(verify, _VERIFIED_SCHEMA)


def _verify_candidate_texts(
    texts: DataFrame,
    candidates: DataFrame,
    joints: DataFrame,
    rule: SubstringDedupConfig,
) -> DataFrame:
    chunk_requests = checkpoint(
        _build_chunk_requests(candidates, joints, rule), "wanted"
    )
    source_chunks = _fetch_chunks(texts, chunk_requests, rule)
    contested_runs = candidates.select(*_TEXT_KEY, "contested")
    contested_ids = contested_runs.filter("size(contested) > 0").select("doc_id")
    candidate_texts, _ = split_by_ids_approx(
        texts, chunk_requests.select("doc_id").union(contested_ids)
    )
    return _run_verification(
        candidate_texts.join(contested_runs, _TEXT_KEY).join(
            source_chunks, _TEXT_KEY, "left"
        ),
        rule,
    )


def _repeats(verified: DataFrame) -> DataFrame:
    """Find each text's unresolved runs with exact duplicates (`repeated`) and their `sources`."""

    def explode_runs(rows: DataFrame) -> DataFrame:
        return rows.select(*_TEXT_KEY, F.explode("unsettled").alias("run"))

    return (
        find_rows_with_shared_key(verified, explode_runs, "run", source=F.min("doc_id"))
        .filter("source < doc_id")
        .groupBy(*_TEXT_KEY)
        .agg(
            F.collect_list("run").alias("repeated"),
            F.collect_set("source").alias("sources"),
        )
    )


def _collect_candidate_texts(
    texts: DataFrame,
    candidates: DataFrame,
    joints: DataFrame,
    verified: DataFrame,
    exact_duplicates: DataFrame,
) -> DataFrame:
    """Return texts with runs that may share a window group (`alike`), and their matches so far."""
    similar_runs = candidates.join(joints, _TEXT_KEY, "left").selectExpr(
        *_TEXT_KEY, "concat(together, coalesce(scattered, array())) AS alike"
    )
    similar_runs = similar_runs.filter("size(alike) > 0")
    candidate_texts, _ = split_by_ids_approx(texts, similar_runs.select("doc_id"))
    return (
        candidate_texts.join(similar_runs, _TEXT_KEY)
        .join(verified.drop("unsettled"), _TEXT_KEY, "left")
        .join(exact_duplicates.drop("sources"), _TEXT_KEY, "left")
    )


def _get_shared_postings(
    candidate_texts: DataFrame, rule: SubstringDedupConfig
) -> SharedEntries:
    """Return the postings of shingles that occur in more than one deduplicated run."""
    extract_postings = _make_batch_mapper(passages.build_postings, rule)
    estimated_words = F.octet_length("text") / _BYTES_PER_WORD
    aggregates = ["holders", "origin_doc_id", "top"]
    return find_shared_entries(
        candidate_texts,
        extract_postings,
        _POSTING_DTYPE,
        "shingle",
        aggregates,
        estimated_words,
    )


def _select_probe_shingles(
    candidate_texts: DataFrame, postings: SharedEntries, rule: SubstringDedupConfig
) -> DataFrame:
    """Select the rarest shingles of each unmatched `run` that overlaps earlier documents enough."""

    def collect_seen_shingles(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        is_seen_earlier = pc.less(batch["origin_doc_id"], batch["doc_id"])
        seen_shingles = batch.select([*_TEXT_KEY, "place", "holders"]).filter(
            is_seen_earlier
        )
        yield _collect_by_text(seen_shingles, "borrowed")

    schema = (
        "doc_id long, edition long, borrowed array<struct<place: int, holders: long>>"
    )
    overlapping_texts = candidate_texts.join(
        postings.by_text(collect_seen_shingles, schema), _TEXT_KEY
    )
    return _map_texts(
        overlapping_texts,
        passages.build_probes,
        rule,
        "run long, shingle long, largest long",
    )


def _filter_postings_by_probes(postings: SharedEntries, probes: DataFrame) -> DataFrame:
    """Keep the postings of probed cross-document shingles, plus Bloom filter false positives."""

    def select_postings(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        yield _filter_cross_document(batch).select(_POSTING_DTYPE.names)

    schema = "doc_id long, edition long, shingle long, fewest int, place int"
    return BloomFilter.stored(probes, ["shingle"]).possible(
        postings.each(select_postings, schema)
    )


def _build_candidate_lookups(probes: DataFrame, postings: DataFrame) -> DataFrame:
    """Pair each unmatched `run` with the posting lists that could contain a match."""
    posting_lists = postings.groupBy(*_POSTING_LIST_KEY).agg(
        F.count("*").alias("crowd"), F.min("doc_id").alias("earliest")
    )
    lookups = lookup_join(probes, posting_lists, ["shingle"], "inner")
    return lookups.filter("fewest <= largest AND earliest < doc_id").drop("largest")


def _iter_remaining_matches(
    candidate_texts: DataFrame, rule: SubstringDedupConfig
) -> Iterator[DataFrame]:
    """Yield each round's `matches` until every run has matched or exhausted its posting lists."""
    texts = candidate_texts.select(*_TEXT_KEY, "text")
    shared_postings = _get_shared_postings(candidate_texts, rule)
    probes = checkpoint(
        _select_probe_shingles(candidate_texts, shared_postings, rule), "probes"
    )
    if probes.isEmpty():
        return
    postings = checkpoint(
        _filter_postings_by_probes(shared_postings, probes), "postings"
    )
    lookups = checkpoint(_build_candidate_lookups(probes, postings), "questions")
    # Ranking by hash avoids sorting a posting list in one task, and orders all lists consistently.
    rank_expr = (
        "floor(shiftrightunsigned(xxhash64(doc_id, edition), 32) / pow(2, 32) * crowd)"
    )
    rank_start, rank_end = 0, _POSTING_BATCH_SIZE
    while not lookups.isEmpty():
        posting_lists = lookups.select(
            *_POSTING_LIST_KEY, "crowd", "earliest"
        ).distinct()
        ranked_postings = lookup_join(
            postings, posting_lists, _POSTING_LIST_KEY, "inner"
        ).selectExpr(
            *_POSTING_LIST_KEY,
            "doc_id AS source",
            "edition AS source_edition",
            "place",
            f"if(doc_id = earliest, 0, {rank_expr}) AS rank",
        )
        ranked_postings = checkpoint(
            ranked_postings.filter(F.col("rank").between(rank_start, rank_end - 1)),
            "holders",
        )
        find_matches = _matches_in_tiles if rank_start else _matches_by_text
        round_matches = checkpoint(
            find_matches(texts, lookups, ranked_postings, rule), "matches"
        )
        yield round_matches

        matched_runs = round_matches.select(*_TEXT_KEY, F.inline("matches")).selectExpr(
            *_TEXT_KEY, "explode(sequence(first, end - 1)) AS run"
        )
        remaining_lookups = lookups.filter(F.col("crowd") > rank_end)
        lookups = checkpoint(
            anti_join(remaining_lookups, matched_runs, [*_TEXT_KEY, "run"]), "questions"
        )
        rank_start = rank_end
        rank_end = rank_end * _ROUND_GROWTH_FACTOR


def _matches_by_text(
    texts: DataFrame,
    questions: DataFrame,
    holders: DataFrame,
    rule: SubstringDedupConfig,
) -> DataFrame:
    """Verify each text against the first few postings of its posting lists."""
    text_lookups = questions.select(*_TEXT_KEY, *_POSTING_LIST_KEY).distinct()
    pairs = tiled_join(text_lookups, holders, _POSTING_LIST_KEY).filter(
        "source < doc_id"
    )
    chunk_requests = pairs.selectExpr(
        *_TEXT_KEY, "source", "source_edition", _explode_chunks_around(rule)
    )
    chunk_requests = checkpoint(chunk_requests.distinct(), "wanted")
    candidate_texts, _ = split_by_ids_approx(texts, chunk_requests.select("doc_id"))
    texts_with_chunks = lookup_join(
        _fetch_chunks(texts, chunk_requests, rule), candidate_texts, _TEXT_KEY, "inner"
    )
    verified = _run_verification(
        texts_with_chunks.withColumn("contested", F.array().cast(_INTERVALS_SCHEMA)),
        rule,
    )
    return verified.select(*_TEXT_KEY, "matches")


def _matches_in_tiles(
    texts: DataFrame,
    questions: DataFrame,
    holders: DataFrame,
    rule: SubstringDedupConfig,
) -> DataFrame:
    """Compare all run blocks with all posting blocks of each list, keeping one match per run."""
    block_key = [*_POSTING_LIST_KEY, "block"]
    block_counts = questions.groupBy(*_POSTING_LIST_KEY).agg(
        F.expr(f"ceil(count(*) / {_BLOCK_SIZE}) AS blocks")
    )
    block_id = F.expr(
        f"pmod(xxhash64(doc_id, edition, run DIV {passages.SHINGLES_PER_CHUNK}), blocks)"
    )
    runs = lookup_join(questions, block_counts, _POSTING_LIST_KEY, "inner").withColumn(
        "block", block_id
    )
    run_requests = runs.selectExpr(
        *block_key,
        *_TEXT_KEY,
        _explode_chunks_between("run", f"run + {rule.width - 1}"),
    )
    run_requests = run_requests.toDF(*block_key, *_CHUNK_KEY)
    posting_requests = holders.withColumn("block", F.expr(f"rank DIV {_BLOCK_SIZE}"))
    posting_requests = posting_requests.selectExpr(
        *block_key, "source", "source_edition", _explode_chunks_around(rule)
    )

    # Force a sort-merge join: near-duplicate chunks are so small on disk that Spark over-broadcasts.
    required_ids = holders.select("source").union(questions.select("doc_id"))
    chunks = checkpoint(_build_source_chunks(texts, required_ids, rule), "pieces").hint(
        "merge"
    )
    sorted_runs = F.sort_array(F.collect_list(F.struct(*_TEXT_KEY, "run"))).alias(
        "runs"
    )
    run_blocks = _join_and_collect_chunks(
        run_requests.distinct(), chunks
    ).withColumnRenamed("pieces", "own_pieces")
    run_blocks = (
        run_blocks.hint("merge")
        .join(runs.groupBy(*block_key).agg(sorted_runs), block_key)
        .drop("block")
    )
    tiles = tiled_join(
        run_blocks,
        _join_and_collect_chunks(posting_requests.distinct(), chunks),
        _POSTING_LIST_KEY,
        _BLOCKS_PER_BATCH,
    )

    def match_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tile_matches = (
                passages.match_tile(batch.slice(i, 1), rule) for i in range(len(batch))
            )
            yield from filter(len, tile_matches)

    schema = "doc_id long, edition long, run long, low long, high long, source long"
    match_expr = "struct(run first, run + 1 AS end, min(low) low, max(high) high, min(source) source)"
    matches_by_run = tiles.mapInArrow(match_tiles, schema).groupBy(*_TEXT_KEY, "run")
    return matches_by_run.agg(F.expr(f"array({match_expr}) AS matches")).drop("run")


def _collect_duplicate_spans(
    matches: DataFrame, exact_duplicates: DataFrame, rule: SubstringDedupConfig
) -> DataFrame:
    """Return the merged matches and exact-duplicate runs of each text with anything to remove."""

    def merge_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (passages.merge_matches(batch, rule) for batch in batches)

    matches_by_text = matches.groupBy(*_TEXT_KEY).agg(
        F.flatten(F.collect_list("matches")).alias("matches")
    )
    schema = f"doc_id long, edition long, matches {_INTERVALS_SCHEMA}, source_ids array<long>"
    merged_matches = matches_by_text.mapInArrow(merge_matches, schema).join(
        exact_duplicates, _TEXT_KEY, "left"
    )
    return merged_matches.filter(
        "size(matches) > 0 OR repeated IS NOT NULL"
    ).selectExpr(
        *_TEXT_KEY,
        "matches",
        "repeated",
        "array_sort(array_union(source_ids, coalesce(sources, array()))) AS source_ids",
    )
