from collections import Counter

import pytest

import corpus_pipeline
from matricula.llm.queries import read_table
from matricula.llm.tables import checkpoint
from tests.llm.texts import runs, words
from tests.support import to_multiset, make_df

# Extra input columns whose names collide with columns the stages use internally.
CONFLICTING_COLUMNS = (
    "row",
    "size",
    "count",
    "kept",
    "spans",
    "position",
    "epoch",
    "digest",
    "tokens",
    "a.b",
)


@pytest.fixture(scope="module")
def awkward(spark):
    """Synthetic edge cases: nulls, a duplicate row, one text under two IDs, and empty and very long texts."""

    def make_text(prefix, num_words):
        return " ".join(f"{prefix}{i}" for i in range(num_words))

    shared_text = make_text("shared", 80)
    rows = [
        (1, shared_text, "en", "web", len(shared_text)),
        (1, shared_text, "en", "web", len(shared_text)),
        (2, shared_text, None, None, None),
        (3, None, None, None, None),
        (4, "", "en", "web", 0),
        (5, make_text("long", 150_000), "en", "books", None),
        (None, make_text("nameless", 80), "en", "web", None),
        (None, None, None, None, None),
    ]
    docs = make_df(
        spark,
        "doc_id long, text string, lang string, source string, n_chars long",
        rows,
    )
    return checkpoint(
        docs.selectExpr(
            "*", *(f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
        ),
        "awkward",
    )


def collect_stage_results(spark, docs, data_dir):
    results = []
    for name, stage in corpus_pipeline.STAGES:
        docs = checkpoint(stage(spark, docs, data_dir), name)
        results.append(docs)
    return results


def test_each_stage_produces_expected_output(spark, sample_season):
    docs = read_table(spark, sample_season, "documents").selectExpr(
        "*", "7 AS slot", "8 AS spans"
    )
    labels = dict(
        read_table(spark, sample_season, "labels").select("doc_id", "quality").collect()
    )
    high_quality_rows = [row for row in docs.collect() if labels.get(row.doc_id) == 1]
    doc_a, doc_b = sorted(
        high_quality_rows, key=lambda row: -len(set(words(row.text)))
    )[::20][:2]
    reversed_text = " ".join(reversed(doc_b.text.split(" ")))
    injected_rows = [
        (5000, doc_a.text),
        (5001, doc_a.text + " Indeed."),
        (5002, reversed_text + "\n" + " ".join(doc_a.text.split(" ")[100:180])),
        (5003, None),
        (5004, ""),
        (doc_a.doc_id, doc_a.text),
    ]
    injected_df = make_df(
        spark,
        docs.schema.toDDL(),
        [(*row, None, None, None, 7, 8) for row in injected_rows],
    )
    results = collect_stage_results(spark, docs.union(injected_df), sample_season)
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    accepted, doc_deduped, substring_deduped, mixed, encoded = (
        result.collect() for result in results
    )

    label_counts = Counter(labels.get(row.doc_id) for row in accepted)
    assert label_counts[1] >= 0.99 * len(high_quality_rows) and label_counts[0] <= 3
    assert {row.doc_id for row in accepted if row.doc_id >= 5000} == {5000, 5001, 5002}

    assert [row.doc_id for row in doc_deduped if row.doc_id >= 5000] == [5002]
    assert len({row.doc_id for row in doc_deduped}) == len(doc_deduped)

    assert [row.text for row in substring_deduped if row.doc_id == 5002] == [
        reversed_text + "\n"
    ]
    assert all(row.n_chars in (len(row.text), None) for row in substring_deduped)
    doc_frequencies = Counter(
        ngram
        for row in substring_deduped
        for ngram in set(map(hash, runs(words(row.text), 50)))
    )
    assert max(doc_frequencies.values()) == 1

    bytes_before, bytes_after = Counter(), Counter()
    for sizes, rows in ((bytes_before, substring_deduped), (bytes_after, mixed)):
        for row in rows:
            sizes[row.source] += len(row.text.encode()) + 1
    total_weight = sum(size**0.5 for size in bytes_before.values())
    proportions = {
        source: size / bytes_after.total() for source, size in bytes_after.items()
    }
    assert proportions == pytest.approx(
        {s: size**0.5 / total_weight for s, size in bytes_before.items()}, abs=0.02
    )
    assert set(mixed) == set(substring_deduped)

    assert Counter(row.doc_id for row in encoded) == Counter(
        row.doc_id for row in mixed
    )
    assert all(
        row.round_trip and row.n_tokens == len(row.token_ids) > 0 for row in encoded
    )


def test_quality_filter_drops_empty_texts_without_modifying_rows(
    spark, sample_season, awkward
):
    filtered_df = corpus_pipeline.filter_by_quality(spark, awkward, sample_season)
    rows = filtered_df.collect()
    assert filtered_df.dtypes == awkward.dtypes
    assert set(rows) <= {row for row in awkward.collect() if row.text}
    assert sum(row.doc_id in (1, 2) for row in rows) in (0, 3)


def test_document_dedup_drops_only_duplicates(spark, sample_season, awkward):
    deduped_df = corpus_pipeline.deduplicate_documents(spark, awkward, sample_season)
    assert deduped_df.dtypes == awkward.dtypes
    assert to_multiset(deduped_df) == to_multiset(
        {row for row in awkward.collect() if row.doc_id != 2}
    )


def test_substring_dedup_drops_only_fully_duplicated_documents(
    spark, sample_season, awkward
):
    deduped_df = corpus_pipeline.deduplicate_substrings(spark, awkward, sample_season)
    assert deduped_df.dtypes == awkward.dtypes
    assert to_multiset(deduped_df) == to_multiset(
        row for row in awkward.collect() if row.doc_id != 2
    )


def test_mixing_includes_every_source_without_modifying_rows(
    spark, sample_season, awkward
):
    mixed_df = corpus_pipeline.mix_to_target_weights(spark, awkward, sample_season)
    rows = mixed_df.collect()
    assert mixed_df.dtypes == awkward.dtypes
    assert set(rows) == set(awkward.collect())
    assert {row.source for row in rows} == {"web", "books", None}


def test_tokenization_encodes_every_row(spark, sample_season, awkward):
    encoded = corpus_pipeline.encode_tokens(spark, awkward, sample_season).collect()
    expected_counts = Counter((row.doc_id, bool(row.text)) for row in awkward.collect())
    assert Counter((row.doc_id, row.n_tokens > 0) for row in encoded) == expected_counts
    assert all(row.round_trip and row.n_tokens == len(row.token_ids) for row in encoded)


def test_empty_corpus_returns_no_rows(spark, sample_season, tmp_path):
    for table in ("documents", "labels"):
        empty_df = read_table(spark, sample_season, table).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
