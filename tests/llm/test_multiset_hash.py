import pytest
from pyspark.sql import functions as F

from matricula.llm.multiset_hash import (
    LANES,
    combine_fingerprints,
    delete,
    multiset_fingerprint,
    insert,
    fingerprint_similarity,
    to_hex,
)
from tests.llm.texts import EDGE_CASE_TEXTS, make_documents_df, generate_words


def of(text):
    return multiset_fingerprint(F.lit(text).cast("string"))


def value(spark, column):
    return spark.range(1).select(column).first()[0]


def test_fingerprints_match_iff_paragraph_multisets_match(spark):
    long_text = "\n".join(generate_words(1, 5000))
    texts = [
        *EDGE_CASE_TEXTS,
        "a\nb",
        "b\n\na\n",
        "a\nb\nb",
        "a\na\nb",
        "a b",
        "\n",
        long_text,
        long_text + ".",
    ]
    rows = (
        make_documents_df(spark, texts)
        .select("text", to_hex(multiset_fingerprint(F.col("text"))))
        .collect()
    )
    pairs = {
        (tuple(sorted(filter(None, (text or "").split("\n")))), digest)
        for text, digest in rows
    }
    assert len(pairs) == len(dict(pairs)) == len({digest for _, digest in pairs})
    assert dict(pairs)[()] == "0" * 8 * LANES
    assert all(len(bytes.fromhex(digest)) == 4 * LANES for _, digest in pairs)


def test_incremental_update_matches_full_recompute(spark):
    updated = insert(delete(of("a\nb\nb\nc"), of("b\na")), of("d"))
    assert value(spark, updated) == value(spark, of("b\nc\nd"))


def test_lane_overflow_wraps_and_is_reversible(spark):
    max_fingerprint = F.array_repeat(F.lit(2**31 - 1), LANES)
    assert min(value(spark, insert(max_fingerprint, of("a")))) < 0
    assert (
        value(spark, delete(insert(max_fingerprint, of("a")), of("a")))
        == [2**31 - 1] * LANES
    )


@pytest.mark.parametrize("texts", [[], ["a\nb", None, "c", "c"]])
def test_combined_fingerprint_matches_concatenated_text(spark, texts):
    fingerprints_df = make_documents_df(spark, texts).select(
        multiset_fingerprint(F.col("text")).alias("lanes")
    )
    expected = value(spark, of("\n".join(filter(None, texts))))
    assert (
        fingerprints_df.agg(combine_fingerprints(F.col("lanes"))).first()[0] == expected
    )


def test_similarity_approximates_paragraph_overlap(spark):
    lines = generate_words(1, 80)
    base = of("\n".join(lines[:40]))
    variants = [of("\n".join(lines[start : start + 40])) for start in (0, 4, 20, 40)]
    actual = value(
        spark,
        F.array(
            *(
                fingerprint_similarity(base, variant)
                for variant in [*variants, of(None)]
            )
        ),
    )
    assert actual == pytest.approx([1, 0.9, 0.5, 0, 0], abs=0.25)
    assert (
        actual[0],
        actual[-1],
        value(spark, fingerprint_similarity(of(""), of(None))),
    ) == (1, 0, 1)
