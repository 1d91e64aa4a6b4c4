"""Compare license scans with a brute-force search. The text around the notices is synthetic."""

import random
import re
import string

import pyarrow.parquet as pq
import pytest

from matricula.llm import queries
from matricula.llm.license_scan import with_licenses
from matricula.llm.license_templates import FAMILY_NAMES, NOTICES, OTHER_NAMES, Template
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_tokens,
    generate_words,
)
from tests.support import to_multiset, get_final_plan, make_df

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


NOTICE_WORDS = {notice.label: words(notice.text) for notice in NOTICES}


def find_template_matches(tokens, templates):
    phrases = [(template.label, words(template.text)) for template in templates]
    return [
        (start, label)
        for start, token in enumerate(tokens)
        for label, phrase in phrases
        if token == phrase[0] and tokens[start : start + len(phrase)] == phrase
    ]


def reference_mentions(doc_id, text):
    tokens = words(text)
    base_matches = find_template_matches(tokens, FAMILY_NAMES)
    other_matches = find_template_matches(tokens, OTHER_NAMES)
    position_bounds = (
        (base_matches[0][0], base_matches[-1][0]) if base_matches else (None, None)
    )
    labels = (
        ",".join(sorted({label for _, label in matches}))
        for matches in (base_matches, base_matches + other_matches)
    )
    return (
        doc_id,
        len(tokens),
        len(base_matches),
        *position_bounds,
        *labels,
        float(bool(base_matches + other_matches)),
    )


def scan_licenses(spark, texts, *templates):
    return sorted(with_licenses(make_documents_df(spark, texts), *templates).collect())


def test_sample_corpus_mentions_match_brute_force(spark, sample_season):
    docs = queries.read_table(spark, sample_season, "documents").select(
        "doc_id", "text"
    )
    actual = queries.license_mentions(spark, sample_season)
    assert not re.search("Python|Cartesian|NestedLoop", get_final_plan(actual))
    assert to_multiset(actual) == to_multiset(
        reference_mentions(*row) for row in docs.collect()
    )
    assert actual.filter("n_base > 0").count() > 10


def test_finds_license_names_in_edge_case_texts_and_rows(spark, tmp_path):
    texts = [
        "CC-BY cc_by\x00CC\nBY-nc, the MIT/License; mit licensed, apache  license",
        "cc cc by by émit license MİT license mit\xa0license gnu general public",
        "GNU Lesser General Public License or gnu general public license",
        "cc by " * 20_000,
        "by cc",
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, texts[2]),
        (None, texts[0]),
        (None, None),
    ]
    docs = make_df(spark, "doc_id long, text string", rows).selectExpr(
        "*", "1 AS key", "2 AS spans"
    )
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    expected = to_multiset(reference_mentions(*row) for row in rows)
    assert to_multiset(queries.license_mentions(spark, str(tmp_path))) == expected
    assert to_multiset(with_licenses(docs).select(*docs.columns)) == to_multiset(docs)
    assert with_licenses(docs.limit(0)).collect() == []


def word_edit_distance(source, target):
    row = list(range(len(target) + 1))
    for n, source_word in enumerate(source, start=1):
        prev_row, row = row, [n]
        for m, target_word in enumerate(target):
            row.append(
                min(
                    prev_row[m] + (source_word != target_word),
                    prev_row[m + 1] + 1,
                    row[m] + 1,
                )
            )
    return row[-1]


def test_matches_notices_with_insertions_deletions_and_substitutions(spark):
    rng = random.Random(1)
    notice = NOTICE_WORDS["mit"]
    variants = []
    for n_edits in [*range(len(notice) // 5 + 1)] * 8:
        variant = notice[4:-4]
        for n in range(n_edits):
            pos = rng.randrange(len(variant))
            variant[pos : pos + 1] = rng.choice(
                [[], [f"new{n}"], [variant[pos], f"new{n}"]]
            )
        variants.append(notice[:4] + variant + notice[-4:])
    rows = scan_licenses(
        spark,
        [
            generate_words(n, n) + variant + generate_words(-n, n % 3)
            for n, variant in enumerate(variants)
        ],
    )
    for n, (row, variant) in enumerate(zip(rows, variants, strict=True)):
        (match,) = row.matches
        assert (match.first_word, match.n_words, row.labels) == (
            n,
            len(variant),
            ["mit"],
        )
        assert row.score == pytest.approx(
            1 - word_edit_distance(variant, notice) / len(notice)
        )


def test_rejects_candidates_beyond_edit_tolerance(spark):
    notice = NOTICE_WORDS["mit"]
    half = len(notice) // 2
    max_edits = len(notice) // 5
    texts = [
        notice[:half],
        notice[half:] + notice[:half],
        replace_tokens(notice, range(9, 10 + max_edits)),
    ]
    texts += [
        replace_tokens(notice, range(9, 9 + max_edits)),
        notice[max_edits:],
        notice[:-max_edits],
    ]
    assert [row.labels for row in scan_licenses(spark, texts)] == [[]] * 3 + [
        ["mit"]
    ] * 3


def test_matches_each_notice_to_closest_template(spark):
    text = [word for notice in NOTICE_WORDS.values() for word in notice * 2]
    (row,) = scan_licenses(spark, [text], NOTICES)
    expected = [
        (label, len(notice), 1)
        for label, notice in NOTICE_WORDS.items()
        for _ in range(2)
    ]
    assert [
        (match.label, match.n_words, match.similarity) for match in row.matches
    ] == expected


def test_matches_custom_templates_and_rejects_invalid_ones(spark):
    templates = [
        Template("word", "Copyleft"),
        Template("loose", "do as you please", tolerance=50),
    ]
    rows = scan_licenses(
        spark, ["A copyleft work", "so do what you like", "you do"], templates
    )
    assert [row.matches for row in rows] == [
        [(1, 1, 0, "word", 1)],
        [(1, 4, 1, "loose", 0.5)],
        [],
    ]
    for invalid_templates in (
        [],
        [Template("blank", "...")],
        [Template("any", "text", tolerance=100)],
    ):
        with pytest.raises(ValueError):
            with_licenses(make_documents_df(spark, []), invalid_templates)
