"""Detect license names and notices, including reworded ones, by n-gram diagonal voting.

Every word n-gram of every text is hashed and joined to its positions in the templates. Each hit
votes for a diagonal: its position in the text minus its position in the template. An exact copy
puts all its votes on one diagonal, and each inserted or deleted word shifts the later votes to an
adjacent one. Neighbouring diagonals are therefore merged (Wilbur and Lipman, 1983), and spans with
enough votes are verified against the template by word-level edit distance. The scan runs entirely
in the JVM.

A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are case-folded.
"""

import json
import re
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matricula.llm.license_templates import TEMPLATES, Template
from matricula.llm.tables import checkpoint, packed, unpack_row
from matricula.operators.bloom import BloomFilter
from matricula.operators.joins import lookup_join

# The templates are broadcast, so their total size is capped.
MAX_TEMPLATE_WORDS = 1_000_000

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_CASE_FOLD_ALPHABETS = (string.ascii_uppercase, string.ascii_lowercase)
# Each template uses the largest width at which its allowed edits must leave one n-gram intact.
_GRAM_WIDTHS = (1, 2, 4)
# For edit distance, each distinct template word maps to one character, from this code point up.
_SYMBOL_OFFSET = 0x10000

_COMPILED_TEMPLATES_SCHEMA = """array<struct<label: string, words: array<string>, length: int, edits: int,
    width: int, quorum: int, symbols: map<string, string>, spelled: string>>"""


def with_licenses(
    docs_df: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> DataFrame:
    """Add `n_words`, all license `matches`, their sorted distinct `labels`, and the best `score`.

    Each match is a struct (first_word, n_words, template, label, similarity), and matches are
    sorted by those fields. Word and template indices are 0-based. `similarity` is 1 minus the
    word-level edit distance divided by the template length. When notices overlap, such as two that
    differ in one word, the most similar is kept; exact-match templates are always reported.
    `score` is 0 if there is no match.

    Null and blank texts have no words and no matches. Texts are never truncated. Each row gets its
    own result, so null ids and duplicate rows are allowed. Empty input returns no rows.
    """
    compiled = [_compile_template(template) for template in templates]
    if not 0 < sum(template["length"] for template in compiled) <= MAX_TEMPLATE_WORDS:
        raise ValueError(f"Give templates of at most {MAX_TEMPLATE_WORDS} words in all")
    templates_col = F.from_json(F.lit(json.dumps(compiled)), _COMPILED_TEMPLATES_SCHEMA)
    widths = {template["width"] for template in compiled}
    keyed_df = packed(docs_df, key=F.xxhash64("doc_id", "text"))

    templates_df = docs_df.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(templates_col)
    )
    template_ngrams_df = _explode_ngrams(
        templates_df.selectExpr("pos AS template", "col.*"), widths
    )
    template_ngrams_df = template_ngrams_df.filter(
        "gram_width = width AND place + width <= length"
    ).selectExpr(
        "gram",
        "place AS position",
        "struct(template AS id, length, edits, quorum) AS template",
    )
    hits_df = _explode_ngrams(keyed_df.select("key", _tokenize()), widths).join(
        F.broadcast(template_ngrams_df), "gram"
    )
    spans_df = checkpoint(_find_candidate_spans(hits_df), "license-spans")

    # Prefilter with a Bloom filter so that only texts that may have a span are shuffled.
    bloom_filter = BloomFilter.of(spans_df, ["key"])
    keyed_df = lookup_join(
        bloom_filter.possible(keyed_df), spans_df, ["key"]
    ).unionByName(bloom_filter.ruled_out(keyed_df), allowMissingColumns=True)
    keyed_df = keyed_df.select("*", _tokenize()).withColumn(
        "matches", _verify_spans(templates_col)
    )
    keyed_df = keyed_df.withColumn(
        "matches", _suppress_weaker_matches(templates_col, len(templates))
    )
    return unpack_row(
        keyed_df,
        n_words=F.size("words").cast("long"),
        matches=F.col("matches"),
        labels=F.array_sort(F.array_distinct("matches.label")),
        score=F.coalesce(F.array_max("matches.similarity"), F.lit(0.0)),
    )


def _compile_template(template: Template) -> dict:
    words = re.findall(
        _WORD_PATTERN, template.text.translate(str.maketrans(*_CASE_FOLD_ALPHABETS))
    )
    if not words or not 0 <= template.tolerance < 100:
        raise ValueError(
            f"Template {template.label!r} needs words, and a tolerance below 100"
        )
    max_edits = len(words) * template.tolerance // 100
    min_intact_ngrams = {
        width: len(words) - width + 1 - width * max_edits for width in _GRAM_WIDTHS
    }
    width = max(width for width, count in min_intact_ngrams.items() if count > 0)
    symbols = {
        word: chr(_SYMBOL_OFFSET + n) for n, word in enumerate(dict.fromkeys(words))
    }
    return {
        "label": template.label,
        "words": words,
        "length": len(words),
        "edits": max_edits,
        "width": width,
        "quorum": min_intact_ngrams[width],
        "symbols": symbols,
        "spelled": "".join(map(symbols.get, words)),
    }


def _tokenize() -> Column:
    lowercased = F.translate(F.coalesce("row.text", F.lit("")), *_CASE_FOLD_ALPHABETS)
    return F.regexp_extract_all(lowercased, F.lit(_WORD_PATTERN), 0).alias("words")


def _explode_ngrams(df: DataFrame, widths: set[int]) -> DataFrame:
    """Explode `words` to one row per position (`place`) and `gram_width`, with the hash in `gram`.

    Hashes are built incrementally: an n-gram's hash combines the hashes of its two halves.
    """
    df = df.withColumn("of_1", F.transform("words", lambda word: F.xxhash64(word)))
    for half_width in (
        width // 2 for width in _GRAM_WIDTHS if 1 < width <= max(widths)
    ):
        shifted_hashes = F.slice(
            f"of_{half_width}", half_width + 1, F.size(f"of_{half_width}")
        )
        combined_hashes = F.zip_with(
            f"of_{half_width}",
            shifted_hashes,
            lambda left, right: F.xxhash64(left, right),
        )
        df = df.withColumn(f"of_{2 * half_width}", combined_hashes)
    zipped_hashes = F.arrays_zip(*(f"of_{width}" for width in sorted(widths)))
    stack_args = ", ".join(f"{width}, hashes.of_{width}" for width in sorted(widths))
    # Use an outer explode: for an inner one, Spark infers a filter that hashes every text again.
    exploded_df = df.select(
        "*", F.posexplode_outer(zipped_hashes).alias("place", "hashes")
    )
    return exploded_df.selectExpr(
        "*", f"stack({len(widths)}, {stack_args}) AS (gram_width, gram)"
    )


def _find_candidate_spans(hits_df: DataFrame) -> DataFrame:
    """Return each text's candidate `spans`.

    A diagonal yields a span if it has the most votes among its neighbours and their combined votes
    reach the template's `quorum`. Each group holds the hits of a single text, and hits from
    duplicate rows are counted once.
    """
    diagonals_df = hits_df.groupBy(
        "key", "template", F.expr("place - position AS diagonal")
    ).agg(
        F.size(F.collect_set("position")).alias("votes"),
        F.min("position").alias("head"),
        F.max("position").alias("tail"),
    )
    # Rescale so that diagonals within the template's edit budget are less than 1 apart.
    scaled_diagonal = F.expr("diagonal / (template.edits + 0.5D)")
    neighbour_window = (
        Window.partitionBy("key", "template.id")
        .orderBy(scaled_diagonal)
        .rangeBetween(-1, 1)
    )

    def select_diagonal(agg_sql: str) -> Column:
        return F.expr(agg_sql).over(neighbour_window)["diagonal"]

    merged_df = diagonals_df.withColumns(
        {
            "all_votes": F.sum("votes").over(neighbour_window),
            "leader": select_diagonal("max(struct(votes, diagonal))"),
            "first": F.greatest(
                select_diagonal("min(struct(head, -votes, diagonal))"), F.lit(0)
            ),
            "last": select_diagonal("max(struct(tail, votes, diagonal))"),
        }
    )
    span_sql = "struct(template.id AS template, first, last + template.length - first AS length)"
    candidates_df = merged_df.filter(
        "diagonal = leader AND all_votes >= template.quorum"
    )
    return candidates_df.groupBy("key").agg(
        F.expr(f"collect_list({span_sql}) AS spans")
    )


def _verify_spans(templates_col: Column) -> Column:
    """Return sorted matches for the `spans` of `words` within their template's edit budget."""

    def verify_span(span: Column) -> Column:
        template = F.get(templates_col, span["template"])
        words = F.slice(
            "words", span["first"] + 1, F.greatest(span["length"], F.lit(0))
        )
        symbols = F.transform(
            words, lambda word: F.try_element_at(template["symbols"], word)
        )
        edit_distance = F.levenshtein(
            F.array_join(symbols, "", "?"), template["spelled"]
        )
        match = F.struct(
            span["first"].cast("long").alias("first_word"),
            F.size(words).cast("long").alias("n_words"),
            span["template"].alias("template"),
            template["label"].alias("label"),
            (1 - edit_distance / template["length"]).alias("similarity"),
        )
        return F.when(edit_distance <= template["edits"], match)

    return F.sort_array(
        F.array_compact(F.transform(F.coalesce("spans", F.array()), verify_span))
    )


def _suppress_weaker_matches(templates_col: Column, num_templates: int) -> Column:
    """Drop each notice in `matches` whose midpoint is inside a nearby notice of higher similarity."""

    def is_notice(match: Column) -> Column:
        return F.get(templates_col, match["template"])["edits"] > 0

    def should_keep(match: Column, index: Column) -> Column:
        midpoint = match["first_word"] + match["n_words"] / 2

        def suppresses_match(other: Column) -> Column:
            covers_midpoint = midpoint.between(
                other["first_word"], other["first_word"] + other["n_words"]
            )
            return (
                covers_midpoint
                & is_notice(other)
                & (other["similarity"] > match["similarity"])
            )

        nearby_matches = F.slice(
            "matches",
            F.greatest(index - num_templates, F.lit(0)) + 1,
            2 * num_templates + 1,
        )
        return ~is_notice(match) | ~F.exists(nearby_matches, suppresses_match)

    return F.filter("matches", should_keep)
