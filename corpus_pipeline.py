"""Corpus pipeline: filter by quality, deduplicate, mix sources and tokenize.

Every stage takes a session, the previous stage's output and the table directory. All stages but the
last preserve the input columns, whatever their names. Texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.llm.bpe import ByteBpe
from matricula.llm.mixing import mix_documents
from matricula.llm.near_dedup import drop_near_duplicates
from matricula.llm.queries import (
    build_mixture_args,
    fit_quality_classifier,
    read_table,
    stored_size,
)
from matricula.llm.substring_dedup import remove_repeated_passages
from matricula.llm.tables import checkpoint, limit_arrow_batches, packed, unpack_row


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the line classifier, including null and blank texts.

    The filter depends only on the text, so rows with identical texts get the same result.
    """
    labelled_df = read_table(spark, sf_dir, "documents")
    return fit_quality_classifier(spark, labelled_df, sf_dir).accepted(docs)


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near duplicates, keeping a single row with the smallest id from each group.

    Null and blank texts, and rows without an id, are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def deduplicate_substrings(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id.

    A document is dropped only if this removes all of its words. Null and blank texts, and rows
    without an id, pass through unchanged. Duplicate rows are preserved. The input must have an
    `n_chars` column, which is recomputed for modified texts.
    """
    limit_arrow_batches(spark)
    packed_df = packed(docs, doc_id=F.col("doc_id"), text=F.col("text"))
    without_text = F.col("row").withField("text", F.lit(""))
    packed_df = remove_repeated_passages(packed_df.withColumn("row", without_text))
    is_modified = F.col("removed_words") > 0
    return unpack_row(
        packed_df.filter(~is_modified | F.col("text").rlike(r"\S")),
        text=F.col("text"),
        n_chars=F.when(is_modified, F.length("text")).otherwise(F.col("row.n_chars")),
    )


def mix_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Interleave all documents, weighting each source by the square root of its size.

    Null is treated as its own source, a null or empty text counts as one byte, and duplicate rows
    are separate documents. Sources that are too small for their target weight are oversampled.
    """
    return mix_documents(docs, **build_mixture_args(docs, stored_size()))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each text into `token_ids` and check that they decode back to the original.

    Null and empty texts produce no tokens. Of the input columns, only `doc_id`, `lang` and `source`
    are kept.
    """
    limit_arrow_batches(spark)
    text = F.coalesce("text", F.lit(""))
    token_ids = F.col("tokens.ids")
    tokens = ByteBpe.from_ranks().round_trip(text)
    encoded_df = docs.withColumns({"digest": F.sha2(text, 256), "tokens": tokens})
    return encoded_df.select(
        "doc_id",
        "lang",
        "source",
        token_ids.alias("token_ids"),
        F.size(token_ids).cast("long").alias("n_tokens"),
        (F.sha2("tokens.decoded", 256) == F.col("digest")).alias("round_trip"),
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("minhash_near_dedup", deduplicate_documents),
    ("substring_dedup", deduplicate_substrings),
    ("source_mixing", mix_to_target_weights),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, checkpointing each result to shared storage."""
    limit_arrow_batches(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = checkpoint(stage(spark, docs, sf_dir), name)
    return docs
