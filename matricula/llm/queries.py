"""Entry points that run each corpus operator on Parquet tables with its production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matricula.llm import mixing
from matricula.llm.bpe import ByteBpe
from matricula.llm.embedding_dedup import find_near_duplicate_vectors
from matricula.llm.filter_audit import audit_filters, evaluate_filters
from matricula.llm.language_model import score_documents
from matricula.llm.license_scan import with_licenses
from matricula.llm.license_templates import FAMILY_NAMES
from matricula.llm.near_dedup import MinHashConfig, find_near_duplicate_groups
from matricula.llm.quality import ACCEPT_THRESHOLD, QualityModel, train_quality_model
from matricula.llm.sharding import assign_shards
from matricula.llm.substring_dedup import remove_repeated_passages
from matricula.llm.tables import checkpoint, limit_arrow_batches

SHARDS = 16
QUALITY_FOLDS = 3
LANGUAGE_MODEL_FOLDS = 5
MIX_BLOCK_BYTES = 4096
MIX_EXPONENT = 0.5


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out(folds: int) -> Column:
    """Return true for documents in one of `folds` deterministic folds. Null ids are not held out."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(1)


def stored_size() -> Column:
    """Return the text's size in UTF-8 bytes, plus one for the end-of-text marker."""
    return F.zeroifnull(F.octet_length("text")).cast("long") + 1


def split_words() -> Column:
    """Split the text on space and U+0009 to U+000D, without normalizing. Null gives no words."""
    return F.regexp_extract_all(
        F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"), 0
    )


def fit_quality_classifier(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> QualityModel:
    """Train the line classifier on the labels that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(~held_out(QUALITY_FOLDS))
    return train_quality_model(docs, labels)


def build_mixture_args(docs: DataFrame, size: Column) -> dict:
    """Build mixing arguments that weight each source by the square root of its size.

    The mixture continues until it includes every document in full, so smaller sources repeat.
    """
    weights = mixing.temperature_weights(
        mixing.compute_source_sizes(docs, size), MIX_EXPONENT
    )
    return {"weights": weights, "size": size, "block_size": MIX_BLOCK_BYTES}


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links (cosine threshold 0.9) and resulting group."""
    return find_near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that already occur in an earlier document."""
    limit_arrow_batches(spark)
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).selectExpr(
        "doc_id",
        "removed_words > 0 AS has_repeats",
        "removed_words",
        "spans",
        "source_ids",
        "text",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in 16 byte-balanced shards, keeping identical texts adjacent.

    A null text is treated as empty.
    """
    text = F.coalesce("text", F.lit(""))
    digests = read_table(spark, data_dir, "documents").select(
        "doc_id",
        stored_size().alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("key"),
    )
    digests = checkpoint(digests, "digests")
    sharded = assign_shards(
        digests, F.col("key"), F.col("doc_id"), F.col("size"), SHARDS
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, MinHashConfig(shingle_words=4))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mixture schedule: the document byte ranges that fill each block."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = checkpoint(
        docs.select("doc_id", "source", stored_size().alias("size")), "sizes"
    )
    return mixing.mix_sources(doc_sizes, **build_mixture_args(doc_sizes, F.col("size")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    score = fit_quality_classifier(spark, docs, data_dir).score(F.col("text"))
    scored = docs.select(
        "doc_id", held_out(QUALITY_FOLDS).alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= ACCEPT_THRESHOLD).cast("int")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded bytes."""
    limit_arrow_batches(spark)
    docs = read_table(spark, data_dir, "documents")
    ids = F.col("tokens.ids")
    return docs.withColumn(
        "tokens", ByteBpe.from_ranks().round_trip(F.col("text"))
    ).select(
        "doc_id",
        F.size(ids).cast("long").alias("n_tokens"),
        F.sha2(F.array_join(ids.cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("tokens.decoded", 256).alias("decoded_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model fit on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    scores = score_documents(docs, ~held_out(LANGUAGE_MODEL_FOLDS))
    return scores.selectExpr(
        "doc_id",
        "NOT training AS held_out",
        *scores.columns[2:],
        "power(10, -score / n_tokens) AS perplexity",
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what five filters remove per language, at each step of all 120 filter orderings.

    A text fails A if it has under 100 words, B if under 80% of them are distinct, C if over 10% of
    its characters are uppercase, D if it contains a markup symbol, and E if it duplicates the text
    of a document with a smaller id.
    """
    text = F.coalesce("text", F.lit(""))
    words = split_words()
    conditions = [
        F.size(words) < 100,
        F.size(F.array_distinct(words)).cast("long") * 100
        < F.size(words).cast("long") * 80,
        F.regexp_count(text, F.lit("[A-Z]")).cast("long") * 10 > F.length(text),
        text.rlike("[#$%&*|]"),
    ]
    evaluated = evaluate_filters(
        read_table(spark, data_dir, "documents"), conditions, keep=["lang"]
    )
    label_aggs = (F.expr("any(quality = 1) AS good"), F.expr("any(toxic = 1) AS toxic"))
    labels = read_table(spark, data_dir, "labels").groupBy("doc_id").agg(*label_aggs)
    losses = {"good_lost": F.col("good"), "toxic_lost": F.col("toxic")}
    language = F.coalesce("lang", F.lit(""))
    return audit_filters(
        evaluated.join(labels, "doc_id", "left"), "ABCDE", language, losses
    )


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return where each document mentions the four common license families, and all its labels."""
    scanned = with_licenses(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    family_matches = F.filter(
        "matches", lambda match: match["template"] < len(FAMILY_NAMES)
    )
    return scanned.withColumn("base", family_matches).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )
