"""Score documents with a smoothed n-gram model of the corpus, built as a weighted backoff automaton.

Every n-gram of every training document is counted, without pruning. The model is therefore as large
as the corpus and is never broadcast. Instead, the corpus is split into blocks of documents. Each
block fetches the global counts of its own n-grams through a shuffle, builds only the states and
arcs that its tokens can reach, and scores its tokens in a single left-to-right pass.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matricula.llm.arrays import Ragged, arrow_to_numpy, prefix_sums
from matricula.llm.ngrams import (
    BackoffAutomaton,
    NGrams,
    count_ngrams,
    add_boundary_tokens,
)
from matricula.llm.tables import checkpoint
from matricula.llm.tallies import (
    COUNT_REQUEST_SCHEMA,
    aggregate_count_requests,
    build_count_requests,
    group_responses_by_block,
    decode_varints,
    read,
    encode_varints,
)
from matricula.llm.words import split_record_batches, split_words

_BLOCKS_SCHEMA = (
    "doc_ids array<long>, training array<boolean>, sizes array<long>, vocabulary binary,"
    " tokens binary, n_tokens long, train_tokens long"
)
_SCORES_SCHEMA = (
    "doc_id long, training boolean, n_tokens long, n_known long, train_tokens long,"
    " base_score double, score double"
)


def score_documents(
    docs_df: DataFrame,
    is_training: Column,
    order: int = 3,
    novelty_weight: float = 5.0,
    block_tokens: int = 750_000,
    fan_in: int = 16_384,
) -> DataFrame:
    """Train an n-gram model on the rows where `is_training` is true, and score all rows.

    A text's tokens are its words plus an end token. Each output row has `doc_id`, `training`,
    `n_tokens`, `n_known` (tokens seen in training), `train_tokens` (N, the same in all rows), and
    two log10 probabilities of the text. `base_score` uses the unigram fallback, where a token seen
    c times has probability (c + 0.5) / (N + 0.5 (V + 1)) for V distinct tokens; all unknown words
    share one extra vocabulary entry. `score` uses the full model, with n-grams up to `order`.

    A higher `novelty_weight` shifts probability mass to shorter histories; 1 is plain Witten-Bell
    smoothing. `block_tokens` and `fan_in` (the number of blocks whose counts are merged in one
    task) only bound per-task memory.

    Null and blank texts consist of just the end token. A null `is_training` is treated as false.
    Duplicate rows are each counted and scored, and ids may be null. Other columns are ignored, and
    empty input returns no rows.
    """
    if order < 1 or novelty_weight <= 0:
        raise ValueError("The order and the novelty must be positive")
    if fan_in < 2:
        raise ValueError("A task must sum the counts of at least two blocks")
    training_flag = F.coalesce(is_training, F.lit(False)).alias("training")
    blocks_df = _tokenize_into_blocks(
        docs_df.select(F.col("doc_id").cast("long"), "text", training_flag),
        block_tokens,
    )
    totals_df = blocks_df.agg(
        F.zeroifnull(F.sum("n_tokens")), F.zeroifnull(F.sum("train_tokens"))
    )
    total_tokens, train_tokens = totals_df.first()
    estimated_blocks = total_tokens // block_tokens + 1
    num_shards = min(estimated_blocks, fan_in)

    # Count the longest n-grams first: a history's distinct followers are derived from them.
    responses_by_length: dict[int, DataFrame] = {}
    for length in range(order, 0, -1):
        requests_df = _build_count_requests(
            blocks_df, responses_by_length.get(length + 1), length, num_shards
        )
        responses_by_length[length] = checkpoint(
            aggregate_count_requests(requests_df, estimated_blocks, fan_in),
            "ngram-counts",
        )
    vocab_size_with_start = (
        responses_by_length[1].agg(F.zeroifnull(F.sum("owned"))).first()[0]
    )
    unigram_total = train_tokens + 0.5 * max(vocab_size_with_start, 1)

    def score_block(block: pa.StructScalar) -> pa.RecordBatch:
        tokens, ngram_levels = _unpack_block(block, order)
        global_counts = [
            read(block[f"answers_{length}"].values, ngrams.keys, num_shards)[1]
            for length, ngrams in enumerate(ngram_levels, 1)
        ]
        counts = [level[0] for level in global_counts]
        follower_counts = [level[-1] for level in global_counts]
        unigram_probs = (counts[0] + 0.5) / unigram_total
        automaton = BackoffAutomaton(
            ngram_levels, counts, follower_counts, unigram_probs, novelty_weight
        )

        def sum_per_document(token_values: np.ndarray) -> np.ndarray:
            token_values[tokens.bounds[:-1]] = 0
            return tokens.sums(token_values)

        return pa.record_batch(
            {
                "doc_id": block["doc_ids"].values,
                "training": block["training"].values,
                "n_tokens": tokens.sizes - 1,
                "n_known": sum_per_document((counts[0] > 0)[tokens.values]),
                "train_tokens": np.full(len(tokens), train_tokens),
                "base_score": sum_per_document(np.log10(unigram_probs)[tokens.values]),
                "score": sum_per_document(automaton.traverse(tokens.values)),
            }
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            score_block(block) for batch in batches for block in batch.to_struct_array()
        )

    response_dfs = (
        group_responses_by_block(df, f"answers_{length}")
        for length, df in responses_by_length.items()
    )
    blocks_with_counts_df = reduce(
        lambda left, right: left.join(right, "block", "left"), response_dfs, blocks_df
    )
    return blocks_with_counts_df.mapInArrow(score_partition, _SCORES_SCHEMA)


def _tokenize_into_blocks(texts_df: DataFrame, block_tokens: int) -> DataFrame:
    """Tokenize once and checkpoint blocks of whole documents, about `block_tokens` tokens each."""

    def build_block(buffer: list[tuple[pa.RecordBatch, Ragged]]) -> pa.RecordBatch:
        metadata = pa.concat_batches([batch for batch, _ in buffer])
        sizes = np.concatenate([words.sizes for _, words in buffer])
        words = Ragged(
            np.concatenate([words.values for _, words in buffer]), prefix_sums(sizes)
        )
        tokens, vocabulary = add_boundary_tokens(words)
        encoded_tokens = encode_varints(Ragged(tokens, np.array([0, len(tokens)])))
        offsets = pa.array([0, len(metadata)], pa.int32())
        return pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays(offsets, metadata["doc_id"]),
                "training": pa.ListArray.from_arrays(offsets, metadata["training"]),
                "sizes": pa.ListArray.from_arrays(offsets, sizes + 2),
                "vocabulary": [vocabulary.tobytes()],
                "tokens": encoded_tokens.to_binary(),
                "n_tokens": [len(tokens)],
                "train_tokens": [(sizes + 1) @ arrow_to_numpy(metadata["training"])],
            }
        )

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_tokens = [], 0
        for batch in split_record_batches(batches):
            words = split_words(batch["text"]).hashes
            buffer.append((batch.drop_columns("text"), words))
            buffered_tokens += len(words.values) + 2 * len(words)
            if buffered_tokens >= block_tokens:
                yield build_block(buffer)
                buffer, buffered_tokens = [], 0
        if buffer:
            yield build_block(buffer)

    blocks_df = texts_df.mapInArrow(tokenize_partition, _BLOCKS_SCHEMA)
    return checkpoint(
        blocks_df.withColumn("block", F.monotonically_increasing_id()), "token-blocks"
    )


def _unpack_block(block: pa.StructScalar, order: int) -> tuple[Ragged, list[NGrams]]:
    """Decode a block's tokens and count its n-grams up to `order`, omitting empty levels."""
    token_ids = decode_varints(np.frombuffer(block["tokens"].as_buffer(), np.uint8))
    tokens = Ragged(
        token_ids.astype(np.int32), prefix_sums(arrow_to_numpy(block["sizes"].values))
    )
    vocabulary = np.frombuffer(block["vocabulary"].as_py(), np.uint64)
    ngram_levels = count_ngrams(
        tokens, vocabulary, arrow_to_numpy(block["training"].values), order
    )
    return tokens, [ngrams for ngrams in ngram_levels if len(ngrams.keys)]


def _build_count_requests(
    blocks_df: DataFrame,
    longer_responses_df: DataFrame | None,
    length: int,
    num_shards: int,
) -> DataFrame:
    """Build count requests for each block's n-grams of `length`.

    Requests carry each n-gram's local count and, if `longer_responses_df` is given, the number of
    its one-token extensions that the block owns.
    """
    has_longer_ngrams = longer_responses_df is not None

    def build_partition_requests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in (block for batch in batches for block in batch.to_struct_array()):
            _, ngram_levels = _unpack_block(block, length + has_longer_ngrams)
            if len(ngram_levels) < length:
                continue
            ngrams = ngram_levels[length - 1]
            histories = np.zeros(0, np.int32)
            if len(ngram_levels) > length:
                owned, _ = read(
                    block["longer"].values, ngram_levels[length].keys, num_shards
                )
                histories = ngram_levels[length].history[owned]
            counts = [ngrams.counts]
            if has_longer_ngrams:
                counts.append(np.bincount(histories, minlength=len(ngrams.keys)))
            yield build_count_requests(
                block["block"].as_py(), ngrams.keys, counts, num_shards
            )

    if has_longer_ngrams:
        blocks_df = blocks_df.join(
            group_responses_by_block(longer_responses_df, "longer"), "block", "left"
        )
    return blocks_df.mapInArrow(build_partition_requests, COUNT_REQUEST_SCHEMA)
