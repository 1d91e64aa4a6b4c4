"""Word tokenization and shingling, with words and shingles represented as 64-bit hashes.

Words are delimited by ASCII whitespace (space and U+0009 to U+000D). Case folding applies only to
A to Z, with no other normalization. A null text has no words.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from matricula.llm.arrays import (
    GOLDEN_RATIO_64,
    Ragged,
    hash64,
    arrow_to_numpy,
    batch_slices,
    prefix_sums,
    concat_ranges,
)

TEXT_CHUNK_BYTES = 1 << 19

_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def iter_text_slices(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts, small enough for intermediate arrays to fit in the CPU cache."""
    return batch_slices(
        arrow_to_numpy(pc.binary_length(texts).fill_null(0)), TEXT_CHUNK_BYTES
    )


def split_record_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into smaller ones based on the byte size of their `text` column."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_text_slices(batch["text"])
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts as raw bytes, with each word's byte offsets and each text's word hashes."""

    text: Ragged
    starts: np.ndarray
    ends: np.ndarray
    hashes: Ragged


def split_words(texts: pa.Array) -> TokenizedTexts:
    text = Ragged.of_bytes(texts)
    data = text.values
    is_word_byte = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[text.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    hashes = _hash_spans(data + is_upper.view(np.uint8) * 32, starts, ends - starts)
    return TokenizedTexts(
        text, starts, ends, Ragged(hashes, np.searchsorted(starts, text.bounds))
    )


def _hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash variable-length byte spans in 8-byte chunks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_chunks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = uint64_windows[offsets] & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        return hash64(chunks + remaining_bytes.view(np.uint64) * GOLDEN_RATIO_64)

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    tail_counts = (sizes[long_spans] - 1) // 8
    tail_offsets = Ragged(
        8 * concat_ranges(np.ones_like(tail_counts), tail_counts),
        prefix_sums(tail_counts),
    )
    span_indices = np.repeat(long_spans, tail_counts)
    tail_hashes = hash_chunks(
        starts[span_indices] + tail_offsets.values,
        sizes[span_indices] - tail_offsets.values,
    )
    hashes[long_spans] = hash64(hashes[long_spans] + tail_offsets.sums(tail_hashes))
    return hashes


def build_shingles(words: Ragged, width: int) -> Ragged:
    """Hash each text's `width`-word shingles in order. Shorter texts give one, empty texts none."""
    word_counts = words.sizes
    pad_sizes = np.where(word_counts > 0, np.maximum(width - word_counts, 0), 0)
    padded = np.insert(words.values, np.repeat(words.bounds[1:], pad_sizes), 0)
    window_hashes = np.zeros(max(len(padded) - width + 1, 0), np.uint64)
    for offset in range(width):
        window_hashes *= GOLDEN_RATIO_64
        window_hashes += padded[offset : offset + len(window_hashes)]
    shingle_counts = np.maximum(word_counts + pad_sizes - width + 1, 0)
    shingle_starts = concat_ranges(
        prefix_sums(word_counts + pad_sizes)[:-1], shingle_counts
    )
    return Ragged(hash64(window_hashes[shingle_starts]), prefix_sums(shingle_counts))


def build_text_shingles(texts: pa.Array, width: int) -> Ragged:
    return build_shingles(split_words(texts).hashes, width)
