"""Extract vocabulary-independent numeric features from lines of text."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from matricula.llm.arrays import GOLDEN_RATIO_64, Ragged, factorize, run_starts
from matricula.llm.words import split_words

_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops": b".",
    "pauses": b",;:",
    "exclamations": b"!?",
    "quotes_and_brackets": b"\"'()-",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
    "non_ascii": bytes(range(0x80, 0x100)),
}
FEATURES = (
    *_BYTE_CLASSES,
    "words",
    "word_length",
    "short_words",
    "stuttered_words",
    "words_repeated_in_line",
    "word_pairs_repeated_in_text",
    "starts_with_capital",
    "ends_sentence",
)

_CLASS_OF_BYTE = np.array(
    [
        next(
            (
                class_id
                for class_id, members in enumerate(_BYTE_CLASSES.values(), 1)
                if byte in members
            ),
            0,
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class LineFeatures:
    """Line `lengths` in bytes, grouped by text, and a `features` matrix with one row per line."""

    lengths: Ragged
    features: np.ndarray


def extract_line_features(texts: pa.Array) -> LineFeatures:
    """Compute `FEATURES` for every line that contains at least one word."""
    words = split_words(texts)
    text_bytes = words.text.values
    hashes = words.hashes.values
    text_indices = words.hashes.owners()
    words_after_newline = np.searchsorted(
        words.starts, np.flatnonzero(text_bytes == ord("\n"))
    )
    is_line_start = run_starts(text_indices)
    is_line_start[words_after_newline[words_after_newline < len(is_line_start)]] = True
    first_words = np.flatnonzero(is_line_start)
    line_indices = np.cumsum(is_line_start) - 1
    lines = Ragged(hashes, np.append(first_words, len(hashes)))
    line_starts = words.starts[first_words]
    line_ends = words.ends[lines.bounds[1:] - 1]
    word_lengths = words.ends - words.starts
    word_bytes_per_line = lines.sums(word_lengths)

    byte_classes = _CLASS_OF_BYTE[text_bytes]
    classified_offsets = np.flatnonzero(byte_classes)
    bin_ids = (np.searchsorted(line_starts, classified_offsets, "right") - 1) * len(
        _BYTE_CLASSES
    ) + byte_classes[classified_offsets]
    class_counts = np.bincount(bin_ids - 1, minlength=len(lines) * len(_BYTE_CLASSES))

    def fraction_per_line(word_mask: np.ndarray) -> np.ndarray:
        return lines.sums(word_mask) / lines.sizes

    prev_hashes = np.where(is_line_start, 0, np.roll(hashes, 1))
    features = np.column_stack(
        [
            class_counts.reshape(len(lines), len(_BYTE_CLASSES))
            / word_bytes_per_line[:, None],
            lines.sizes,
            word_bytes_per_line / lines.sizes,
            fraction_per_line(word_lengths <= 3),
            fraction_per_line(hashes == prev_hashes),
            fraction_per_line(_is_repeated_in_scope(hashes, line_indices)),
            fraction_per_line(
                _is_repeated_in_scope(
                    prev_hashes * GOLDEN_RATIO_64 + hashes, text_indices
                )
            ),
            np.isin(text_bytes[line_starts], list(_BYTE_CLASSES["capitals"])),
            np.isin(text_bytes[line_ends - 1], list(b".!?")),
        ]
    )
    lengths = Ragged.of_owners(
        line_ends - line_starts, text_indices[first_words], len(texts)
    )
    return LineFeatures(lengths, features.astype(np.float32))


def _is_repeated_in_scope(hashes: np.ndarray, scope_ids: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that occur more than once within their scope."""
    codes, _ = factorize(hashes + scope_ids.view(np.uint64))
    return np.bincount(codes)[codes] > 1
