"""Byte-level BPE backed by a SentencePiece model built directly from a token ranks file.

SentencePiece merges the adjacent pair whose merged piece has the highest score, leftmost first.
With one character per byte, the negated rank as the score and normalisation disabled, this is
equivalent to byte-level BPE, and each piece's id equals its rank. No training is involved.
"""

import base64
import os
import struct
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from matricula.llm.arrays import Ragged, arrow_to_numpy, batch_slices, prefix_sums

# Pre-tokenization pattern used by the public 50k byte-level vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
DEFAULT_RANKS = "byte_bpe_50k.tiktoken"

_CHUNK_BATCH_SIZE = 1 << 15
_ID_BATCH_SIZE = 1 << 18

# Map bytes to code points starting at U+0100, none of which SentencePiece treats specially.
_CODE_POINT_OFFSET = 0x100

# Field numbers and enum values of SentencePiece's ModelProto.
_PIECES, _TRAINER_SPEC, _NORMALIZER_SPEC = 1, 2, 3
_PIECE_TEXT = 1
_PIECE_SCORE = 2
_PIECE_TYPE = 3
_UNKNOWN = 2
_MODEL_TYPE, _BPE = 3, 2
_NAME = 1
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_WHITESPACES = 4
_ESCAPE_WHITESPACES = 5


@dataclass(frozen=True)
class ByteBpe:
    """A tokenizer exposed as Spark column functions. `model` is a serialized SentencePiece model."""

    model: bytes

    @staticmethod
    def from_ranks(path: str | Path | None = None) -> "ByteBpe":
        """Load a tokenizer from a file with one base64 token and its rank per line.

        `path` defaults to `DEFAULT_RANKS` in TOKENIZER_DIR. Only the driver needs the file, since
        the model (about 1 MB) is shipped with the tasks.
        """
        path = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS))
        lines = (line.split() for line in path.read_bytes().splitlines() if line)
        tokens = {int(rank): base64.b64decode(token) for token, rank in lines}
        if sorted(tokens) != list(range(len(tokens))):
            raise ValueError(f"The ranks in {path} do not count up from 0")
        return ByteBpe(serialize_model([tokens[rank] for rank in sorted(tokens)]))

    def encode(self, text: Column) -> Column:
        """Encode text as token ids, without special tokens. Null or empty text gives an empty array."""

        @F.arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_Codec(self.model).encode, batches)

        return encode(text)

    def decode(self, ids: Column) -> Column:
        """Decode token ids to bytes. A null array gives empty bytes; an unknown id raises an error."""

        @F.arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(_Codec(self.model).decode, batches)

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in a single UDF call, returning a struct of `ids` and `decoded` bytes."""

        @F.arrow_udf("ids array<int>, decoded binary")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = _Codec(self.model)
            for ids in map(codec.encode, batches):
                yield pa.StructArray.from_arrays(
                    [ids, codec.decode(ids)], ["ids", "decoded"]
                )

        return round_trip(text)


def serialize_model(tokens: Sequence[bytes]) -> bytes:
    """Serialize rank-ordered tokens as a SentencePiece BPE model, appending the required `<unk>`."""
    if not {bytes([byte]) for byte in range(256)} <= set(tokens):
        raise ValueError("A byte-level vocabulary needs a token for every byte")
    pieces = [
        _encode_field(_PIECE_TEXT, _bytes_to_chars(token).encode())
        + _encode_field(_PIECE_SCORE, -float(rank))
        for rank, token in enumerate(tokens)
    ]
    pieces.append(
        _encode_field(_PIECE_TEXT, b"<unk>") + _encode_field(_PIECE_TYPE, _UNKNOWN)
    )
    disabled_flags = (_ADD_DUMMY_PREFIX, _REMOVE_EXTRA_WHITESPACES, _ESCAPE_WHITESPACES)
    normalizer_spec = _encode_field(_NAME, b"identity") + b"".join(
        _encode_field(flag, 0) for flag in disabled_flags
    )
    return (
        b"".join(_encode_field(_PIECES, piece) for piece in pieces)
        + _encode_field(_TRAINER_SPEC, _encode_field(_MODEL_TYPE, _BPE))
        + _encode_field(_NORMALIZER_SPEC, normalizer_spec)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode a single field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _encode_varint(value: int) -> bytes:
    return (
        bytes([value])
        if value < 0x80
        else bytes([value & 0x7F | 0x80]) + _encode_varint(value >> 7)
    )


def _bytes_to_chars(data: bytes | np.ndarray) -> str:
    code_points = np.frombuffer(data, np.uint8).astype("<u2") + _CODE_POINT_OFFSET
    return code_points.tobytes().decode("utf-16-le")


class _Codec:
    """A loaded SentencePiece model with a lookup table from token id to bytes."""

    def __init__(self, model: bytes):
        self._processor = SentencePieceProcessor(model_proto=model)
        self._split = regex.compile(SPLIT_PATTERN).findall
        pieces = self._processor.id_to_piece(list(range(self._processor.unk_id())))
        code_points = np.frombuffer("".join(pieces).encode("utf-16-le"), "<u2")
        offsets = prefix_sums(np.array([len(piece) for piece in pieces]))
        self._tokens = Ragged(
            (code_points - _CODE_POINT_OFFSET).astype(np.uint8), offsets
        ).to_binary()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts, tokenizing each distinct chunk only once.

        Texts are split into chunks wherever a space follows a visible ASCII character. This is
        safe because no pre-token spans such a boundary.
        """
        # Python workers are reused across tasks, and Arrow's allocator would retain freed memory.
        pa.default_memory_pool().release_unused()
        text_bytes = Ragged.of_bytes(texts)
        data = text_bytes.values
        is_boundary = np.zeros(len(text_bytes.values) + 1, bool)
        is_boundary[1:-1] = (data[1:] == 0x20) & (data[:-1] > 0x20) & (data[:-1] < 0x7F)
        is_boundary[text_bytes.bounds] = True
        chunk_offsets = np.flatnonzero(is_boundary).astype(np.int32)
        chunks = pc.dictionary_encode(Ragged(data, chunk_offsets).to_binary())
        unique_chunks = chunks.dictionary
        batch_starts = range(0, max(len(unique_chunks), 1), _CHUNK_BATCH_SIZE)
        encoded_batches = [
            self._encode_chunks(unique_chunks.slice(start, _CHUNK_BATCH_SIZE))
            for start in batch_starts
        ]
        ids = pa.concat_arrays(encoded_batches).take(chunks.indices)
        return _concat_lists(
            ids, np.searchsorted(chunk_offsets, text_bytes.bounds.astype(np.int32))
        )

    def decode(self, id_lists: pa.Array) -> pa.BinaryArray:
        slices = batch_slices(Ragged.of_lists(id_lists).sizes, _ID_BATCH_SIZE)
        return pa.concat_arrays([self._spelled(id_lists[rows]) for rows in slices])

    def _spelled(self, id_lists: pa.Array) -> pa.BinaryArray:
        ids = Ragged.of_lists(id_lists)
        token_bytes = Ragged.of_bytes(self._tokens.take(ids.values))
        return Ragged(token_bytes.values, token_bytes.bounds[ids.bounds]).to_binary()

    def _encode_chunks(self, chunks: pa.BinaryArray) -> pa.ListArray:
        parts, offsets = [], [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            parts += self._split(chunk.decode("utf-8", "surrogateescape"))
            offsets.append(len(parts))
        pre_tokens = pa.array(
            [p.encode("utf-8", "surrogateescape") for p in parts], pa.binary()
        )
        # A pre-token found in the vocabulary maps to a single token, even if no merges produce it.
        vocab_ids = arrow_to_numpy(pc.index_in(pre_tokens, self._tokens).fill_null(-1))
        unmatched = Ragged.of_bytes(pre_tokens.filter(vocab_ids < 0))
        chars = _bytes_to_chars(unmatched.values)
        unmatched_texts = [
            chars[start:end] for start, end in pairwise(unmatched.bounds.tolist())
        ]
        merged_ids = iter(self._processor.encode(unmatched_texts, num_threads=1))
        ids = [[rank] if rank >= 0 else next(merged_ids) for rank in vocab_ids.tolist()]
        return _concat_lists(pa.array(ids, pa.list_(pa.int32())), np.array(offsets))


def _concat_lists(lists: pa.ListArray, bounds: np.ndarray) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive `bounds`."""
    return pa.ListArray.from_arrays(lists.offsets.take(bounds), lists.values)
