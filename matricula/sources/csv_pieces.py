"""Read CSV byte ranges on executors, detecting the encoding, delimiter and record boundaries.

Splitting the text into records and fields is left to Spark, in `csv_records`.
"""

import codecs
import io
import re
import sys
from collections.abc import Iterable, Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark import cloudpickle

from matricula.sources.listing import READ_BUFFER_BYTES, open_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Encodings and delimiters are listed in order of preference.
ENCODINGS = UNICODE, LEGACY = ("utf-8", "windows-1251")
DELIMITERS = ",;\t|"

_SCAN_RESULT_TYPE = pa.struct({"record_start": pa.int64(), "ends_quoted": pa.bool_()})
RANGE_SCAN_SCHEMA = pa.schema(
    {
        "encoding": pa.string(),
        "is_unicode": pa.bool_(),
        "if_bare": _SCAN_RESULT_TYPE,
        "if_quoted": _SCAN_RESULT_TYPE,
    }
)
SPAN_COLUMNS = ["content", "start", "end", "encoding"]
PIECE_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "encoding": pa.string(),
        "delimiter": pa.string(),
        "text": pa.string(),
        "problem": pa.string(),
    }
)


def scan_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append `RANGE_SCAN_SCHEMA` columns, one row per byte range and encoding, for `mapInArrow`.

    A task cannot know whether its range starts inside a quoted field, so it reports both outcomes.
    """
    for batch in batches:
        for index, row in enumerate(
            batch.select(["content", "start", "end"]).to_pylist()
        ):
            with open_file(row["content"]) as file:
                results = list(_scan_range(file, row["start"], row["end"]))
            yield _append_file_columns(
                batch, [index] * len(results), results, RANGE_SCAN_SCHEMA
            )


def read_pieces(
    batches: Iterable[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Read each span as one or more pieces of complete records, for `mapInArrow`.

    `PIECE_SCHEMA` columns replace `SPAN_COLUMNS`. `content` holds a file's bytes or its path. A
    null `end` means the end of the file, and a null `encoding` is detected here.
    """
    for batch in batches:
        files = batch.drop_columns(SPAN_COLUMNS)
        file_indices = []
        pieces = []
        buffered_chars = 0
        for index, span in enumerate(zip(*batch.select(SPAN_COLUMNS).columns)):
            content, start, end, encoding = (value.as_py() for value in span)
            with (
                open_file(content) if isinstance(content, str) else io.BytesIO(content)
            ) as file:
                for piece in _split_into_pieces(
                    file, start, end, encoding, piece_bytes
                ):
                    file_indices.append(index)
                    pieces.append(piece)
                    if (
                        buffered_chars := buffered_chars + len(piece["text"])
                    ) >= READ_BUFFER_BYTES:
                        yield _append_file_columns(
                            files, file_indices, pieces, PIECE_SCHEMA
                        )
                        file_indices, pieces, buffered_chars = [], [], 0
        if pieces:
            yield _append_file_columns(files, file_indices, pieces, PIECE_SCHEMA)


def _append_file_columns(
    files: pa.RecordBatch, file_indices: list[int], rows: list[dict], schema: pa.Schema
) -> pa.RecordBatch:
    columns = (
        files.take(file_indices).columns
        + pa.RecordBatch.from_pylist(rows, schema).columns
    )
    return pa.record_batch(columns, files.schema.names + schema.names)


def _scan_range(file: BinaryIO, start: int, end: int) -> Iterator[dict]:
    results_by_layout = {}
    for encoding in ENCODINGS:
        layout = text_start, delimiter = _layout(file, encoding)
        if layout not in results_by_layout:
            line_start, lines = _read_lines(file, text_start, start, end)
            record_start, ends_quoted = _scan_from_inside_quotes(
                line_start, lines, delimiter
            )
            results_by_layout[layout] = {
                "is_unicode": _is_valid_utf8(lines),
                "if_bare": (
                    line_start if lines or not start else None,
                    _ends_inside_quotes(lines, delimiter),
                ),
                "if_quoted": (record_start, ends_quoted),
            }
        yield results_by_layout[layout] | {"encoding": encoding}


def _split_into_pieces(
    file: BinaryIO, start: int, end: int | None, encoding: str | None, piece_bytes: int
) -> Iterator[dict]:
    if encoding is None:
        blocks = iter(lambda: file.read(READ_BUFFER_BYTES) + file.readline(), b"")
        encoding = UNICODE if all(map(_is_valid_utf8, blocks)) else LEGACY
    text_start, delimiter = _layout(file, encoding)
    start = max(start, text_start)
    end = file.seek(0, io.SEEK_END) if end is None else end

    def read_piece(offset: int, stop: int, error: str | None = None) -> dict:
        file.seek(offset)
        try:
            text = file.read(stop - offset).decode(encoding)
        except UnicodeDecodeError:
            text, error = "", f"neither {' nor '.join(ENCODINGS)}"
        return dict(zip(PIECE_SCHEMA.names, (offset, encoding, delimiter, text, error)))

    in_quotes = False
    for block_start in range(start, end, piece_bytes):
        boundary, lines = _read_lines(
            file, text_start, block_start, min(block_start + piece_bytes, end)
        )
        if in_quotes:
            boundary, in_quotes = _scan_from_inside_quotes(boundary, lines, delimiter)
        else:
            in_quotes = _ends_inside_quotes(lines, delimiter)
        if lines and boundary is not None and start < boundary < end:
            yield read_piece(start, boundary)
            start = boundary
    # An unclosed quote runs to the end of the file, however large, so never load that text.
    yield (
        read_piece(start, start, "a quote is never closed")
        if in_quotes
        else read_piece(start, end)
    )


def _layout(file: BinaryIO, encoding: str) -> tuple[int, str]:
    """Return the offset past any BOM and the first non-empty line's most frequent delimiter."""
    bom = codecs.BOM_UTF8
    file.seek(0)
    text_start = file.seek(
        len(bom) if encoding == UNICODE and file.read(len(bom)) == bom else 0
    )
    header_line = next((line for line in file if line not in (b"\n", b"\r\n")), b"")
    return text_start, max(
        DELIMITERS, key=lambda delimiter: header_line.count(delimiter.encode())
    )


def _read_lines(
    file: BinaryIO, text_start: int, start: int, end: int
) -> tuple[int, bytes]:
    """Return the offset and full content of the lines that start within a byte range."""
    file.seek(max(start - 1, text_start))
    if start > text_start:
        file.readline(end - start + 1)
    line_start = file.tell()
    return line_start, (
        file.read(end - line_start - 1) + file.readline() if line_start < end else b""
    )


def _is_valid_utf8(lines: bytes) -> bool:
    try:
        lines.decode(UNICODE)
    except UnicodeDecodeError:
        return False
    return True


def _ends_inside_quotes(lines: bytes, delimiter: str) -> bool:
    """Return whether `lines`, starting at a record boundary, end inside a quoted field."""
    return not re.fullmatch(
        rb'(?:[^"]++|%b)*+' % _build_quote_pattern(delimiter), lines
    )


def _scan_from_inside_quotes(
    first: int, lines: bytes, delimiter: str
) -> tuple[int | None, bool]:
    """Scan lines that start inside a quoted field at byte offset `first`.

    Return the next record's offset, if any, and whether the lines end inside a quoted field.
    """
    quoted_lines = b'"' + lines
    record_tail = re.match(
        rb'(?:[^"\n]++|%b)*+\n' % _build_quote_pattern(delimiter), quoted_lines
    )
    return first + record_tail.end() - 1 if record_tail else None, _ends_inside_quotes(
        quoted_lines, delimiter
    )


def _build_quote_pattern(delimiter: str) -> bytes:
    """Build a regex matching either a literal quote in mid-field or a complete quoted field."""
    return rb'(?<=[^%b\n])"|"(?:[^"]++|"")*+"' % delimiter.encode()
