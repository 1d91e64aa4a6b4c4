"""Decode XLSX workbooks into text records on executors, as Spark has no built-in XLSX reader."""

import io
import posixpath
import re
import sys
import zipfile
from collections.abc import Callable, Iterable, Iterator
from datetime import datetime, time, timedelta
from decimal import Decimal
from itertools import accumulate, batched, chain
from typing import BinaryIO, NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

from matricula.sources.listing import open_file

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The number formats that the workbook standard (ECMA-376) reserves for dates and times.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
# Cell addresses beyond these limits occur only in corrupt files.
_LAST_SHEET_COLUMN = 16_384
_LAST_SHEET_ROW = 2**32

RECORDS_PER_CHUNK = 1_000
_RECORDS_PER_BATCH = 20_000
_MAX_BUFFERED_CHUNKS = 200

_RECORD_TYPE = pa.struct({"record_no": pa.int64(), "cells": pa.list_(pa.string())})
_FILE_METADATA_SCHEMA = pa.schema(
    {
        "chunk_no": pa.int32(),
        "problem": pa.string(),
        "encoding": pa.string(),
        "delimiter": pa.string(),
        "header": pa.list_(pa.string()),
        "filled_records": pa.int64(),
    }
)
CHUNK_SCHEMA = _FILE_METADATA_SCHEMA.append(pa.field("records", pa.list_(_RECORD_TYPE)))


class UnreadableFileError(Exception):
    """Raised when a file is corrupt or unsupported, so none of its records can be trusted."""


class Sheet(NamedTuple):
    header: list[str]
    # Lazy (record_no, cells) pairs. Iterating raises `UnreadableFileError` on corrupt data.
    records: Iterator[tuple[int, list[str]]]
    encoding: str | None = None
    delimiter: str | None = None


def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode each file's `content` (bytes or a path) into `CHUNK_SCHEMA` rows, for `mapInArrow`."""
    for batch in batches:
        files = batch.drop_columns(["content"])
        pending_chunks, pending_record_count = [], 0
        for index, (name, content) in enumerate(
            zip(batch["file_name"], batch["content"])
        ):
            for metadata, records in _decode_chunks(name.as_py(), content.as_py()):
                pending_chunks.append((index, metadata, records))
                pending_record_count += len(records)
                if pending_record_count >= _RECORDS_PER_BATCH:
                    yield _append_file_columns(files, pending_chunks)
                    pending_chunks, pending_record_count = [], 0
        if pending_chunks:
            yield _append_file_columns(files, pending_chunks)


def _append_file_columns(
    files: pa.RecordBatch, chunks: list[tuple[int, dict, pa.Array]]
) -> pa.RecordBatch:
    file_indices, metadata, records = map(list, zip(*chunks))
    offsets = list(accumulate(map(len, records), initial=0))
    columns = [
        *files.take(file_indices).columns,
        *pa.RecordBatch.from_pylist(metadata, _FILE_METADATA_SCHEMA).columns,
        pa.ListArray.from_arrays(offsets, pa.concat_arrays(records)),
    ]
    return pa.record_batch(columns, files.schema.names + CHUNK_SCHEMA.names)


def _decode_chunks(
    file_name: str, content: bytes | str
) -> Iterator[tuple[dict, pa.Array]]:
    """Validate the whole file before yielding chunks. Files too large to buffer are read twice."""
    with (
        open_file(content) if isinstance(content, str) else io.BytesIO(content)
    ) as file:
        chunks, non_empty_count = [], 0
        try:
            sheet = decode_file(file_name, file)
            for records in batched(sheet.records, RECORDS_PER_CHUNK):
                non_empty_count += sum(any(cells) for _, cells in records)
                if len(chunks) < _MAX_BUFFERED_CHUNKS:
                    chunks.append(pa.array(records, _RECORD_TYPE))
            metadata = sheet._asdict() | {"filled_records": non_empty_count}
        except UnreadableFileError as error:
            chunks, metadata = [], {"problem": str(error)}
        if len(chunks) == _MAX_BUFFERED_CHUNKS:
            second_pass = batched(
                decode_file(file_name, file).records, RECORDS_PER_CHUNK
            )
            chunks = (pa.array(records, _RECORD_TYPE) for records in second_pass)
        for chunk_no, records in enumerate(chunks or [pa.array([], _RECORD_TYPE)]):
            yield metadata | {"chunk_no": chunk_no}, records


def decode_file(file_name: str, content: bytes | BinaryIO) -> Sheet:
    """Open a workbook, or raise `UnreadableFileError` with the reason."""
    file = io.BytesIO(content) if isinstance(content, bytes) else content
    if file_name.endswith(".xlsx"):
        return _decode_workbook(file)
    raise UnreadableFileError("unsupported format; save the file as .xlsx or .csv")


def _decode_workbook(file: BinaryIO) -> Sheet:
    def iter_non_empty_rows() -> Iterator[tuple[int, list[str]]]:
        try:
            yield from _read_first_sheet(zipfile.ZipFile(file))
        except MemoryError:
            raise
        except Exception as error:
            # Each compression method and XML encoding raises its own errors on corrupt input.
            raise UnreadableFileError(f"not a complete workbook: {error}") from error

    rows = iter_non_empty_rows()
    record_no, cells = next(rows, (0, []))
    return (
        Sheet(cells, rows)
        if record_no == 0
        else Sheet([], chain([(record_no, cells)], rows))
    )


def _read_first_sheet(archive: zipfile.ZipFile) -> Iterator[tuple[int, list[str]]]:
    """Yield the non-empty rows of the first sheet in workbook order, with zero-based indices."""
    workbook_path = _get_related_parts(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    parts = _get_related_parts(archive, workbook_path)
    first_sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    rel_id = [value for name, value in first_sheet.items() if name.endswith("}id")][0]
    read_cell = _make_cell_reader(archive, workbook, parts)

    row_number = 0
    for row in _iter_elements(archive, parts[rel_id], "row"):
        row_number = int(row.get("r", row_number + 1))
        if not 1 <= row_number <= _LAST_SHEET_ROW:
            raise ValueError(f"no such row: {row_number}")
        cells, column = {}, 0
        for cell in row.iterfind("{*}c"):
            column = _parse_column_number(cell.get("r", "")) or column + 1
            if text := read_cell(cell):
                cells[column] = text
        if cells:
            yield row_number - 1, [cells.get(n, "") for n in range(1, max(cells) + 1)]


def _get_related_parts(archive: zipfile.ZipFile, part: str) -> dict[str, str]:
    """Return the paths of the parts related to `part`, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, f"_rels/{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _iter_elements(
    archive: zipfile.ZipFile, part: str, tag: str
) -> Iterator[ElementTree.Element]:
    """Stream the elements matching `tag` without loading the full XML tree into memory."""
    with archive.open(part) as stream:
        for _, element in ElementTree.iterparse(stream):
            if element.tag.rpartition("}")[2] == tag:
                yield element
                element.clear()


def _make_cell_reader(
    archive: zipfile.ZipFile, workbook: ElementTree.Element, parts: dict[str, str]
) -> Callable[[ElementTree.Element], str]:
    """Build a cell text reader that uses the workbook's shared strings, styles and date system."""
    shared_strings, date_styles = [], set()
    if "sharedStrings" in parts:
        shared_strings = [
            _read_rich_text(item)
            for item in _iter_elements(archive, parts["sharedStrings"], "si")
        ]
    if "styles" in parts:
        date_styles = _get_date_style_ids(
            ElementTree.fromstring(archive.read(parts["styles"]))
        )
    uses_1904_epoch = any(
        p.get("date1904") in ("1", "true") for p in workbook.iterfind("{*}workbookPr")
    )

    def read_cell(cell: ElementTree.Element) -> str:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(_read_rich_text, cell.iterfind("{*}is")))
        raw_value = cell.findtext("{*}v")
        if not raw_value:
            return ""
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell_type == "d":
            return _format_day_first(datetime.fromisoformat(raw_value))
        if cell_type != "n":
            return raw_value
        if int(cell.get("s", 0)) in date_styles:
            return _format_serial_date(raw_value, uses_1904_epoch)
        return _format_number(raw_value)

    return read_cell


def _read_rich_text(item: ElementTree.Element) -> str:
    """Read a plain or rich text string, excluding phonetic hints."""
    text = "".join(
        t.text or "" for t in item.findall("{*}t") + item.findall("{*}r/{*}t")
    )
    # XML disallows most control characters, so workbooks use escapes such as _x000D_.
    return re.sub(
        r"_x(00[01][0-9A-Fa-f]|005[Ff])_", lambda match: chr(int(match[1], 16)), text
    )


def _get_date_style_ids(styles: ElementTree.Element) -> set[int]:
    date_formats = set(_DATE_FORMAT_IDS)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        symbols = re.sub(
            r'"[^"]*"|\[[^\]]*\]|[\\_*].', "", custom_format.attrib["formatCode"]
        )
        update_formats = (
            date_formats.add
            if re.search("[dmyhs]", symbols, re.IGNORECASE)
            else date_formats.discard
        )
        update_formats(int(custom_format.attrib["numFmtId"]))
    cell_styles = enumerate(styles.iterfind("{*}cellXfs/{*}xf"))
    return {
        style_id
        for style_id, style in cell_styles
        if int(style.get("numFmtId", 0)) in date_formats
    }


def _parse_column_number(address: str) -> int:
    """Return the column number of a cell address: 1 for 'A7', 28 for 'AB7' and 0 if empty."""
    number = 0
    for letter in address.rstrip("0123456789"):
        number = number * 26 + ord(letter) - ord("A") + 1
    if not 0 <= number <= _LAST_SHEET_COLUMN:
        raise ValueError(f"no such cell: {address}")
    return number


def _format_serial_date(raw_value: str, uses_1904_epoch: bool) -> str:
    days = float(raw_value)
    # Excel's 1900 date system incorrectly treats 1900 as a leap year.
    epoch = (
        datetime(1904, 1, 1)
        if uses_1904_epoch
        else datetime(1899, 12, 31 if days < 60 else 30)
    )
    try:
        return _format_day_first(epoch + timedelta(seconds=round(days * 86_400)))
    except OverflowError:
        return _format_number(raw_value)


def _format_day_first(timestamp: datetime) -> str:
    date_text = f"{timestamp.day:02}.{timestamp.month:02}.{timestamp.year:04}"
    return (
        date_text
        if timestamp.time() == time()
        else f"{date_text} {timestamp.hour}:{timestamp:%M:%S}"
    )


def _format_number(raw_value: str) -> str:
    """Format a number without an exponent or trailing fractional zeros.

    Floating-point noise is removed, so 4.4000000000000004 becomes 4.4.
    """
    number = Decimal(
        raw_value if raw_value.lstrip("-").isdigit() else repr(float(raw_value))
    )
    text = f"{number:f}" if number else "0"
    return text.rstrip("0").rstrip(".") if "." in text else text
