"""Distributed parsing of arbitrarily large CSV files with unknown encoding and delimiter.

Spark's built-in reader needs both up front, silently repairs malformed quoting, and reads each
multiline file in a single task. Here a large file is split into byte ranges, and each range is
scanned for both possible starting states: inside and outside a quoted field. A window over the
results resolves the record boundaries (Ge, Li, Eilebrecht, Chandramouli and Kossmann, 2019).
SQL expressions then split pieces of complete records into fields. A second window, over one small
metadata row per piece, adds the file's header, the record numbers and the file's first error.
"""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from matricula.functions.text import sql_literal, quote_identifier
from matricula.scratch import materialize
from matricula.sources import csv_pieces
from matricula.sources.decoding import RECORDS_PER_CHUNK

RANGE_BYTES = 16 * 2**20
PIECE_BYTES = 256 * 2**10

_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'
_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_ALL_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def to_whole_file_spans(files_df: DataFrame) -> DataFrame:
    """Convert each file to a single span for `parse_spans`."""
    return files_df.selectExpr(
        "*", "0L AS start", "bigint(NULL) AS end", "string(NULL) AS encoding"
    )


def split_into_spans(
    files_df: DataFrame, num_partitions: int, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Split files into spans of about `range_bytes`, aligned to record boundaries.

    `files_df` holds each file's size in `length` and its path in `content`. Only files larger than
    `range_bytes` are scanned.
    """
    ranges_df = (
        files_df.where(F.col("length") > range_bytes)
        .selectExpr("*", f"explode(sequence(0L, length - 1, {range_bytes}L)) AS start")
        .selectExpr("*", f"least(start + {range_bytes}L, length) AS end")
        .repartition(num_partitions, "file_id", "start")
    )
    schema = StructType(
        [*ranges_df.schema, *from_arrow_schema(csv_pieces.RANGE_SCAN_SCHEMA)]
    )
    spans_df = _align_to_record_boundaries(
        _filter_by_file_encoding(ranges_df.mapInArrow(csv_pieces.scan_ranges, schema))
    )
    small_files_df = to_whole_file_spans(
        files_df.where(F.col("length") <= range_bytes)
    ).drop("length")
    return small_files_df.union(spans_df.select(*small_files_df.columns)).repartition(
        num_partitions, "file_id", "start"
    )


def parse_spans(spans_df: DataFrame, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Parse spans into `decoding.CHUNK_SCHEMA` rows, passing the non-span columns through.

    Quoting follows RFC 4180, records end with LF or CRLF, and empty lines are skipped. The whole
    file is rejected if it has no header, undecodable bytes, malformed quoting or a record with
    more fields than the header.
    """
    files_df = spans_df.drop(*csv_pieces.SPAN_COLUMNS)
    schema = StructType([*files_df.schema, *from_arrow_schema(csv_pieces.PIECE_SCHEMA)])
    pieces_df = spans_df.mapInArrow(
        partial(csv_pieces.read_pieces, piece_bytes=piece_bytes), schema
    )
    parsed_df = materialize(_parse_rows(pieces_df), "csv")
    join_keys = ["file_id", "offset"]
    rows_df = parsed_df.select(
        *files_df.columns, "offset", "encoding", "delimiter", "rows"
    )
    return _split_into_chunks(
        rows_df.join(_compute_piece_offsets(parsed_df), join_keys), files_df.columns
    )


def _filter_by_file_encoding(ranges_df: DataFrame) -> DataFrame:
    """Keep each range's scan result for the encoding detected across its whole file."""
    flagged_df = ranges_df.selectExpr(
        "*", "every(is_unicode) OVER (PARTITION BY file_id) AS all_unicode"
    )
    return flagged_df.where(f"all_unicode = (encoding = '{csv_pieces.UNICODE}')")


def _align_to_record_boundaries(ranges_df: DataFrame) -> DataFrame:
    """Align each range's `start` and `end` to record boundaries and drop empty ranges.

    A range's ending quote state is either unambiguous (independent of its starting state), or it
    preserves or flips the starting state. So a range starts in the ending state of the last
    unambiguous range, inverted once for each flipping range in between.
    """
    file_window = "PARTITION BY file_id ORDER BY start"
    flips_state = "if_bare.ends_quoted > if_quoted.ends_quoted"
    is_unambiguous = "if_bare.ends_quoted = if_quoted.ends_quoted"
    anchor_state = (
        f"last(if({is_unambiguous}, int(if_bare.ends_quoted) + flips, NULL), true)"
    )
    begins_quoted = f"(zeroifnull({anchor_state} OVER ({file_window} {_PRECEDING_ROWS_FRAME})) + flips) % 2 = 1"
    return (
        ranges_df.selectExpr(
            "*",
            f"count_if({flips_state}) OVER ({file_window} {_PRECEDING_ROWS_FRAME}) AS flips",
        )
        .withColumn(
            "start", F.expr(f"if({begins_quoted}, if_quoted, if_bare).record_start")
        )
        .where("start IS NOT NULL")
        .withColumn("end", F.expr(f"lead(start) OVER ({file_window})"))
        .where("end IS NULL OR end > start")
    )


def _parse_rows(pieces_df: DataFrame) -> DataFrame:
    """Parse each piece's `text` into `rows` of fields and add statistics for file-level checks."""
    lines_df = pieces_df.selectExpr(
        "* EXCEPT (text)", f"{_case_by_delimiter(_split_records_sql)} AS lines"
    )
    rows_df = lines_df.selectExpr(
        "* EXCEPT (lines)",
        "array_contains(lines, '') AS is_broken",
        f"{_case_by_delimiter(_split_fields_sql)} AS rows",
    )
    return rows_df.selectExpr(
        "*",
        "size(rows) AS size",
        "get(rows, 0) AS first_row",
        "size(filter(rows, cells -> exists(cells, cell -> cell != ''))) AS filled",
        "array_max(transform(rows, (cells, n) -> struct(size(cells) AS width, -n AS back))) widest",
    )


def _case_by_delimiter(build_sql: Callable[[str], str]) -> str:
    branches = (
        f"WHEN {sql_literal(delimiter)} THEN {build_sql(delimiter)}"
        for delimiter in csv_pieces.DELIMITERS
    )
    return f"CASE delimiter {' '.join(branches)} END"


def _split_records_sql(delimiter: str) -> str:
    """Build SQL that splits `text` into raw records.

    A malformed record and everything after it become a single empty string. Quantifiers are
    possessive so that long records cannot overflow the regex engine's stack.
    """
    escaped_delimiter = re.escape(delimiter)
    field_pattern = (
        rf'(?:{_QUOTED_FIELD_PATTERN}|(?!")(?:[^{escaped_delimiter}\r\n]++|\r(?!\n))*+)'
    )
    record_pattern = (
        rf'[^"\r\n]++|{field_pattern}(?:{escaped_delimiter}{field_pattern})*+'
    )
    pattern = rf"(?s)\G(?:\r?\n)*+(?!\z)(?:({record_pattern})(?:\r?\n|\z)|.++)"
    return f"regexp_extract_all(text, {sql_literal(pattern)}, 1)"


def _split_fields_sql(delimiter: str) -> str:
    """Build SQL that splits each record in `lines` into unquoted fields."""
    escaped_delimiter = re.escape(delimiter)
    pattern = sql_literal(
        rf"\G({_QUOTED_FIELD_PATTERN}|[^{escaped_delimiter}]*+){escaped_delimiter}"
    )
    raw_fields = f"regexp_extract_all(line || {sql_literal(delimiter)}, {pattern}, 1)"
    unescaped_value = """replace(substring(cell, 2, length(cell) - 2), '\\"\\"', '"')"""
    unquoted_fields = f"""transform({raw_fields}, cell -> if(startswith(cell, '"'), {unescaped_value}, cell))"""
    simple_split = f"split(line, {sql_literal(escaped_delimiter)})"
    return f"""transform(lines, line -> if(contains(line, '"'), {unquoted_fields}, {simple_split}))"""


def _compute_piece_offsets(pieces_df: DataFrame) -> DataFrame:
    """Compute each piece's file metadata and its first record and chunk numbers.

    The header is record 0. Empty pieces are dropped, and a rejected file keeps only its first piece.
    """
    file_window = "PARTITION BY file_id ORDER BY offset"
    over_preceding = f"OVER ({file_window} {_PRECEDING_ROWS_FRAME})"
    over_file = f"OVER ({file_window} {_ALL_ROWS_FRAME})"
    offsets_df = pieces_df.selectExpr(
        "* EXCEPT (rows)",
        f"zeroifnull(sum(size) {over_preceding}) AS first_record",
        f"zeroifnull(sum(ceil(size / {RECORDS_PER_CHUNK})) {over_preceding}) AS first_chunk",
        f"first(first_row, true) {over_file} AS header",
    )
    error_sql = """CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN widest.width > array_size(header)
            THEN concat('record ', first_record - widest.back, ' has more cells than the header')
        WHEN is_broken THEN concat('broken quoting in record ', first_record + size - 1) END"""
    validated_df = offsets_df.selectExpr(
        "file_id",
        "offset",
        "size",
        "first_record",
        "first_chunk",
        "header",
        f"sum(filled) {over_file} AS filled",
        f"coalesce(first({error_sql}, true) {over_file}, if(header IS NULL, 'no header', NULL)) AS problem",
        f"offset = first(offset) {over_file} AS is_first",
    )
    return validated_df.where("if(problem IS NULL, size > 0, is_first)")


def _split_into_chunks(pieces_df: DataFrame, file_columns: list[str]) -> DataFrame:
    chunk_size = RECORDS_PER_CHUNK
    record_sql = (
        f"struct(first_record + part * {chunk_size} + n AS record_no, cells AS cells)"
    )
    numbered_records_sql = f"transform(slice(rows, part * {chunk_size} + 1, {chunk_size}), (cells, n) -> {record_sql})"
    chunks_sql = f"""transform(sequence(0, int((size(rows) - 1) DIV {chunk_size})),
        part -> filter({numbered_records_sql}, record -> record.record_no > 0))"""
    metadata_exprs = {
        "encoding": "encoding",
        "delimiter": "delimiter",
        "header": "header",
        "filled_records": "filled - int(exists(header, cell -> cell != ''))",
    }
    explode_sql = f"posexplode(if(problem IS NULL, {chunks_sql}, array(array()))) AS (part_no, records)"
    return pieces_df.selectExpr("* EXCEPT (rows)", explode_sql).selectExpr(
        *map(quote_identifier, file_columns),
        "int(first_chunk + part_no) AS chunk_no",
        "problem",
        *(
            f"if(problem IS NULL, {sql}, NULL) AS {name}"
            for name, sql in metadata_exprs.items()
        ),
        "records",
    )
