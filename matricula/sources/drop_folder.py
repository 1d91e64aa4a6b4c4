"""List drop folder files, route them to exports, decode them and map their headers.

Every step returns a DataFrame with one row per file or per chunk of records, so files are decoded
in parallel on the executors.
"""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from matricula.filesystem import FileSystem
from matricula.functions.text import (
    sql_literal,
    sql_literal_list,
    matches,
    quote_identifier,
)
from matricula.operators.dedup import keep_last, union_tables
from matricula.operators.joins import estimate_size_bytes, lookup_join, with_key_in
from matricula.operators.running import with_row_number
from matricula.scratch import materialize
from matricula.sources.csv_records import (
    PIECE_BYTES,
    RANGE_BYTES,
    parse_spans,
    split_into_spans,
    to_whole_file_spans,
)
from matricula.sources.decoding import CHUNK_SCHEMA, decode_batches
from matricula.sources.exports import BACHELOR, EXPORTS, Export
from matricula.sources.listing import ARROW_SCHEMES, list_files

FILES_SCHEMA = (
    "file_id bigint, feed string, folder string, file_name string, "
    "modified_at timestamp, content binary"
)
FILE_ORDER = ("modified_at", "file_id")
# By default, Spark's file streams silently skip files over a week older than the latest one seen.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "100000d"}

_SPREADSHEET_NAME_PATTERN = r"[^/]*\.(?:csv|xlsx|xls)"
_BINARY_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_MIN_SPLIT_BYTES = 4 * 2**20


def read_drops(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    """Return a feed's drop folder files as input for `decode`. Raise if the folder is missing.

    `folder` is a directory, a glob of directories such as ``/drops/*/bak``, or an archive: a
    ``.parquet`` table with `FILES_SCHEMA` that holds the files of many folders.
    Directories are listed on the executors without opening the files, so rows have `length` instead
    of `content`. File systems that only Hadoop supports fall back to Spark's `binaryFile` source,
    which skips empty files and fails on files over 2 GB.
    """
    if folder.rstrip("/").endswith(".parquet"):
        return read_archive(spark, folder).where(F.col("feed") == feed)
    pattern = _require_folder(spark, folder).qualified(folder)
    if pattern.partition(":")[0] in ARROW_SCHEMES:
        return _to_drop_schema(list_files(spark, pattern), pattern, feed)
    files = spark.read.format("binaryFile").load(pattern, recursiveFileLookup=True)
    return _to_drop_schema(files, pattern, feed)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read the files of all feeds from a Parquet archive."""
    _require_folder(spark, path)
    return spark.read.schema(FILES_SCHEMA).parquet(path)


def _require_folder(spark: SparkSession, folder: str) -> FileSystem:
    filesystem = FileSystem(spark, folder)
    if not filesystem.exists(folder):
        raise FileNotFoundError(f"No drop folder at {folder}")
    return filesystem


def stream_drops(spark: SparkSession, pattern: str, feed: str) -> DataFrame:
    """Stream new files from drop directories, regardless of file age. See `read_drops`.

    Spark's file source processes each path once and skips empty files. Use `read_drops` for
    folders whose files are overwritten.
    """
    pattern = _require_folder(spark, pattern).qualified(pattern)
    reader = (
        spark.readStream.schema(_BINARY_SCHEMA)
        .format("binaryFile")
        .options(**NO_FILE_AGE_LIMIT_OPTIONS)
    )
    return _to_drop_schema(
        reader.load(pattern, recursiveFileLookup=True), pattern, feed
    )


def _to_drop_schema(files: DataFrame, pattern: str, feed: str) -> DataFrame:
    """Split each path at the depth of `pattern` into the drop folder and the relative file name."""
    depth = len(pattern.split("/"))
    folder_expr = f"substring_index(path, '/', {depth})"
    return files.selectExpr(
        "xxhash64(path) AS file_id",
        f"{sql_literal(feed)} AS feed",
        f"{folder_expr} AS folder",
        f"substring(path, length({folder_expr}) + 2) AS file_name",
        "modificationTime AS modified_at",
        "length" if pattern.partition(":")[0] in ARROW_SCHEMES else "content",
    )


def with_entity(files: DataFrame) -> DataFrame:
    """Add `entity`: the export matching a spreadsheet's file name prefix, or null if none does."""
    when_clauses = " ".join(
        f"WHEN feed = {sql_literal(export.feed)} AND startswith(lower(file_name), {sql_literal(prefix)}) "
        f"THEN {sql_literal(export.name)}"
        for export in EXPORTS
        for prefix in export.file_prefixes
    )
    is_spreadsheet = matches("file_name", _SPREADSHEET_NAME_PATTERN)
    return files.selectExpr(
        "*", f"CASE WHEN NOT {is_spreadsheet} THEN NULL {when_clauses} END AS entity"
    )


def filter_routed_files(files: DataFrame) -> DataFrame:
    return with_entity(files).where("entity IS NOT NULL")


def select_files_to_load(files: DataFrame, feed: str) -> DataFrame:
    """Select the files to load for a feed.

    Bachelor files are incremental, so all are loaded. Master files are full snapshots, so only the
    latest file per folder and entity is loaded.
    """
    routed = filter_routed_files(files.where(F.col("feed") == feed))
    if feed == BACHELOR:
        return routed
    latest = keep_last(routed.drop("content"), ["folder", "entity"], FILE_ORDER)
    return (
        with_key_in(routed, latest, ["file_id"])
        if "content" in files.columns
        else latest
    )


def build_manifest(files: DataFrame) -> DataFrame:
    """List each file with its `entity`, `file_no` per folder and entity, and `selected` flag."""
    classified = with_entity(files.drop("content"))
    group_keys = ["folder", "entity"]
    routed = classified.where("entity IS NOT NULL")
    file_counts = routed.groupBy(*group_keys).agg(F.count("*").alias("files"))
    numbered = lookup_join(
        with_row_number(routed, group_keys, FILE_ORDER, "file_no"),
        file_counts,
        group_keys,
    )
    return union_tables([numbered, classified.where("entity IS NULL")]).selectExpr(
        "file_id",
        "feed",
        "folder",
        "file_name",
        "entity",
        "int(file_no) AS file_no",
        f"entity IS NOT NULL AND (feed = '{BACHELOR}' OR file_no = files) AS selected",
    )


def decode(files: DataFrame) -> DataFrame:
    """Decode each file into its `header` and `records`, in chunks of bounded size.

    Every file has a chunk 0. An unreadable file has only that chunk, with `problem` and no records.
    """
    if "content" not in files.columns:
        # Folder contents can change, so materialize the listing to give every step the same one.
        files = materialize(files, "listing")
    is_csv = F.col("file_name").endswith(".csv")
    return decode_csv(files.where(is_csv)).union(decode_workbooks(files.where(~is_csv)))


def decode_csv(
    files: DataFrame, range_bytes: int = RANGE_BYTES, piece_bytes: int = PIECE_BYTES
) -> DataFrame:
    """Decode CSV files. Listed files are split across tasks by byte range and parsed in pieces.

    Neither size affects the records. An archived file is a single value, so one task parses it.
    """
    if "content" in files.columns:
        return parse_spans(to_whole_file_spans(_repartition_files(files)), piece_bytes)
    return parse_spans(
        split_into_spans(
            _with_content_path(files), _get_task_count(files), range_bytes
        ),
        piece_bytes,
    )


def decode_workbooks(files: DataFrame) -> DataFrame:
    """Decode workbooks. A sheet is a non-splittable compressed stream, so one task reads it."""
    schema = StructType(
        [*files.drop("content", "length").schema, *from_arrow_schema(CHUNK_SCHEMA)]
    )
    return _repartition_files(files).mapInArrow(decode_batches, schema)


def _repartition_files(files: DataFrame) -> DataFrame:
    """Distribute whole files across partitions, with their bytes or their path as `content`."""
    if "content" not in files.columns:
        return (
            _with_content_path(files)
            .drop("length")
            .repartition(_get_task_count(files), "file_id")
        )
    # Decoding is CPU-intensive, so repartition an archive too small to split across all cores.
    cores = files.sparkSession.sparkContext.defaultParallelism
    is_small = estimate_size_bytes(files) < cores * _MIN_SPLIT_BYTES
    return files.repartition(cores, "file_id") if is_small else files


def _with_content_path(files: DataFrame) -> DataFrame:
    return files.selectExpr("*", "folder || '/' || file_name AS content")


def _get_task_count(files: DataFrame) -> int:
    spark = files.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def cells(chunks: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, with file metadata, its position, `header` and `value`."""
    records = chunks.selectExpr("*", "inline(records)").drop("records")
    return (
        records.selectExpr("*", "posexplode(cells) AS (position, value)")
        .where("value != ''")
        .withColumns(
            {
                "column_no": F.expr("position + 1"),
                "header": F.expr("coalesce(get(header, position), '')"),
            }
        )
        .drop("cells", "position")
    )


def match_headers(chunks: DataFrame) -> DataFrame:
    """Match the headers of routed, decoded files against their export's schema.

    Adds `positions`, the 1-based index of each export column in the file (0 if absent), and the
    arrays `missing` and `unknown`. If several headers map to one column, the leftmost is used.
    """

    def build_entity_case(build_expr: Callable[[Export], str]) -> str:
        when_clauses = " ".join(
            f"WHEN {sql_literal(e.name)} THEN {build_expr(e)}" for e in EXPORTS
        )
        return f"CASE entity {when_clauses} END"

    def build_header_map(export: Export) -> str:
        mapping = export.column_by_header
        return f"map_from_arrays(array({sql_literal_list(mapping)}), array({sql_literal_list(mapping.values())}))"

    mapped = chunks.selectExpr(
        "*",
        f"{build_entity_case(lambda export: f'array({sql_literal_list(export.columns)})')} AS _expected",
        f"{build_entity_case(lambda export: f'array({sql_literal_list(export.key)})')} AS _key",
        f"transform(header, h -> try_element_at({build_entity_case(build_header_map)}, h)) AS _found",
    )
    with_positions = mapped.selectExpr(
        "*",
        "transform(_expected, c -> int(array_position(_found, c))) AS positions",
        "array_except(_expected, _found) AS missing",
    )
    return with_positions.selectExpr(
        "*",
        "filter(header, (h, i) -> h != '' AND NOT array_contains(positions, i + 1)) AS unknown",
        "arrays_overlap(_key, missing) AS key_missing",
    ).drop("_expected", "_key", "_found")


def build_file_reports(matched: DataFrame, *extra_columns: str) -> DataFrame:
    """Report readability and schema drift for each file in the output of `match_headers`."""
    return matched.where("chunk_no = 0").selectExpr(
        "file_id",
        "folder",
        "file_name",
        "modified_at",
        "entity",
        "problem IS NULL AS readable",
        "filled_records AS records",
        "problem AS reason",
        "array_size(positions) - array_size(missing) AS mapped",
        "nullif(array_join(missing, '|'), '') AS missing",
        "nullif(array_join(unknown, '|'), '') AS unknown",
        "key_missing",
        *extra_columns,
    )


def extract_export_records(
    matched: DataFrame, export: Export, load_date: date
) -> DataFrame:
    """Extract an export's records into its schema. Missing columns and empty cells become null.

    `row_id` is the record's number within its file.
    """
    records = matched.where(F.col("entity") == export.name).selectExpr(
        *FILE_ORDER, "file_name", "positions", "inline(records)"
    )
    rows = records.selectExpr(
        *FILE_ORDER,
        "record_no AS row_id",
        f"DATE '{load_date}' AS load_date",
        "file_name AS source_file",
        *(
            f"nullif(get(cells, positions[{i}] - 1), '') AS {quote_identifier(column)}"
            for i, column in enumerate(export.columns)
        ),
    )
    return (
        rows.dropna(how="all", subset=export.columns)
        if export.has_spacer_lines
        else rows
    )
