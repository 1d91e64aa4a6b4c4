"""List and open files on the executors, so that no single process holds the full listing.

Tasks access files through Arrow, which takes its credentials from the executor's environment.
Paths use the same format as Spark's `binaryFile` source.
"""

import io
import re
import sys
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop URI schemes that Arrow supports, mapped to their Arrow equivalents.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}
READ_BUFFER_BYTES = 1 << 20

_GLOB_TO_REGEX = {"*": ".*", "?": ".", "{": "(?:", "}": ")"}
_ENTRIES_PER_BATCH = 10_000
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "modificationTime": pa.timestamp("us", "UTC"),
        "length": pa.int64(),
        "is_file": pa.bool_(),
    }
)


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """List (path, modificationTime, length) for all files under folders matching a qualified glob.

    The glob is expanded one level at a time, with each level's folders distributed across tasks.
    Empty files are included. Hidden files, whose names start with '.' or '_', are excluded.
    """
    segments = pattern.split("/")
    prefix_depth = next(
        (i for i, part in enumerate(segments) if re.search(r"[*?{\[\\]", part)),
        len(segments),
    )
    num_partitions = spark.sparkContext.defaultParallelism

    def list_entries(folders: DataFrame, recursive: bool) -> DataFrame:
        list_partition = partial(_entries, recursive=recursive)
        entries = folders.mapInArrow(list_partition, from_arrow_schema(_ENTRY_SCHEMA))
        return entries.withColumn("name", F.substring_index("path", "/", -1))

    folders = spark.range(1, numPartitions=1).select(
        F.lit("/".join(segments[:prefix_depth])).alias("path")
    )
    for segment in segments[prefix_depth:]:
        is_matching_dir = F.col("name").rlike(_glob_to_regex(segment)) & ~F.col(
            "is_file"
        )
        folders = (
            list_entries(folders, False)
            .where(is_matching_dir)
            .select("path")
            .repartition(num_partitions, "path")
        )
    files = list_entries(folders, True).where("is_file AND name NOT RLIKE '^[._]'")
    return files.drop("is_file", "name")


def open_file(path: str) -> BinaryIO:
    """Open a file as a seekable binary stream. Call this inside a task."""
    filesystem, fs_path = _resolve_filesystem(path)
    return io.BufferedReader(filesystem.open_input_file(fs_path), READ_BUFFER_BYTES)


def _entries(
    batches: Iterable[pa.RecordBatch], recursive: bool
) -> Iterator[pa.RecordBatch]:
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        filesystem, fs_path = _resolve_filesystem(folder)
        entries = filesystem.get_file_info(
            fs.FileSelector(fs_path or "/", True, recursive)
        )
        for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
            columns = (
                [folder + entry.path[len(fs_path) :] for entry in entry_batch],
                [(entry.mtime_ns or 0) // 10**6 * 1000 for entry in entry_batch],
                [entry.size for entry in entry_batch],
                [entry.is_file for entry in entry_batch],
            )
            yield pa.record_batch(list(columns), _ENTRY_SCHEMA)


_filesystem_cache: dict[str, tuple[fs.FileSystem, str]] = {}


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return the file system for a URI, cached per task, and the path within that file system."""
    scheme, host, uri_path = re.fullmatch(r"(?s)(\w+):(?://([^/]*))?(.*)", path).groups(
        ""
    )
    if (base_uri := f"{ARROW_SCHEMES[scheme]}://{host}/") not in _filesystem_cache:
        _filesystem_cache[base_uri] = fs.FileSystem.from_uri(base_uri)
    filesystem, root = _filesystem_cache[base_uri]
    return filesystem, root.rstrip("/") + uri_path


def _glob_to_regex(glob: str) -> str:
    """Convert a Hadoop glob segment (``*``, ``?``, ``[a-c]``, ``{a,b}``, escapes) to a regex."""
    parts, brace_depth = [], 0
    for token in re.findall(r"(?s)\\.|\[[^\]]+\]|.", glob):
        brace_depth += (token == "{") - (token == "}")
        if token == "," and brace_depth:
            parts.append("|")
        elif token.startswith("[") and len(token) > 1:
            parts.append(token.replace("[!", "[^", 1))
        else:
            parts.append(_GLOB_TO_REGEX.get(token) or rf"\x{{{ord(token[-1]):x}}}")
    return rf"(?s)\A{''.join(parts)}\z"
