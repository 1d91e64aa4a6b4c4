"""Hadoop file system operations that Spark's readers and writers do not provide."""

from collections.abc import Callable
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at `location`, using the session's config and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._hadoop = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def glob(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, sorted by name."""
        statuses = self._hadoop.globStatus(self._path(pattern)) or []
        return sorted(statuses[i].getPath().toString() for i in range(len(statuses)))

    def last(self, pattern: str) -> str | None:
        """Return the last matching path in name order, or None if there is no match."""
        statuses = self._hadoop.globStatus(self._path(pattern))
        return statuses[-1].getPath().toString() if statuses else None

    def exists(self, pattern: str) -> bool:
        """Return True if any path matches the pattern."""
        return bool(self._hadoop.globStatus(self._path(pattern)))

    def claim(self, folder: str) -> bool:
        """Create a folder and return True, or return False if it already exists."""
        if self._hadoop.exists(self._path(folder)):
            return False
        if not self._hadoop.mkdirs(self._path(folder)):
            raise OSError(f"Could not create {folder}")
        return True

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid4().hex}"
        stream = self._hadoop.create(self._path(temp_path), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self._rename(self._hadoop, temp_path, path)

    def hand_over(self, source: str, target: str) -> None:
        """Rename a file without its checksum file, so manual edits don't cause checksum errors."""
        has_checksums = "getRawFileSystem" in dir(self._hadoop)
        self._rename(
            self._hadoop.getRawFileSystem() if has_checksums else self._hadoop,
            source,
            target,
        )

    def make_temporary_folder(self, path: str) -> Callable[[], object]:
        """Create a folder that is deleted on exit, and return a callback to delete it earlier."""
        folder = self._path(path)
        if self._hadoop.exists(folder):
            raise FileExistsError(path)
        self._hadoop.mkdirs(folder)
        self._hadoop.deleteOnExit(folder)
        return lambda: self._hadoop.delete(folder, True)

    def _rename(self, fs, source: str, target: str) -> None:
        """Rename a file, raising FileExistsError if the target already exists."""
        if fs.exists(self._path(target)):
            raise FileExistsError(target)
        if not fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not rename {source} to {target}")
