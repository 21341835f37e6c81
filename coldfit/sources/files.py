"""Small-file I/O and directory listings on any file system Spark is configured for."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``root``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        sc = spark.sparkContext
        self._path: Any = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        self._system: Any = self._path(root).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is a single file."""
        return self._system.isFile(self._path(path))

    def size(self, path: str) -> int:
        """Return the total size in bytes of all files at or under a path or glob."""
        matches = self._system.globStatus(self._path(path)) or []
        return sum(
            self._system.getContentSummary(match.getPath()).getLength()
            for match in matches
        )

    def children(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(directory))
        )

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a small text file. Fails if the file already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_scratch_folder(self, path: str) -> Callable[[], object]:
        """Create a directory that is deleted on application exit, and return a callback to delete it earlier."""
        if self.exists(path):
            raise FileExistsError(path)
        directory = self._path(path)
        self._system.mkdirs(directory)
        self._system.deleteOnExit(directory)
        return lambda: self._system.cancelDeleteOnExit(
            directory
        ) and self._system.delete(directory, True)
