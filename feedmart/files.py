"""Hadoop file system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``root``: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.isDirectory(self._path(path))

    def absolute(self, path: str) -> str:
        """Return the fully qualified URI, which is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file or directory tree."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def paths(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match's base name without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        count = len(statuses)
        return statuses[count - 1].getPath().getName() if count else None

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        target = self._path(path)
        temp_path = self._path(target.getParent(), f"_{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(target) or not self._system.rename(temp_path, target):
            raise FileExistsError(path)

    def new_temporary_folder(self, parent: str) -> str:
        """Create a temporary directory under ``parent`` that is deleted on application exit."""
        temp_dir = f"{parent}/{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    def _glob(self, pattern: str):
        statuses = self._system.globStatus(self._path(pattern))
        return [] if statuses is None else statuses
