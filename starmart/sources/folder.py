"""Small-file access through the Hadoop FileSystem API, using Spark's configuration."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or local disk. Used for marker files and logs; data I/O uses Spark."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    @cached_property
    def _root(self):
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _file_system(self):
        return self._root.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._root.suffix(f"/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, including the scheme, even if `path` is relative."""
        return self._file_system.makeQualified(self._root).toString()

    def holds(self, name: str) -> bool:
        return self._file_system.exists(self._child(name))

    def names(self, subdir: str = "") -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self.holds(subdir):
            return []
        entries = (
            status.getPath().getName()
            for status in self._file_system.listStatus(self._child(subdir))
        )
        return sorted(name for name in entries if not name.startswith(("_", ".")))

    def last(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob, or None. Faster than `names` on large directories."""
        matches = self._file_system.globStatus(self._child(pattern))
        return matches[-1].getPath().getName() if matches else None

    def count(self, pattern: str) -> int:
        """Count the entries that match a glob."""
        return len(self._file_system.globStatus(self._child(pattern)) or ())

    def first_file(self, pattern: str) -> tuple[str, int, int] | None:
        """Return the URI, size and modification time of the first glob match, or of `path` itself if it is a file."""
        matches = self._file_system.globStatus(self._root)
        if matches and not matches[0].isFile():
            matches = self._file_system.globStatus(self._child(pattern))
        if not matches or not (status := matches[0]).isFile():
            return None
        return (
            status.getPath().toString(),
            status.getLen(),
            status.getModificationTime(),
        )

    def read_text(self, name: str) -> str:
        stream = self._file_system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._child(f".{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._file_system.rename(
            temp_path, self._child(name)
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def create_temporary(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}_{uuid.uuid4().hex}"
        temp_dir = self._child(name)
        self._file_system.mkdirs(temp_dir)
        self._file_system.deleteOnExit(temp_dir)
        return f"{self.path}/{name}"
