"""Marker files and directory listings on any Hadoop-compatible file system. Not used to read or write table data."""

import re
import time
import uuid
from collections.abc import Iterator

from pyspark.sql import SparkSession


def generate_sortable_id() -> str:
    """Return a unique ID that sorts by creation time."""
    return f"{time.time_ns()}-{uuid.uuid4().hex[:8]}"


class Folder:
    """Lightweight file system operations relative to a base directory. Deletion is not supported."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._storage = path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.location: str = self._storage.makeQualified(path).toString().rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def find_last_first(self, pattern: str) -> Iterator[str]:
        """Yield relative paths matching a glob in descending order. Stopping early avoids fetching the rest."""
        escaped_root = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location)
        sorted_statuses = (
            self._storage.globStatus(self._hadoop_path(f"{escaped_root}/{pattern}"))
            or ()
        )
        for status in reversed(sorted_statuses):
            yield status.getPath().toString()[len(self.location) + 1 :]

    def find(self, pattern: str) -> list[str]:
        """Return relative paths matching a glob in ascending order."""
        return sorted(self.find_last_first(pattern))

    def has(self, name: str) -> bool:
        return self._storage.exists(self._hadoop_path(self / name))

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or the total size of all files under a directory."""
        return self._storage.getContentSummary(
            self._hadoop_path(self / name)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read the full contents of a small file as text."""
        stream = self._storage.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str = "") -> None:
        """Write a small text file, creating parent directories as needed. The file must not already exist."""
        stream = self._storage.create(self._hadoop_path(self / name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, name: str) -> None:
        self._storage.mkdirs(self._hadoop_path(self / name))

    def move(self, source: str, target: str) -> None:
        """Rename a path within this directory, creating parent directories as needed. The target must not exist."""
        self.make_folder(target.rpartition("/")[0])
        if not self._storage.rename(
            self._hadoop_path(self / source), self._hadoop_path(self / target)
        ):
            raise OSError(f"cannot move {self / source} to {self / target}")
