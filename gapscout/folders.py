"""Folder operations on any Hadoop-compatible file system: local, HDFS or an object store."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import SparkSession

MAX_CONCURRENT_MOVES = 32


class Folder:
    """A path wrapper providing file system operations that the DataFrame reader and writer lack."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def __repr__(self) -> str:
        return f"Folder({self.path!r})"

    def exists(self) -> bool:
        return self._files.exists(self._location)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below this path."""
        return self._files.getContentSummary(self._location).getLength()

    def find(self, pattern: str) -> list[str]:
        """Return the paths that match a glob such as ``*/_SUCCESS``, relative to this folder."""
        depth = pattern.count("/") + 1
        matches = self._files.globStatus((self / pattern)._location) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def file_names(self, pattern: str) -> list[str]:
        """Return the names of non-empty files in this folder that match a glob."""
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        entries = self._files.listStatus(self._location, glob_filter)
        return [
            entry.getPath().getName()
            for entry in entries
            if entry.isFile() and entry.getLen()
        ]

    def create(self) -> None:
        self._files.mkdirs(self._location)

    def mark(self, name: str) -> None:
        """Create a marker file. It is empty, so readers can never observe a partial write."""
        self._files.create((self / name)._location).close()

    def move(self, name: str, target: Folder) -> None:
        """Move the file ``name`` to ``target``, which must not exist yet."""
        if target.exists() or not self._files.rename(
            (self / name)._location, target._location
        ):
            raise OSError(f"cannot move {self.path}/{name} to {target.path}")

    def move_all(self, pattern: str, get_target: Callable[[str], Folder]) -> None:
        """Move all files that match a glob. Moves run concurrently because each is a round trip to storage."""
        with ThreadPoolExecutor(MAX_CONCURRENT_MOVES) as pool:
            list(
                pool.map(
                    lambda name: self.move(name, get_target(name)), self.find(pattern)
                )
            )

    def temporary_child(self, name: str) -> Folder:
        """Create a new subfolder that is deleted when the application exits."""
        child = self / name
        if child.exists():
            raise FileExistsError(child.path)
        child.create()
        self._files.deleteOnExit(child._location)
        return child

    @cached_property
    def _location(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _files(self):
        return self._location.getFileSystem(self.spark._jsc.hadoopConfiguration())
