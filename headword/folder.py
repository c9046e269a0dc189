"""Directory and marker file helpers for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A path on HDFS, an object store or local disk, accessed with the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._location = self._hadoop_path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> HadoopDirectory:
        return HadoopDirectory(self.spark, f"{self.path}/{name}")

    def depth(self) -> int:
        """Return the number of path components below the file system root."""
        return self._system.makeQualified(self._location).depth()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def names(self, pattern: str) -> list[str]:
        """List the sorted names of direct children matching a glob pattern; empty if the directory does not exist."""
        if not self.exists():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._location, glob_filter)
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._system.getContentSummary(self._location).getLength()

    def create_file(self, name: str, text: str = "") -> None:
        """Write a new file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path, final_path = (
            self._hadoop_path(self._location, filename)
            for filename in (f".{name}-{uuid.uuid4().hex}", name)
        )
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode("utf-8"))
        if self._system.exists(final_path) or not self._system.rename(
            temp_path, final_path
        ):
            raise FileExistsError(f"{self.path}/{name}")

    def read_file(self, name: str) -> str:
        with closing(
            self._system.open(self._hadoop_path(self._location, name))
        ) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8")


class TemporaryHadoopDirectory(HadoopDirectory):
    """A randomly named directory created under ``parent`` and deleted on application exit, unless removed earlier."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent.rstrip('/')}/headword-{uuid.uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def remove(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
