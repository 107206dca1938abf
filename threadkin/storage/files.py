"""File utilities for any file system that Spark can write to."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system that contains ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._system = self._path(location).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI, which resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return [
            file_status.getPath().toString()
            for file_status in self._system.globStatus(self._path(pattern))
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_path = self._draft(path)
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._publish(temp_path, path)

    def publish_copy(self, source: str, path: str) -> None:
        """Atomically create a copy of a small directory."""
        temp_path = self._draft(path)
        self._hadoop.FileUtil.copy(
            self._system, self._path(source), self._system, temp_path, False, self._conf
        )
        self._publish(temp_path, path)

    def _draft(self, path: str):
        return self._path(f"{path}.{uuid.uuid4().hex}.draft")

    def _publish(self, temp_path, path: str) -> None:
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(f"{path} was written by another job in the meantime")
