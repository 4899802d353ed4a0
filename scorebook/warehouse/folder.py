"""Basic file operations on any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop file system. All names are relative to the folder."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._files = path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.uri = self._files.makeQualified(path).toString().rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.uri}/{name}"

    def pattern(self, name: str) -> str:
        """Return the full path with glob characters escaped for Spark readers."""
        return escape_glob(self.path(name))

    def exists(self, name: str) -> bool:
        return self._files.exists(self._hadoop_path(name))

    def names(self, pattern: str) -> list[str]:
        """Return the base names of the paths matching a glob pattern, sorted by path."""
        return [status.getPath().getName() for status in self._glob(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names`, if any, without fetching the others from the JVM."""
        statuses = self._glob(pattern)
        count = len(statuses)
        return statuses[count - 1].getPath().getName() if count else None

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Yield the name, modification time in microseconds and size of each top-level file.

        The listing uses the file system's native pagination.
        """
        iterator = self._files.listStatusIterator(self._path_class(self.uri))
        while iterator.hasNext():
            status = iterator.next()
            if status.isFile():
                yield status.getPath().getName(), 1000 * status.getModificationTime(), status.getLen()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._hadoop_path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create(self, name: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._files.create(self._hadoop_path(name), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create(name, text.encode())

    def create_parquet(self, name: str, table: pa.Table) -> None:
        buffer = pa.BufferOutputStream()
        pq.write_table(table, buffer)
        self.create(name, buffer.getvalue().to_pybytes())

    def rename(self, name: str, new_name: str) -> None:
        target = self._hadoop_path(new_name)
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._hadoop_path(name), target):
            raise OSError(f"could not rename {self.path(name)} to {new_name}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Yield a unique path for a temporary subfolder and delete it on exit."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield self.path(name)
        finally:
            self._files.delete(self._hadoop_path(name), True)

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))

    def _glob(self, pattern: str):
        return (
            self._files.globStatus(
                self._path_class(f"{escape_glob(self.uri)}/{pattern}")
            )
            or []
        )


def escape_glob(path: str) -> str:
    """Escape glob characters in `path`, since Spark readers treat every path as a glob pattern."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)
