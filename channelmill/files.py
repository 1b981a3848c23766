"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system (local, HDFS or an object store), accessed with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def uri(self) -> str:
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.getFileStatus(self._path).isDirectory()

    def matches_anything(self) -> bool:
        """Return whether the path, treated as a glob, matches at least one file or directory."""
        return bool(self._fs.globStatus(self._path))

    def children(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under the path."""
        return self._fs.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small text file. Raise `FileExistsError` if it already exists."""
        try:
            stream = self._fs.create(self._path, False)
        except Py4JJavaError as error:
            if self.exists():
                raise FileExistsError(self.absolute()) from error
            raise
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class ManagedDirectory(HadoopPath):
    """A directory created and owned by this object, and therefore the only kind of path the library deletes."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._fs.mkdirs(self._path)
        self.path = path

    def remove(self) -> None:
        self._fs.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
