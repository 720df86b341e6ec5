"""Read and write small metadata files on any file system that Spark supports."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        entries = self._system.listStatus(self._path) if self.exists() else []
        return [entry.getPath().getName() for entry in entries]

    def full_path(self) -> str:
        """Return the fully qualified URI, so other programs resolve the same location."""
        return self._system.makeQualified(self._path).toString()

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` rather than overwrite."""
        temp_path = self._child(f".{name}.{uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._system.rename(temp_path, self._child(name)):
            self._system.delete(temp_path, False)
            raise FileExistsError(f"{self._child(name)} was created by another run")

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def _child(self, name: str):
        return self._make_path(self._path, name)
