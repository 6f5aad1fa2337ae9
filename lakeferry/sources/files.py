"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def get_filesystem_scheme(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the file system for `path` without connecting to it."""
    hadoop_fs = spark._jvm.org.apache.hadoop.fs
    scheme = hadoop_fs.Path(path).toUri().getScheme()
    return (
        scheme
        or hadoop_fs.FileSystem.getDefaultUri(
            spark._jsc.hadoopConfiguration()
        ).getScheme()
    )


class Folder:
    """A directory on a Hadoop file system. Paths passed to its methods are relative to this directory."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location wherever a job is started."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, relative_path: str) -> bool:
        return self._fs.exists(self._at(relative_path))

    def is_folder(self, relative_path: str) -> bool:
        return self._fs.isDirectory(self._at(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match `pattern`."""
        depth = pattern.count("/") + 1
        matches = self._fs.globStatus(self._at(pattern)) or []
        return sorted(
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        )

    def read_text(self, relative_path: str) -> str:
        stream = self._fs.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, relative_path: str, text: str) -> None:
        self.write_bytes(relative_path, text.encode())

    def write_bytes(self, relative_path: str, content: bytes) -> None:
        """Write `content` to a new file, raising an error if the file already exists."""
        stream = self._fs.create(self._at(relative_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def rename(self, source: str, destination: str) -> bool:
        return self._fs.rename(self._at(source), self._at(destination))

    def make_folder(self, relative_path: str) -> None:
        self._fs.mkdirs(self._at(relative_path))

    @contextmanager
    def temporary(self, prefix: str) -> Iterator["Folder"]:
        """Yield a uniquely named subdirectory and delete it on exit. No other path is ever deleted."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield Folder(self._spark, f"{self.path}/{name}")
        finally:
            self._fs.delete(self._at(name), True)

    def _at(self, relative_path: str):
        return self._hadoop_path(f"{self.path}/{relative_path}")
