"""Basic file operations on any file system that Spark can write to."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._at("")).toString()

    def child(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._fs.exists(self._at(name))

    def names(self, prefix: str = "") -> list[str]:
        """Return the sorted entry names starting with ``prefix``; empty for a missing folder."""
        if not self.has(""):
            return []
        entries = self._fs.listStatus(self._at(""))
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if name.startswith(prefix))

    def create(self) -> None:
        self._fs.mkdirs(self._at(""))

    def touch(self, name: str) -> None:
        self._fs.create(self._at(name)).close()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file atomically by renaming a temporary file into place."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._at(temp_name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, source: str, target: str) -> None:
        """Rename a file, fully replacing ``target`` if it exists."""
        source_path = self._at(source)
        target_path = self._at(target)
        if self._fs.rename(source_path, target_path):
            return
        # HDFS rejects a plain rename onto an existing file; overwriting requires FileContext.
        hadoop = self.spark._jvm.org.apache.hadoop.fs
        options = self.spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        context = hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(source_path, target_path, options)

    def remove_own(self, name: str) -> None:
        """Recursively delete a uniquely named entry that the caller created in this run."""
        self._fs.delete(self._at(name), True)

    def remove_own_at_exit(self, name: str) -> None:
        """Like ``remove_own``, but defer the deletion until the application exits."""
        self._fs.deleteOnExit(self._at(name))

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging subfolder, which is deleted on exit."""
        name = f"_staging-{uuid4().hex}"
        try:
            yield name
        finally:
            self.remove_own(name)

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")
