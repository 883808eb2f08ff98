"""Minimal file utilities for any file system that Spark supports."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._fs.makeQualified(path).toString()

    def path(self, name: str) -> str:
        """Return the fully qualified path of an entry in this folder."""
        return f"{self.uri}/{name}"

    def names(self, subfolder: str = "") -> list[str]:
        """List the files and folders directly inside this folder or the given subfolder."""
        if not self.has(subfolder):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path(self.path(subfolder)))
        ]

    def has(self, name: str) -> bool:
        """Return whether this folder contains a file or folder with the given name."""
        return self._fs.exists(self._hadoop_path(self.path(name)))

    def size(self) -> int:
        """Return the total size in bytes of the folder or file at this path, or 0 if it does not exist."""
        path = self._hadoop_path(self.uri)
        return (
            self._fs.getContentSummary(path).getLength() if self._fs.exists(path) else 0
        )

    def exists(self) -> bool:
        """Return whether a folder or file exists at this path."""
        return self._fs.exists(self._hadoop_path(self.uri))

    def create(self) -> "Folder":
        """Create this folder if it does not exist, and return it."""
        self._fs.mkdirs(self._hadoop_path(self.uri))
        return self

    def stamp(self) -> str:
        """Return a fingerprint of the URI, size and modification time, for change detection."""
        return f"{self.uri} {self.size()} {self._fs.getFileStatus(self._hadoop_path(self.uri)).getModificationTime()}"

    def read_text(self, name: str) -> str:
        """Read a small text file."""
        stream = self._fs.open(self._hadoop_path(self.path(name)))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file."""
        stream = self._fs.create(self._hadoop_path(self.path(name)), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, staging_folder: "Folder", name: str) -> bool:
        """Atomically move a staging folder to ``name`` in this folder. Returns False if another writer published first."""
        source = self._hadoop_path(staging_folder.uri)
        target = self._hadoop_path(self.path(name))
        if self._fs.exists(target) or not self._fs.rename(source, target):
            return False
        # If a concurrent writer created the target after the check, the rename nested the staging folder inside it.
        nested_path = self._hadoop_path(target, source.getName())
        if has_conflict := self._fs.exists(nested_path):
            self._fs.rename(nested_path, source)
        return not has_conflict

    @contextmanager
    def temporary_subfolder(self) -> Iterator[str]:
        """Create a randomly named subfolder, yield its path and delete it on exit."""
        temp_path = self._hadoop_path(self.path(f"temporary-{uuid4().hex}"))
        self._fs.mkdirs(temp_path)
        try:
            yield temp_path.toString()
        finally:
            self._fs.delete(temp_path, True)
