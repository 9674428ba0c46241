"""Path utilities for Hadoop-compatible file systems: local, HDFS or object storage."""

from __future__ import annotations

import hashlib
import os
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from garimpo.errors import ConfigurationError

PathLike = str | os.PathLike

SUCCESS_MARKER = "_SUCCESS"


class Location:
    """A file or folder, accessed through the session's Hadoop file system.

    This class handles only metadata and small control files; Spark reads and writes table data.
    """

    def __init__(self, spark: SparkSession, path: PathLike):
        self.spark = spark
        self.path = os.fspath(path)

    def __truediv__(self, child: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{child}")

    def __fspath__(self) -> str:
        return self.path

    def __str__(self) -> str:
        return self.path

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self.file_system.exists(self.hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a folder. The path must exist."""
        return self.file_system.getFileStatus(self.hadoop_path).isFile()

    def size(self) -> int:
        """Return the total size in bytes, computed recursively for a folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def fingerprint(self) -> str:
        """Return a hash of the relative path, size and modification time of every file."""
        listing = self.file_system.listFiles(self.hadoop_path, True)
        file_metadata = []
        base_path = self.file_system.makeQualified(self.hadoop_path).toString()
        while listing.hasNext():
            status = listing.next()
            relative_path = status.getPath().toString().removeprefix(base_path)
            file_metadata.append(
                (relative_path, status.getLen(), status.getModificationTime())
            )
        return hashlib.sha256(repr(sorted(file_metadata)).encode()).hexdigest()

    def last_match(self, pattern: str) -> str | None:
        """Return the lexicographically last child name matching a glob pattern, or None."""
        matches = self.file_system.globStatus((self / pattern).hadoop_path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def children(self) -> list[str]:
        """Return the sorted names of this folder's direct children."""
        listing = self.file_system.listStatus(self.hadoop_path)
        return sorted(status.getPath().getName() for status in listing)

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file. The file must not already exist."""
        temp_path = Location(self.spark, f"{self.path}.draft").hadoop_path
        stream = self.file_system.create(temp_path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self.file_system.rename(temp_path, self.hadoop_path):
            raise FileExistsError(f"{self} was written by another process")

    def claim(self) -> Location:
        """Mark this path as a garimpo output that may be overwritten, and return it.

        Raises if the path exists without an ownership marker, to avoid overwriting external data.
        """
        parent, _, name = self.path.rpartition("/")
        marker = Location(self.spark, f"{parent}/_{name}.garimpo")
        if not marker.exists():
            if self.exists():
                raise ConfigurationError(
                    f"{self} is not an output of garimpo; it was left alone"
                )
            marker.create_text("")
        return self

    @cached_property
    def hadoop_path(self) -> JavaObject:
        """This path as a Hadoop ``Path``."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self) -> JavaObject:
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
