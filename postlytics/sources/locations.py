"""Paths on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    spark: SparkSession = field(repr=False, compare=False)
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The last component of the path."""
        return self.path.rstrip("/").rpartition("/")[2]

    @property
    def parent(self) -> Location:
        """The parent directory."""
        return Location(self.spark, self.path.rstrip("/").rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified URI, for libraries that don't know Spark's default file system."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[Location]:
        """Return the directory's entries sorted by name, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        return [
            self / name
            for name in sorted(status.getPath().getName() for status in statuses)
        ]

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def modified_at(self) -> int:
        """Return the last modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(self._hadoop_path).getModificationTime()

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.getFileStatus(self._hadoop_path).isFile()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a small text file. Fails if it already exists."""
        stream = self._file_system.create(self._hadoop_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self) -> ManagedFolder:
        """Create this directory, which must not exist yet, and return the only handle that can delete it."""
        if self.exists():
            raise FileExistsError(self.path)
        self._file_system.mkdirs(self._hadoop_path)
        return ManagedFolder(self.spark, self.path)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class ManagedFolder(Location):
    """A directory created by this run. The library never deletes any other path."""

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark the directory for deletion when the application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)
