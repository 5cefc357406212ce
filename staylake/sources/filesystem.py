"""Helpers for small control files on any Hadoop-compatible file system."""

import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession


def sequence_file_name(number: int, suffix: str) -> str:
    """Return the zero-padded file name for a 1-based sequence number."""
    return f"{number:010}{suffix}"


class Folder:
    """A directory accessed through the Hadoop FileSystem API. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._new_path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified path, including scheme and host."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def has(self, name: str) -> bool:
        """Return whether the named file or subdirectory exists."""
        return self._files.exists(self._new_path(self._path, name))

    def last_number(self, suffix: str) -> int:
        """Return the highest number in a gapless file sequence, or 0 if it is empty.

        Uses binary search instead of listing the directory.
        """

        def is_missing(number: int) -> bool:
            return not self.has(sequence_file_name(number, suffix))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def stamp(self, name: str) -> str:
        """Return a fingerprint that changes when the named file, or one under it, is replaced."""
        path = self._new_path(self._path, name)
        summary = self._files.getContentSummary(path)
        modified_at = self._files.getFileStatus(path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, at {modified_at}"

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def read(self, name: str) -> str:
        """Read a file as UTF-8 text."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish(self, name: str, text: str) -> None:
        """Create a file atomically via rename; raise FileExistsError if it already exists."""
        target = self._new_path(self._path, name)
        temp_path = self._new_path(self._path, f".{name}.{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file or subdirectory; raise OSError if the target exists or the rename fails."""
        source, target = (
            self._new_path(self._path, child) for child in (name, new_name)
        )
        if self._files.exists(target) or not self._files.rename(source, target):
            raise OSError(f"Could not rename {source.toString()} to {new_name}")
