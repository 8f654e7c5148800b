"""File operations used by tables, on any Hadoop file system that Spark is configured for."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from routecast.cluster import new_scratch_path


class Storage:
    """Lists folders and reads and creates small text files on the file system of ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @classmethod
    @contextmanager
    def working_folder(cls, spark: SparkSession) -> Iterator[str]:
        """Create a temporary folder on shared storage and delete it when the context exits."""
        folder = new_scratch_path(spark)
        storage = cls(spark, folder)
        storage._files.mkdirs(hadoop_path := storage._path(folder))
        try:
            yield folder
        finally:
            storage._files.delete(hadoop_path, True)

    def qualified(self, path: str) -> str:
        """Return the path with scheme and authority, so it resolves the same way on every node."""
        return self._files.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        """Return whether the path exists and is a file."""
        return self._files.isFile(self._path(path))

    def is_folder(self, path: str) -> bool:
        """Return whether the path exists and is a folder."""
        return self._files.isDirectory(self._path(path))

    def has_match(self, pattern: str) -> bool:
        """Return whether any path matches the glob pattern."""
        return bool(self._files.globStatus(self._path(pattern)))

    def names(self, folder: str) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list for a missing folder."""
        if not self.is_folder(folder):
            return []
        entry_names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(folder))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def read_text(self, path: str) -> str:
        """Return the contents of a UTF-8 file."""
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, folder: str, name: str, text: str) -> None:
        """Create a text file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{folder}/_{uuid.uuid4().hex}")
        target_path = self._path(f"{folder}/{name}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(f"{folder}/{name} was created by another writer")
