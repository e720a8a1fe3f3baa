"""File utilities built on the Hadoop FileSystem API, for any storage that Spark can read and write."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system for ``location``: local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualify(self, path: str) -> str:
        """Return the absolute path with scheme and authority, so it resolves consistently on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def data_files(self, folder: str) -> list[str]:
        """Recursively list file paths relative to ``folder``, excluding the hidden files that Spark's readers skip."""
        paths = []
        for entry in (
            self._system.listStatus(self._path(folder)) if self.exists(folder) else ()
        ):
            if (name := entry.getPath().getName())[0] in "._":
                continue
            paths += (
                [name]
                if entry.isFile()
                else [
                    f"{name}/{child}" for child in self.data_files(f"{folder}/{name}")
                ]
            )
        return paths

    def glob(self, pattern: str) -> list[str]:
        return [
            entry.getPath().toString()
            for entry in self._system.globStatus(self._path(pattern)) or ()
        ]

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, prefix: str) -> Iterator[str]:
        """Create a unique folder whose path starts with ``prefix``, and delete it on exit."""
        folder = f"{prefix}-{uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self._system.delete(self._path(folder), True)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder without overwriting. Raise ``FileExistsError`` if the target exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a new file via a temporary file and a rename, so readers never see a partial write."""
        temp_path = f"{path}.{uuid4().hex}.draft"
        stream = self._system.create(self._path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, path)
