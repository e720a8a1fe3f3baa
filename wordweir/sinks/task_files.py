"""File I/O for Python code running inside Spark tasks."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import SparkSession

from wordweir.files import HadoopFileSystem


class TaskFolder:
    """A serializable handle to a shared directory, for use in tasks.

    The path is qualified on the driver using Spark's rules, so a path without a scheme resolves to the cluster's
    default file system rather than each executor's local disk.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.address = HadoopFileSystem(spark, path).qualify(path)

    @staticmethod
    def own_name(suffix: str) -> str:
        """Return the current task's output file name, which is stable across task attempts."""
        return f"part-{TaskContext.get().partitionId():05d}-{suffix}"

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a temporary file and rename it on success, so failed attempts leave no duplicates.

        Temporary file names start with an underscore, so Spark readers ignore them.
        """
        filesystem, base_path = self._locate()
        filesystem.create_dir(base_path)
        temp_path = f"{base_path}/_draft-{uuid4().hex}"
        with filesystem.open_output_stream(temp_path, buffer_size=1 << 20) as stream:
            yield stream
        filesystem.move(temp_path, f"{base_path}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in the directory for random-access reads."""
        filesystem, base_path = self._locate()
        return filesystem.open_input_file(f"{base_path}/{name}")

    def _locate(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(
            quote(self.address.replace("s3a://", "s3://", 1), safe="/:@")
        )
