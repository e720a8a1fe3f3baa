"""Parquet output tables with atomic multi-table commits.

Spark replays a micro-batch after a crash, and a job must update several tables (such as counters and offsets)
atomically. Every write therefore goes to a new directory under ``data/`` and becomes visible only when a numbered
manifest under ``commits/`` lists it. Nothing is overwritten or deleted. A location supports one writer at a time.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from contextlib import ExitStack
from dataclasses import asdict, dataclass
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wordweir.errors import ConcurrentCommitError
from wordweir.files import HadoopFileSystem
from wordweir.session import alongside

COMPACT_EVERY = 16

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Table:
    """Schema and storage layout of an output table.

    ``merge`` combines rows from separate writes on read, such as partial counts; each individual write must
    already be merged. ``partition_by`` creates a directory per value. ``sort_by`` sorts within each file instead,
    which enables data skipping and suits columns whose cardinality is too high for partitioning.

    A ``shared`` table is append-only. Its committed files are moved to a plain Parquet directory that other
    applications can read at any time, and are omitted from later manifests.
    """

    name: str
    schema: str
    merge: Transform | None = None
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    shared: bool = False


@dataclass(frozen=True)
class _TablePart:
    """Manifest entry for a single write to a table."""

    name: str
    compactions: int = 0
    shared: bool = False


def _new_part_name(commit_version: int) -> str:
    return f"v{commit_version}-{uuid4().hex}"


def _parse_commit_version(part_name: str) -> int:
    return int(part_name[1:].partition("-")[0])


class Snapshot:
    """A view of all tables at a location as of one commit, including the commit's metadata (``notes``)."""

    def __init__(self, tables: TableSet, version: int):
        self.version = version
        self._tables = tables
        manifest = (
            json.loads(tables.files.read_text(tables.commit_path(version)))
            if version
            else {}
        )
        self.notes: dict[str, Any] = manifest.get("notes", {})
        self._parts = {
            name: [_TablePart(**part) for part in parts]
            for name, parts in manifest.get("tables", {}).items()
        }

    def has(self, table: Table) -> bool:
        """Return whether the table exists in this snapshot."""
        return table.name in self._parts

    def folders(self, table: Table) -> list[str]:
        """Return the table's Parquet directories, oldest first."""
        return [
            self._folder(table.name, part) for part in self._parts.get(table.name, [])
        ]

    def read(self, table: Table, row_filter: Transform | None = None) -> DataFrame:
        """Read the table, applying ``row_filter`` before merging. A table that was never written is empty.

        Shared tables do not support time travel: a read returns everything committed so far.
        """
        if not table.shared:
            return self._read(table, self._parts.get(table.name, []), row_filter)
        shared_dir = self._tables.shared_folder(table.name)
        published_df = self._scan(
            table,
            [shared_dir] if self._tables.files.exists(shared_dir) else [],
            shared_dir,
        )
        df = published_df.union(
            self._scan(
                table, list(self._unreleased(table.name)), self._base(table.name)
            )
        )
        return row_filter(df) if row_filter else df

    def read_since(self, table: Table, earlier: Snapshot) -> DataFrame:
        """Read the rows written after the ``earlier`` snapshot, including any older rows compacted with them."""
        earlier_parts = {part.name for part in earlier._parts.get(table.name, [])}
        return self._read(
            table,
            [
                part
                for part in self._parts.get(table.name, [])
                if part.name not in earlier_parts
            ],
        )

    def _read(
        self, table: Table, parts: list[_TablePart], row_filter: Transform | None = None
    ) -> DataFrame:
        df = self._scan(
            table,
            [self._folder(table.name, part) for part in parts],
            self._base(table.name),
        )
        df = row_filter(df) if row_filter and parts else df
        return table.merge(df) if table.merge and len(parts) > 1 else df

    def _scan(self, table: Table, paths: list[str], base_path: str) -> DataFrame:
        spark = self._tables.spark
        schema = StructType.fromDDL(table.schema)
        if not paths:
            return (
                spark.range(1)
                .select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in schema))
                .limit(0)
            )
        return (
            spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            .select(*schema.names)
        )

    def _unreleased(self, name: str) -> dict[str, str]:
        """Map each unpublished file of a shared table to its destination in the shared directory."""
        fs = self._tables.files
        shared_dir = self._tables.shared_folder(name)
        part_dirs = (
            self._folder(name, part)
            for part in self._parts.get(name, [])
            if part.shared
        )
        moves = {
            f"{path}/{file}": f"{shared_dir}/{file}"
            for path in part_dirs
            for file in fs.data_files(path)
        }
        return {
            source: destination
            for source, destination in moves.items()
            if not fs.exists(destination)
        }

    def _base(self, name: str) -> str:
        return f"{self._tables.location}/data/{name}"

    def _folder(self, name: str, part: _TablePart) -> str:
        return f"{self._base(name)}/write={part.name}"


class Transaction(Snapshot):
    """Stages writes on top of a snapshot. It reads its own writes; other readers see them after ``commit``.

    Each write returns a DataFrame backed by the written files, so reusing it avoids recomputation.
    Different tables may be written from different threads.
    """

    def __init__(self, tables: TableSet, version: int):
        super().__init__(tables, version)
        self._written: set[Table] = set()
        # Recover from a crash between writing the last commit and publishing its shared files.
        self._release()

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to a table."""
        part = self._write(table, df)
        self._parts.setdefault(table.name, []).append(part)
        self._written.add(table)
        return self._read(table, [part])

    def clear(self, table: Table) -> None:
        """Truncate the table."""
        self._parts[table.name] = []

    def start_over(self) -> None:
        """Drop all tables and commit metadata."""
        self._parts.clear()
        self.notes.clear()

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df``."""
        self.clear(table)
        return self.append(table, df)

    def commit(self) -> None:
        """Commit all writes and metadata atomically."""
        for table in self._written:
            self._compact(table)
        tables = {
            name: [asdict(part) for part in parts]
            for name, parts in self._parts.items()
        }
        path = self._tables.commit_path(self.version + 1)
        try:
            self._tables.files.create_text(
                path, json.dumps({"tables": tables, "notes": self.notes})
            )
        except FileExistsError as error:
            raise ConcurrentCommitError(
                f"another writer has already committed {path}"
            ) from error
        self.version += 1
        self._release()

    def _release(self) -> None:
        """Publish shared files one at a time, since object stores cannot rename a directory atomically."""
        for name, parts in self._parts.items():
            for source, destination in self._unreleased(name).items():
                self._tables.files.move(source, destination)
            parts[:] = [part for part in parts if not part.shared]

    def _write(self, table: Table, df: DataFrame, compactions: int = 0) -> _TablePart:
        part = _TablePart(_new_part_name(self.version + 1), compactions, table.shared)
        df = df.to(StructType.fromDDL(table.schema))
        if table.sort_by:
            df = df.sortWithinPartitions(*table.partition_by, *table.sort_by)
        df.write.partitionBy(*table.partition_by).parquet(
            self._folder(table.name, part)
        )
        return part

    def _compact(self, table: Table) -> None:
        """Compact consecutive parts of the same tier, so a billion triggers leave only about 100 directories."""
        parts = self._parts[table.name]
        while (
            len(parts) >= COMPACT_EVERY
            and parts[-COMPACT_EVERY].compactions == parts[-1].compactions
        ):
            tier_parts = parts[-COMPACT_EVERY:]
            parts[-COMPACT_EVERY:] = [
                self._write(
                    table, self._read(table, tier_parts), tier_parts[-1].compactions + 1
                )
            ]


class TableSet:
    """The output tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self.files = HadoopFileSystem(spark, location)
        self._newest = 0

    def commit_path(self, version: int) -> str:
        """Return the path of a commit's manifest file."""
        return f"{self.location}/commits/{version:012d}.json"

    def shared_folder(self, name: str) -> str:
        """Return the plain Parquet directory of a shared table."""
        return f"{self.location}/{name}"

    def version(self) -> int:
        """Return the latest commit version, or 0 if there are no commits."""
        # Versions are contiguous, so an exponential search finds the latest without listing every manifest.
        step = 1
        while step:
            if self.files.exists(self.commit_path(self._newest + step)):
                self._newest += step
                step *= 2
            else:
                step //= 2
        return self._newest

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest."""
        return Snapshot(self, self.version() if version is None else version)

    def read(self, table: Table) -> DataFrame:
        """Read a table as of the latest commit."""
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        """Begin a transaction on top of the latest commit."""
        return Transaction(self, self.version())

    def stale_folders(self, keep: int) -> list[str]:
        """List data directories not referenced by the latest ``keep`` commits, for a retention job to delete.

        These were replaced, compacted or orphaned by a failed trigger. Writes that may still commit are excluded.
        """
        latest = self.version()
        retained = (
            self.snapshot(version)
            for version in range(latest, max(latest - max(keep, 1), 0), -1)
        )
        referenced = {
            part.name
            for snapshot in retained
            for parts in snapshot._parts.values()
            for part in parts
        }
        part_dirs = {
            path.rpartition("=")[2]: path
            for path in self.files.glob(f"{self.location}/data/*/write=*")
        }
        return [
            path
            for name, path in part_dirs.items()
            if name not in referenced and _parse_commit_version(name) <= latest
        ]

    def publish(self, table_dfs: dict[Table, DataFrame], **notes: Any) -> Snapshot:
        """Replace the given tables in a single commit, as in a batch job's full refresh."""
        transaction = self.begin()
        with ExitStack() as stack:
            for table, df in table_dfs.items():
                stack.enter_context(
                    alongside(self.spark, partial(transaction.replace, table, df))
                )
        transaction.notes.update(notes)
        transaction.commit()
        return transaction
