"""Batch and streaming readers for Parquet tables with declared schemas."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession

from wordweir.files import HadoopFileSystem
from wordweir.schemas import TABLE_SCHEMAS

TRIGGER_BYTES_SETTING = "spark.wordweir.maxBytesPerTrigger"
_TRIGGER_BYTES_PER_CORE = 256 << 20


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path under ``data_dir``. It may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
        get_table_path(data_dir, name)
    )


def read_stores(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the snapshots of the key-value store and the hierarchical store."""
    return read_table(spark, data_dir, "kv_entries"), read_table(
        spark, data_dir, "tree_nodes"
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a streaming DataFrame."""
    return stream_files(spark, get_table_path(data_dir, name), TABLE_SCHEMAS[name])


def stream_files(
    spark: SparkSession, path: str, schema: str, trigger_bytes: int | None = None
) -> DataFrame:
    """Stream a Parquet file or directory, processing any backlog in size-limited micro-batches.

    The limit is ``trigger_bytes``, falling back to ``spark.wordweir.maxBytesPerTrigger``, then 256 MiB per core.
    """
    if trigger_bytes is None:
        default_bytes = spark.sparkContext.defaultParallelism * _TRIGGER_BYTES_PER_CORE
        trigger_bytes = int(spark.conf.get(TRIGGER_BYTES_SETTING, str(default_bytes)))
    if HadoopFileSystem(spark, path).is_file(path):
        # The file source accepts only directories and globs, so build a glob that matches just this file.
        escaped = re.sub(r"([\\{}\[\]*?])", r"\\\1", path[:-1])
        path = f"{escaped}[{path[-1]}]"
    # With the default maxFileAge, Spark ignores late files modified more than a week before the latest file.
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=trigger_bytes, maxFileAge="36500d"
    )
    return reader.parquet(path)
