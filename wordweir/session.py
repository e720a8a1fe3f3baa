"""Session configuration, working directories, and helpers to persist, broadcast and partition intermediate data."""

from __future__ import annotations

import math
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, suppress
from threading import RLock
from typing import TypeVar
from uuid import uuid4

from py4j.protocol import Py4JError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.files import HadoopFileSystem

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
BROADCAST_ROWS = 200_000
BROADCAST_ROW_BYTES = 512

Result = TypeVar("Result")
MaterializeFn = Callable[[DataFrame], DataFrame]

_SETTINGS_LOCK = RLock()


def build_session(
    app_name: str = "wordweir", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a UTC session. The master and cluster sizing come from ``spark-submit`` or ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        "spark.sql.session.timeZone", "UTC"
    )
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    The block holds a lock that other threads need to enter this context, so it must not wait on a streaming query.
    """
    with _SETTINGS_LOCK:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    return f"{_get_shared_folder(spark)}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to the shared directory and read them back, to truncate lineage and survive executor loss."""
    return _written(rows, new_work_path(rows.sparkSession, purpose))


@contextmanager
def scratch(spark: SparkSession, purpose: str) -> Iterator[MaterializeFn]:
    """Yield a function like ``materialize`` whose tables are deleted on exit."""

    def materialize_temp(rows: DataFrame) -> DataFrame:
        materialized_df = _written(rows, f"{temp_dir}/{uuid4().hex}")
        _trim_native_memory(spark)
        return materialized_df

    with scratch_folder(spark, purpose) as temp_dir:
        yield materialize_temp


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary directory under the shared directory and delete it on exit."""
    shared_dir = _get_shared_folder(spark)
    with HadoopFileSystem(spark, shared_dir).temporary_folder(
        f"{shared_dir}/{purpose}"
    ) as temp_dir:
        yield temp_dir


def _trim_native_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to release freed native memory to the OS, if supported.

    Jobs with many query plans keep the JIT compiler busy, and its freed buffers otherwise count against memory limits.
    """
    java, javax = spark._jvm.java, spark._jvm.javax
    with suppress(Py4JError):
        command = [
            javax.management.ObjectName("com.sun.management:type=DiagnosticCommand"),
            "systemTrimNativeHeap",
        ]
        # The MBean server's implementation class is not public, so invoke the method through its interface.
        methods = java.lang.Class.forName(
            "javax.management.MBeanServerConnection"
        ).getMethods()
        invoke_method = next(
            method for method in methods if method.getName() == "invoke"
        )
        mbean_server = java.lang.management.ManagementFactory.getPlatformMBeanServer()
        invoke_method.invoke(
            mbean_server, java.util.ArrayList([*command, None, None]).toArray()
        )


def _get_shared_folder(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="wordweir-"))
        checkpoint_dir = spark.sparkContext.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/wordweir"


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` and unpersist them on exit."""
    # Without this setting the cache keeps every shuffle partition, and a small trigger writes hundreds of tiny files.
    with default_settings(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def alongside(
    spark: SparkSession, action: Callable[[], Result]
) -> Iterator[Future[Result]]:
    """Run a Spark action in a background thread. On exit, wait for it and propagate any exception."""
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(inheritable_thread_target(spark)(action))
        yield future
        future.result()


def broadcast_if_small(rows: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Collect and broadcast ``rows`` if they are within the size limits, so that a stream need not recompute them.

    Larger inputs are returned unchanged and use a regular shuffle join.
    """
    # Replace oversized rows with nulls to bound the amount of data collected to the driver.
    within_size_limit = (
        F.octet_length(F.to_json(F.struct(*rows.columns))) <= BROADCAST_ROW_BYTES
    )
    masked_columns = (
        F.when(within_size_limit, F.col(name)).alias(name) for name in rows.columns
    )
    arrow_table = (
        rows.limit(max_rows + 1)
        .select(*masked_columns, F.when(within_size_limit, True).alias("_fits"))
        .toArrow()
    )
    if arrow_table.num_rows > max_rows or arrow_table["_fits"].null_count:
        return rows
    return F.broadcast(
        rows.sparkSession.createDataFrame(
            arrow_table.drop_columns("_fits"), rows.schema
        )
    )


def broadcast_table_if_small(
    df: DataFrame, max_rows: int = BROADCAST_ROWS
) -> DataFrame:
    """Add a broadcast hint to a stored table of fixed-width rows if its row count is at most ``max_rows``."""
    return F.broadcast(df) if df.count() <= max_rows else df


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan across all cores. A scan with more partitions than cores is not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores) if df.rdd.getNumPartitions() <= num_cores else df


def compute_num_partitions(spark: SparkSession, rows: int, rows_per_task: int) -> int:
    """Return the configured shuffle partition count, raised to a multiple of the core count if too low for ``rows``."""
    configured_partitions = int(spark.conf.get(PARTITIONS_SETTING))
    num_cores = spark.sparkContext.defaultParallelism
    return (
        configured_partitions
        if rows <= configured_partitions * rows_per_task
        else num_cores * math.ceil(rows / (num_cores * rows_per_task))
    )


@contextmanager
def enough_partitions(
    spark: SparkSession, rows: int, rows_per_task: int
) -> Iterator[None]:
    """Temporarily default to one shuffle partition per core (see ``default_settings``), scaling up to fit ``rows``."""
    with default_settings(
        spark, {PARTITIONS_SETTING: str(spark.sparkContext.defaultParallelism)}
    ):
        previous_partitions = spark.conf.get(PARTITIONS_SETTING)
        spark.conf.set(
            PARTITIONS_SETTING, compute_num_partitions(spark, rows, rows_per_task)
        )
        try:
            yield
        finally:
            spark.conf.set(PARTITIONS_SETTING, previous_partitions)
