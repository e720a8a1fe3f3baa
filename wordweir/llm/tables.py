"""Corpus table schemas, and helpers for applying filter results back to the source rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.session import broadcast_table_if_small
from wordweir.sources.tables import get_table_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
    "benchmark": "item_id BIGINT, text STRING",
    "conversations": "conv_id BIGINT, turn BIGINT, role STRING, text STRING",
}
# Broadcast row limit for tables with a few numeric columns (about 100 MB).
NARROW_ROWS = 1_000_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(get_table_path(data_dir, name))


def document_id() -> Column:
    return F.col("doc_id").cast("long").alias("doc_id")


def sanitize_text(col_name: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD, so Python can decode the column."""
    return F.make_valid_utf8(F.coalesce(F.col(col_name), F.lit(""))).alias(col_name)


def content_key(*cols: str) -> Column:
    """Hash the given columns to distinguish rows with duplicate or null ids."""
    return F.xxhash64(
        *(part for name in cols for part in (F.col(name).isNull(), F.col(name)))
    ).alias("content_key")


def exclude_rows(docs: DataFrame, exclusions: DataFrame, key: Column) -> DataFrame:
    """Anti-join ``docs`` against ``exclusions`` on ``doc_id`` and ``content_key``, preserving all columns.

    Text is shuffled only if ``exclusions`` is too large to broadcast.
    """
    excluded_keys = exclusions.select(
        F.struct(document_id(), "content_key").alias("identity")
    )
    excluded_keys = broadcast_table_if_small(excluded_keys, NARROW_ROWS)
    keyed_docs = docs.select(
        F.struct("*").alias("row"), F.struct(document_id(), key).alias("identity")
    )
    return keyed_docs.join(excluded_keys, "identity", "left_anti").select("row.*")


def collect_top_values(
    df: DataFrame, col_name: str, weight: Column, limit: int
) -> list:
    """Collect the top ``limit`` values of a column by descending ``weight``, breaking ties by ascending value.

    The top values are selected in a task. Collecting a sorted limit directly would send ``limit`` rows from every
    partition to the driver.
    """
    ranked = (
        df.select((-weight).alias("rank"), F.col(col_name).alias("value"))
        .orderBy("rank", "value")
        .limit(limit)
    )
    return ranked.agg(
        F.sort_array(F.collect_list(F.struct("rank", "value")))["value"]
    ).first()[0]


def normalize_binary_labels(labels: DataFrame) -> DataFrame:
    """Return one ``label`` per ``doc_id``, ignoring nulls and values other than 0 and 1. Conflicts resolve to 1."""
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("label").cast("int").isin(0, 1)
    )
    return valid_labels.groupBy(document_id()).agg(
        F.max(F.col("label").cast("int")).alias("label")
    )
