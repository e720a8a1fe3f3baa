"""Queries that run the operators with production settings on a directory of corpus tables."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wordweir.llm.decontamination import flag_contaminated
from wordweir.llm.near_duplicates import MinHashConfig, near_duplicate_groups
from wordweir.llm.packing import pack_documents
from wordweir.llm.quality_classifier import score_quality
from wordweir.llm.quality_rules import evaluate_quality
from wordweir.llm.records import read_records, write_records
from wordweir.llm.secret_examples import train_corpus_scanner
from wordweir.llm.tables import read_table
from wordweir.llm.toxicity import fit_factorization_machine
from wordweir.session import new_work_path

# Compares every pair of documents that share a shingle, so it is only suitable for small tables.
NEAR_DUPLICATES_SQL = r"""
WITH RECURSIVE
split AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents),
starts AS (SELECT *, unnest(range(1, greatest(len(words) - 2, 2))) AS k FROM split WHERE len(words) > 0),
shingles AS (SELECT DISTINCT doc_id, array_to_string(words[k:k + 3], ' ') AS shingle FROM starts),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) WHERE a.doc_id <> b.doc_id GROUP BY ALL),
links AS MATERIALIZED (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)),
reached(doc_id, root) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT other, root FROM reached JOIN links ON one = doc_id)
SELECT doc_id, n AS n_shingles, min(root) AS component_id, min(root) = doc_id AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""


def quality_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the robust outlier test."""
    return evaluate_quality(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being high quality. A third of the labels are held out from training."""
    return _classify_documents(
        spark, data_dir, score_quality, "quality", folds=3, held_out_fold=1
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being toxic. A fifth of the labels are held out from training."""

    def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
        return fit_factorization_machine(docs, labels).score(docs)

    return _classify_documents(
        spark, data_dir, score_toxicity, "toxic", folds=5, held_out_fold=0
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item and identify the matching item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def length_bucket_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a batch and slot to every training sequence in the corpus."""
    return pack_documents(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles."""
    return near_duplicate_groups(
        read_table(spark, data_dir, "documents"), MinHashConfig(shingle_words=4)
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every candidate credential in the corpus with the forest classifier's prediction."""
    docs = read_table(spark, data_dir, "documents")
    return train_corpus_scanner(docs).find(docs)


def token_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token records, read them back, and return each document's token span and checksum."""
    output_dir = new_work_path(spark, "token-records")
    write_records(read_table(spark, data_dir, "documents"), output_dir)
    return read_records(spark, output_dir).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _classify_documents(
    spark: SparkSession,
    data_dir: str,
    score_fn: Callable[[DataFrame, DataFrame], DataFrame],
    label_col: str,
    folds: int,
    held_out_fold: int,
) -> DataFrame:
    held_out = (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == held_out_fold
    )
    labels = (
        read_table(spark, data_dir, "labels")
        .filter(~held_out)
        .select("doc_id", F.col(label_col).alias("label"))
    )
    scores = score_fn(read_table(spark, data_dir, "documents"), labels)
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )
