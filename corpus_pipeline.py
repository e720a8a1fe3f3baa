"""Pipeline from raw documents to training batches. Each stage writes Parquet output that the next stage reads."""

from __future__ import annotations

from argparse import ArgumentParser
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from wordweir.files import HadoopFileSystem
from wordweir.llm.decontamination import drop_contaminated
from wordweir.llm.near_duplicates import drop_near_duplicates
from wordweir.llm.packing import pack_documents
from wordweir.llm.quality_rules import drop_low_quality
from wordweir.llm.secret_examples import train_corpus_scanner
from wordweir.llm.tables import read_table
from wordweir.session import build_session, new_work_path


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the base rules or are outliers for their language and source."""
    return drop_low_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ID in each near-duplicate group (five-word shingles, Jaccard similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the benchmark table in ``sf_dir``."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder, leaving the rest of each document unchanged."""
    return train_corpus_scanner(docs).redact(docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into length-bucketed batches."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_dedup", near_dedup),
    ("decontamination", decontamination),
    ("secret_scan", secret_scan),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the final stage's output.

    Each stage writes to ``output/<stage name>``. ``output`` defaults to a new directory under ``spark.checkpoint.dir``.
    Rerunning with the same ``output`` skips completed stages.
    """
    output = output or new_work_path(spark, "corpus")
    fs = HadoopFileSystem(spark, output)
    df = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        if not fs.exists(f"{output}/{name}/_SUCCESS"):
            # A failed attempt leaves only its own staging directory behind, so retries never need to overwrite.
            staging_path = f"{output}/_draft-{uuid4().hex}"
            stage(spark, df, sf_dir).write.parquet(staging_path)
            fs.move(staging_path, f"{output}/{name}")
        df = spark.read.parquet(f"{output}/{name}")
    return df


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "--data",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="where the stages' tables go")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.data, arguments.output)
