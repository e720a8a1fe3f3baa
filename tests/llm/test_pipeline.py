"""End-to-end pipeline tests on an empty corpus and on one seeded with known defects and edge-case rows."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import documents, encode, generate_text
from tests.support import create_df, collect_sorted_rows
from wordweir.llm.tables import SCHEMAS
from wordweir.session import materialize

BENCHMARK_ITEM = generate_text(Random(21), 30)


@pytest.fixture
def folder(spark, tmp_path):
    create_df(spark, [(0, BENCHMARK_ITEM)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_affects_only_targeted_rows(spark, folder):
    rng = Random(22)
    clean = [
        (doc_id, generate_text(rng, rng.randint(60, 400)))
        for doc_id in [*range(70), None]
    ]
    low_quality = [
        (100, generate_text(rng, 99).replace(" ", " | ")),
        (101, None),
        (102, ""),
        (None, None),
    ]
    duplicates = [(200, clean[0][1]), (201, f"{clean[1][1]} More."), clean[2]]
    contaminated = [
        (300, f"{generate_text(rng, 80)} {BENCHMARK_ITEM} {generate_text(rng, 80)}")
    ]
    # The token is a fake credential for this test.
    secret_template = (
        generate_text(rng, 120) + ' token = "{}" ' + generate_text(rng, 60)
    )
    unredacted = [(400, secret_template.format("9d41c7e2b05f4a8896e3d1c0b7a25f64"))]
    redacted = [(400, secret_template.format("[SECRET]"))]
    expected = [
        clean + unredacted + contaminated + duplicates,
        clean + unredacted + contaminated,
        clean + unredacted,
        clean + redacted,
    ]

    docs = documents(spark, expected[0] + low_quality)
    *cleaning_stages, (_, pack) = corpus_pipeline.STAGES
    for (name, stage), texts in zip(cleaning_stages, expected, strict=True):
        docs = materialize(stage(spark, docs, folder), name)
        assert docs.dtypes == documents(spark, []).dtypes and collect_sorted_rows(
            docs
        ) == collect_sorted_rows(documents(spark, texts)), name
    token_counts = Counter()
    for row in pack(spark, docs, folder).collect():
        token_counts[row.doc_id] += row.n_tokens
    assert token_counts == {
        doc_id: len(encode(text)) + 1 for doc_id, text in expected[-1]
    }


def test_handles_empty_corpus_and_skips_completed_stages_on_rerun(
    spark, folder, location, monkeypatch
):
    documents(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert collect_sorted_rows(corpus_pipeline.run(spark, folder, location)) == []
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(name, None) for name, _ in corpus_pipeline.STAGES]
    )
    assert "batch_id" in corpus_pipeline.run(spark, folder, location).columns
