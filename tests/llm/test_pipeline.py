"""Test the pipeline on a synthetic corpus with cases that trigger each stage."""

import random

import pytest

import corpus_pipeline
from riskframe.sources.small import create_small_df
from riskframe.sources.storage import stage
from tests.llm.corpora import (
    create_documents_df,
    make_near_duplicate,
    generate_text,
    create_dirty_documents_df,
    with_clashing_columns,
)

RNG = random.Random(11)
QUESTION = generate_text(RNG, 30)
ESSAY = generate_text(RNG, 200)
CLEAN_TEXTS = [
    ESSAY,
    f"{generate_text(RNG, 20_000)} {QUESTION}",
    *(generate_text(RNG, 80) for _ in range(20)),
]


@pytest.fixture
def folder(spark, tmp_path, detector, monkeypatch):
    monkeypatch.setattr(corpus_pipeline.Detector, "fit", lambda examples: detector)
    create_small_df(spark, [(0, QUESTION)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_processes_previous_stage_output(spark, folder):
    message_body = generate_text(RNG, 60)
    duplicated_text = generate_text(RNG, 50)
    cases_by_stage = {
        "quality_rules": [None, None, "too short", ESSAY.upper()],
        "near_duplicates": [ESSAY, make_near_duplicate(RNG, ESSAY, 2), duplicated_text],
        "decontamination": [f"{generate_text(RNG, 100)} {QUESTION}"],
        "personal_data": [f"{message_body} ann@example.com"],
    }
    # The dirty rows supply one of the null texts and three copies of the duplicated text.
    case_texts = [
        text
        for cases in cases_by_stage.values()
        for text in cases
        if text != duplicated_text
    ][1:]
    docs = with_clashing_columns(
        create_documents_df(spark, [*CLEAN_TEXTS, *case_texts], sources=3)
    )
    docs = docs.withColumn("doc_id", docs["doc_id"] + 100).union(
        create_dirty_documents_df(spark, duplicated_text)
    )
    expected_dtypes, expected_texts = docs.dtypes, [row.text for row in docs.collect()]

    *filter_stages, (_, mix_stage) = corpus_pipeline.STAGES
    for name, apply_stage in filter_stages:
        docs = stage(apply_stage(spark, docs, folder))
        for text in cases_by_stage[name]:
            expected_texts.remove(text)
        expected_texts += [f"{message_body} [EMAIL]"] * (name == "personal_data")
        assert docs.dtypes == expected_dtypes
        assert sorted(row.text for row in docs.collect()) == sorted(expected_texts)

    mixed_rows = mix_stage(spark, docs, folder).collect()
    assert all(
        row.n_chars == len(row.text) and row["a.b"] == "my a.b" for row in mixed_rows
    )
    word_count = sum(len(text.split()) for text in expected_texts)
    assert sum(len(row.text.split()) for row in mixed_rows) == pytest.approx(
        1.5 * word_count, rel=0.01
    )


def test_empty_corpus_returns_empty_mix(spark, folder):
    create_documents_df(spark, []).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run(spark, folder).collect() == []
