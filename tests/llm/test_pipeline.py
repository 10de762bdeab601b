"""Tests for the document-to-sequence pipeline. The low-quality text and password are synthetic."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_prose,
    records,
    with_colliding_columns,
)
from tests.llm.test_packing import assert_valid_packing


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_texts = [generate_prose(seed, 200) for seed in range(20)]
    passage = generate_prose(20, 60)
    prefix = generate_prose(21, 150)
    suffix = generate_prose(22, 150)
    texts = [
        f"{passage} {generate_prose(23, 400).upper()}",
        f"{prefix} {passage}",
        f"{passage} {suffix}",
        f"{generate_prose(24, 200)} password=madeup-for-tests",
        " ".join(prefix.split()[:60]),
        *clean_texts,
        clean_texts[0],
        replace_random_words(clean_texts[1], 0, 2),
        *EDGE_CASE_TEXTS,
    ]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_texts = {
        1: texts[1],
        2: suffix,
        3: f"{generate_prose(24, 200)} [SECRET]",
        **dict(enumerate(clean_texts, 5)),
    }
    assert_valid_packing(
        records(corpus_pipeline.run(spark, str(tmp_path))), expected_texts
    )


@pytest.mark.parametrize(
    "name, n_rows", list(zip(dict(corpus_pipeline.STAGES), [4, 7, 10, 10]))
)
def test_cleaning_stage_handles_edge_cases_and_returns_document_schema(
    spark, name, n_rows
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 50_000),
        generate_prose(1, 60),
        generate_prose(1, 60),
        generate_prose(2, 60),
    ]
    docs = create_documents_df(spark, texts, [*range(7), 8, 8, None])
    edge_case_df = with_colliding_columns(docs).withColumn(
        "lang", F.when(docs.doc_id > 6, docs.lang)
    )
    cleaned_df = dict(corpus_pipeline.STAGES)[name](spark, edge_case_df, "")
    assert cleaned_df.dtypes == docs.dtypes
    assert len(records(cleaned_df)) == n_rows


def test_empty_input_returns_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert records(corpus_pipeline.run(spark, str(tmp_path))) == []
