"""Tests for document quality rules. The low-quality text is synthetic."""

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rxintake.llm.columns import text_or_empty
from rxintake.llm.quality import assess_quality, common_words, jensen_shannon_distance
from rxintake.llm.queries import quality_rules
from rxintake.llm.text_measures import compute_measures
from tests.comparison import get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    records,
    read_sample_texts,
    with_colliding_columns,
)

CLEAN_TEXTS = [generate_prose(seed, 40 + 20 * seed) for seed in range(30)]


@pytest.fixture(scope="module")
def sample_verdicts(spark, sample_dir):
    return records(quality_rules(spark, sample_dir))


def test_base_metrics_match_brute_force(sample_verdicts, sample_dir):
    for row, text in zip(sample_verdicts, read_sample_texts(sample_dir), strict=True):
        assert brute_force.compute_base_metrics(text).items() <= row.items()
        assert not (row["kept"] and row["base_failed"])


def test_verdicts_agree_with_held_out_labels(sample_verdicts, sample_dir):
    verdicts_by_label = {0: [], 1: []}
    for label in pq.read_table(f"{sample_dir}/labels.parquet").to_pylist():
        if not sample_verdicts[label["doc_id"]]["base_failed"]:
            verdicts_by_label[label["quality"]].append(
                sample_verdicts[label["doc_id"]]["kept"]
            )
    assert sum(verdicts_by_label[1]) >= 0.99 * len(verdicts_by_label[1])
    assert sum(verdicts_by_label[0]) <= 0.15 * len(verdicts_by_label[0])


def test_metrics_cover_full_text_of_edge_case_rows(spark):
    eight_gram = "a b c d e f g h"
    texts = [
        *EDGE_CASE_TEXTS,
        *[
            "x " * 8,
            "x " * 9,
            f"{eight_gram} y {eight_gram}",
            "a\n\n \n \na\na\r\na",
            "#*$%&|<> +\u00a0é",
        ],
        *[
            generate_prose(0, 100_000) + generate_prose(0, 500),
            CLEAN_TEXTS[0],
            CLEAN_TEXTS[0],
        ],
    ]
    docs = with_colliding_columns(
        create_documents_df(spark, texts, [None, *range(len(texts) - 3), 50, 50])
    )
    docs = docs.withColumns(
        {"lang": F.when(docs.doc_id % 2 == 0, "en"), "kept": docs.source}
    )
    rows = records(assess_quality(docs))
    assert len(rows) == len(texts)
    for row in rows:
        assert (
            brute_force.compute_base_metrics(row["text"] or "").items() <= row.items()
        )
        assert row["kept"] != row["base_failed"] and row["character_distance"] is None
    assert records(assess_quality(create_documents_df(spark, []))) == []


def test_each_histogram_rejects_outliers_despite_many_duplicates(spark):
    uppercase_text = generate_prose(40, 300).upper()
    keywords = " ".join(
        word for word in generate_prose(41, 600).split() if len(word) > 5
    )
    too_short_to_score = generate_prose(42, 25).upper()
    texts = [*CLEAN_TEXTS, too_short_to_score, keywords, *[uppercase_text] * 15]
    rows = records(assess_quality(create_documents_df(spark, texts)))
    assert [row["kept"] for row in rows] == [True] * 31 + [False] * 16
    assert rows[31]["character_distance"] < 0.1 < 0.3 < rows[31]["word_distance"]


def test_null_language_uses_character_distance_only(spark):
    docs = create_documents_df(
        spark, [*CLEAN_TEXTS, CLEAN_TEXTS[9].upper()]
    ).withColumn("lang", F.lit(None))
    rows = records(assess_quality(docs, carry=["doc_id"]))
    assert [row["kept"] for row in rows] == [True] * 30 + [False]
    assert {row["word_distance"] for row in rows} == {None}


def test_jensen_shannon_distance_matches_definition(spark):
    pairs = [([1, 1], [3, 3]), ([5, 0], [0, 2]), ([1, 0], [1, 1])]
    distances = [
        jensen_shannon_distance(F.lit(left), F.lit(right)) for left, right in pairs
    ]
    expected = (0, 1, math.sqrt(1.5 - 0.75 * math.log2(3)))
    assert tuple(spark.range(1).select(*distances).first()) == pytest.approx(expected)


def test_plans_contain_no_python_udfs(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    for df in (
        common_words(docs),
        docs.select(compute_measures(text_or_empty(), F.lit(["the"]))),
    ):
        assert not any(
            name in get_physical_plan(df) for name in ("Python", "Arrow", "Pandas")
        )
