"""Pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
All but the last return the ``documents`` schema, with ``n_chars`` updated if the text changes.
Each operator defines how it handles null, empty, long and duplicate rows. Empty input produces
empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.llm.near_dedup import drop_near_duplicates
from rxintake.llm.paragraph_dedup import remove_repeated_paragraphs
from rxintake.llm.quality import assess_quality
from rxintake.llm.queries import packing_layout, read_documents
from rxintake.llm.secret_scan import redact_secrets
from rxintake.storage import join_path, scratch_folder, stage

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including those with no text."""
    return (
        assess_quality(docs, carry=DOCUMENT_COLUMNS)
        .where("kept")
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest document ID in each cluster."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_paragraphs(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove paragraphs seen in earlier documents and drop documents that become blank."""
    deduped_df = remove_repeated_paragraphs(docs.select(*DOCUMENT_COLUMNS))
    should_keep = (F.size("removed_spans") == 0) | F.col("kept_text").rlike(r"\S")
    return _recompute_char_count(
        deduped_df.where(should_keep).withColumn("text", F.col("kept_text"))
    )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a redaction marker. No documents are dropped."""
    return _recompute_char_count(redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per document segment."""
    return packing_layout(docs)


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each_class),
    ("substring_dedup", cut_repeated_paragraphs),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each result as Parquet."""
    *cleaning_stages, (_, final_stage_fn) = STAGES
    docs = read_documents(spark, sf_dir)
    with scratch_folder(spark, "corpus") as scratch_dir:
        for name, stage_fn in cleaning_stages:
            docs = stage(stage_fn(spark, docs, sf_dir), join_path(scratch_dir, name))
        return stage(final_stage_fn(spark, docs, sf_dir))


def _recompute_char_count(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )
