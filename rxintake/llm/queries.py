"""Queries that run each corpus operator on a full table in a data directory, as in production."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.execution import create_literal_df
from rxintake.llm import bpe
from rxintake.llm.exact_substrings import remove_repeated_strings
from rxintake.llm.licenses import UNKNOWN, scan_licenses
from rxintake.llm.near_dedup import find_near_duplicate_clusters
from rxintake.llm.packing import split_into_chunks, assign_chunks
from rxintake.llm.paragraph_dedup import remove_repeated_paragraphs
from rxintake.llm.quality import assess_quality
from rxintake.llm.runtime import resolve_tokenizer_path
from rxintake.llm.secret_scan import NOVEL, find_secrets
from rxintake.llm.spans import text_bytes, total_length
from rxintake.llm.tokenizing import tokenize
from rxintake.llm.top_k import quantize, top_k_products
from rxintake.llm.url_filter import ALLOW, BLOCK, RULE_SCHEMA, apply_url_rules
from rxintake.sources.tables import read_table

BYTE_RANKS = "byte_bpe_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1

URL_RULES = (
    {"host": "com", "path": "/", "verdict": ALLOW},
    {"host": "example.com", "path": "/en/", "verdict": BLOCK},
    {"host": "www.example.com", "path": "/en/", "verdict": ALLOW},
    {"host": "net", "path": "/es/", "verdict": BLOCK},
    {"host": "net", "path": "/fr/", "verdict": BLOCK},
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning only if it has fewer partitions than cores."""
    docs = read_table(spark, data_dir, "documents")
    cores = spark.sparkContext.defaultParallelism
    return docs if docs.rdd.getNumPartitions() >= cores else docs.repartition(cores)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 200+ bytes; return removal counts and a digest of the rest."""
    return remove_repeated_strings(read_documents(spark, data_dir)).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        *_removal_counts(),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_paragraphs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove paragraphs and passages of 50+ words that duplicate those in earlier documents."""
    deduped = remove_repeated_paragraphs(read_documents(spark, data_dir))
    return deduped.select(
        "doc_id", F.col("kept_text").alias("text"), *_removal_counts()
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster (the retained document's id) and its size."""
    clusters = find_near_duplicate_clusters(read_documents(spark, data_dir))
    is_duplicate = (F.col("doc_id") != F.col("class_id")).alias("is_duplicate")
    return clusters.select("doc_id", "class_id", "class_size", is_duplicate)


def harmonic_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the layout of document chunks packed into sequences of 2048 tokens."""
    return packing_layout(read_documents(spark, data_dir))


def packing_layout(docs: DataFrame) -> DataFrame:
    """Return each chunk's position in its document and sequence, with the CRC-32 of its ids."""
    chunks = split_into_chunks(
        tokenize(docs, resolve_tokenizer_path(WORD_TOKENIZER), END_OF_DOCUMENT)
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    chunk_metadata = chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    return assign_chunks(chunk_metadata, docs.count())


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licenses, license sentence ids and count of unknown sentences."""
    unknown_sentences = F.filter(
        "license_sentences", lambda sentence: sentence == UNKNOWN
    )
    return scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        F.array_join("licenses", ",").alias("licenses"),
        F.array_join("license_sentences", ",").alias("sentence_ids"),
        F.size(unknown_sentences).cast("long").alias("n_unknown"),
    )


def byte_bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_documents(spark, data_dir), resolve_tokenizer_path(BYTE_RANKS)
    ).select(
        "doc_id",
        "n_tokens",
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's base measures, language baseline distances and ``kept`` flag."""
    return assess_quality(read_documents(spark, data_dir), carry=["doc_id"])


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, best-matching rule from ``URL_RULES`` and verdict."""
    rules = create_literal_df(spark, URL_RULES, RULE_SCHEMA)
    classified_pages = apply_url_rules(read_table(spark, data_dir, "pages"), rules)
    return classified_pages.select("page_id", "host", "path", "rule", "verdict")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors by inner product for each embedding whose id is divisible by 50."""
    vector = quantize("embedding", 256).alias("vector")
    items = read_table(spark, data_dir, "embeddings").select("vec_id", vector)
    return top_k_products(items.where(F.col("vec_id") % 50 == 0), items, 5)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document secret counts by kind, a digest of pattern match spans, and all spans."""

    def count_secrets(kind: str) -> Column:
        matching_spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(matching_spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(formatted, ",")

    pattern_spans = F.filter("secrets", lambda span: span["kind"] != NOVEL)
    return find_secrets(read_documents(spark, data_dir)).select(
        "doc_id",
        count_secrets("assign"),
        count_secrets("access"),
        count_secrets("hex"),
        F.sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets(NOVEL),
    )


def _removal_counts() -> list[Column]:
    return [
        total_length("removed_spans").alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
    ]
