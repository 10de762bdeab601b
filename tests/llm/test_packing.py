"""Tests for harmonic packing, including the round trip from document tokens to sequences."""

import zlib
from collections import Counter
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from rxintake.llm.packing import (
    Packing,
    assemble_sequences,
    split_into_chunks,
    assign_chunks,
)
from rxintake.llm.queries import WORD_TOKENIZER, harmonic_packing, packing_layout
from rxintake.llm.runtime import resolve_tokenizer_path
from rxintake.llm.tokenizing import tokenize
from tests.brute_force.feed import group_by
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    records,
    read_sample_texts,
    with_colliding_columns,
)


@cache
def _load_tokenizer():
    return Tokenizer.from_file(resolve_tokenizer_path(WORD_TOKENIZER))


def _ids(text):
    return np.array(
        [*_load_tokenizer().encode(text or "", add_special_tokens=False).ids, 1], "<u4"
    )


def _contiguous_length(chunks, position_key):
    """Assert that the chunks are contiguous from position 0 and return their total length."""
    end = 0
    for chunk in sorted(chunks, key=lambda chunk: chunk[position_key]):
        assert chunk[position_key] == end and chunk["length"] > 0
        end += chunk["length"]
    return end


def assert_valid_packing(chunks, texts):
    """Assert that each token of ``texts`` (keyed by doc_id) is packed once and no sequence overflows."""
    by_document = group_by(chunks, lambda chunk: chunk["doc_id"])
    assert by_document.keys() == texts.keys()
    for doc_id, doc_chunks in by_document.items():
        ids = _ids(texts[doc_id])
        assert _contiguous_length(doc_chunks, "start") == len(ids)
        for chunk in doc_chunks:
            chunk_tokens = ids[chunk["start"] : chunk["start"] + chunk["length"]]
            assert (chunk["ids_crc32"], chunk["doc_tokens"]) == (
                zlib.crc32(chunk_tokens),
                len(ids),
            )
    sequences = group_by(chunks, lambda chunk: chunk["sequence_id"]).values()
    assert all(_contiguous_length(sequence, "offset") <= 2048 for sequence in sequences)


def test_query_packs_every_token_once_with_little_padding(spark, sample_dir):
    chunks = records(harmonic_packing(spark, sample_dir))
    assert_valid_packing(chunks, dict(enumerate(read_sample_texts(sample_dir))))
    n_sequences = len({chunk["sequence_id"] for chunk in chunks})
    assert sum(chunk["length"] for chunk in chunks) > 0.96 * 2048 * n_sequences


def test_packs_edge_case_rows(spark):
    long_texts = ["a " * 2047, "a " * 2048, generate_prose(0, 40_000)]
    texts = dict(zip([None, *range(8)], [*EDGE_CASE_TEXTS, *long_texts], strict=True))
    docs = with_colliding_columns(
        create_documents_df(spark, list(texts.values()), texts)
    )
    assert_valid_packing(records(packing_layout(docs)), texts)
    assert records(packing_layout(create_documents_df(spark, []))) == []


def test_duplicate_rows_are_packed_without_overlap(spark):
    docs = create_documents_df(spark, ["short"] * 1500 + ["a " * 600] * 7, [3] * 1507)
    chunks = records(packing_layout(docs))
    sequences = group_by(chunks, lambda chunk: chunk["sequence_id"]).values()
    sizes = [_contiguous_length(sequence, "offset") for sequence in sequences]
    assert max(sizes) <= 2048 and sum(sizes) == 2 * 1500 + 601 * 7


def test_sequences_respect_size_class_limits_and_round_trip(spark):
    packing = Packing(capacity=64, n_classes=6, max_slack=64, documents_per_shard=200)
    tokens = {
        n: np.arange(1000 * n + 1, 1000 * n + 2 + n % 90, dtype="<u4")
        for n in range(600)
    }
    rows = [(n, ids.tobytes()) for n, ids in tokens.items()] + [(600, None), (601, b"")]
    chunks_df = split_into_chunks(
        spark.createDataFrame(rows, "doc_id long, ids binary"), packing
    )
    sequences = records(
        assemble_sequences(assign_chunks(chunks_df, 600, packing), packing)
    )
    repartitioned = records(
        assemble_sequences(
            assign_chunks(chunks_df.repartition(3), 600, packing), packing
        )
    )
    assert sorted(map(str, sequences)) == sorted(map(str, repartitioned))

    underfilled_counts = Counter()
    for sequence in sequences:
        ids, n_tokens = np.frombuffer(sequence["ids"], "<u4"), sequence["n_tokens"]
        assert len(ids) == (n_tokens if n_tokens.bit_count() == 1 else 64)
        assert not ids[n_tokens:].any()
        for offset, doc_id, start, length in (
            chunk.values() for chunk in sequence["pieces"]
        ):
            assert (
                ids[offset : offset + length] == tokens[doc_id][start : start + length]
            ).all()
        (size_class,) = {min(64 // chunk["length"], 6) for chunk in sequence["pieces"]}
        if size_class < 6:
            assert len(sequence["pieces"]) <= size_class
            underfilled_counts[size_class] += len(sequence["pieces"]) < size_class
    assert max(underfilled_counts.values()) <= 3
    assert sum(s["n_tokens"] for s in sequences) == sum(map(len, tokens.values()))


def test_splits_only_chunks_with_excess_slack():
    chunk_lengths = [Packing().piece_lengths(n) for n in (0, 77, 1000, 1100)]
    assert chunk_lengths == [[], [77], [1000], [1024, 76]]
    with pytest.raises(ValueError, match="n_classes"):
        Packing(capacity=8)


def test_rejects_tokenizer_that_encodes_whitespace(spark):
    with pytest.raises(ValueError, match="white space"):
        tokenize(
            create_documents_df(spark, []),
            resolve_tokenizer_path("byte_bpe_50k.json"),
            1,
        )
