"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import base64
import hashlib
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from rxintake.llm import bpe
from rxintake.llm.merge_replay import MergeTable, read_ranks
from rxintake.llm.queries import BYTE_RANKS, byte_bpe_round_trip
from rxintake.llm.runtime import resolve_tokenizer_path
from rxintake.llm.word_cache import WordCache
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    records,
    read_sample_texts,
    with_colliding_columns,
)

VOCABULARIES = [BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"]


@cache
def _ranks(name=BYTE_RANKS):
    return read_ranks(resolve_tokenizer_path(name))


@cache
def _load_tiktoken_encoding(name):
    return tiktoken.Encoding(
        name, pat_str=bpe.WORD_PATTERN, mergeable_ranks=_ranks(name), special_tokens={}
    )


@cache
def _table(name=BYTE_RANKS):
    return MergeTable(_ranks(name))


def _encode_with_tiktoken(text, name=BYTE_RANKS):
    return _pack_token_ids(_load_tiktoken_encoding(name).encode_ordinary(text or ""))


def _pack_token_ids(ids):
    return np.array(ids, "<u4").tobytes()


@settings(deadline=None)
@given(st.lists(st.text("aeistnlé", min_size=1, max_size=30), max_size=20))
def test_merge_replay_matches_tiktoken_per_word(words):
    encoded = _table().encode_words(pa.array(words, pa.string()))
    assert encoded.to_pylist() == [_encode_with_tiktoken(word) for word in words]


@pytest.mark.parametrize("name", VOCABULARIES)
def test_every_token_encodes_to_its_own_id(name):
    encoded = _table(name).encode_words(pa.array(list(_ranks(name))))
    assert encoded.to_pylist() == [
        _pack_token_ids([rank]) for rank in _ranks(name).values()
    ]


def test_rejects_invalid_merge_ranks(tmp_path):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"abc": 256, b"ab": 257}
    with pytest.raises(ValueError, match="ranks before"):
        MergeTable(ranks).encode_words(pa.array(["abcd"]))
    (tmp_path / "few").write_bytes(base64.b64encode(b"a") + b" 0\n")
    with pytest.raises(ValueError, match="byte-level"):
        read_ranks(str(tmp_path / "few"))


def test_full_cache_resets_without_changing_token_ids():
    cache_misses = []

    def encode_words(words):
        cache_misses.extend(words.to_pylist())
        return _table().encode_words(words)

    word_cache = WordCache(encode_words, max_bytes=60)
    for text in (["one", " two", " two"], [" two", " a" + "b" * 60], [], ["one"]):
        encoded = word_cache.encode(pa.array([text], pa.list_(pa.string())))
        assert encoded.to_pylist() == [_encode_with_tiktoken("".join(text))]
    assert cache_misses == ["one", " two", " a" + "b" * 60, "one"]


def test_query_matches_tiktoken(spark, sample_dir):
    expected = []
    for doc_id, text in enumerate(read_sample_texts(sample_dir)):
        ids = _encode_with_tiktoken(text)
        digests = [hashlib.sha256(data).hexdigest() for data in (ids, text.encode())]
        expected.append((doc_id, len(ids) // 4, *digests))
    rows = records(byte_bpe_round_trip(spark, sample_dir))
    assert [tuple(row.values()) for row in rows] == expected


@pytest.mark.parametrize("name", VOCABULARIES)
def test_edge_case_rows_match_tiktoken_and_round_trip(spark, name):
    code_points = [*range(1, 0x3000), *range(0x10000, 0x40000, 11)]
    unicode_text = "".join(f"{chr(code)}'s {chr(code)}1" for code in code_points)
    texts = [
        *EDGE_CASE_TEXTS,
        unicode_text,
        "a" * 20_001,
        " " * 999 + "=" * 777,
        generate_prose(0, 200_000),
        "one",
    ]
    docs = with_colliding_columns(
        create_documents_df(spark, texts, [None, *range(len(texts) - 2), 2])
    )
    path = resolve_tokenizer_path(name)
    rows = records(
        bpe.decode(bpe.encode(docs.withColumn("ids", docs.lang), path), path)
    )
    assert len(rows) == len(texts)
    for row in rows:
        assert row["ids"] == _encode_with_tiktoken(row["text"], name)
        assert row["n_tokens"] == len(row["ids"]) // 4
        assert row["decoded"] == (row["text"] or "").encode()


def test_invalid_token_ids_decode_to_null(spark):
    ids = [
        _encode_with_tiktoken("fine"),
        _pack_token_ids([7, 50_256]),
        _pack_token_ids([2**32 - 1]),
        b"\1\0",
        None,
    ]
    df = spark.createDataFrame(enumerate(ids), "doc_id long, ids binary")
    decoded = [
        row["decoded"]
        for row in records(bpe.decode(df, resolve_tokenizer_path(BYTE_RANKS)))
    ]
    assert decoded == [b"fine", None, None, None, b""]


def test_empty_input_returns_no_rows(spark):
    assert (
        records(
            bpe.round_trip(
                create_documents_df(spark, []), resolve_tokenizer_path(BYTE_RANKS)
            )
        )
        == []
    )
