"""Tests for exact substring deduplication and its run-length BWT index."""

import hashlib
import random
from itertools import groupby, pairwise
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rxintake.llm.arrays import flatten_bytes
from rxintake.llm.exact_substrings import remove_repeated_strings
from rxintake.llm.hashing import anchored_segments, window_hashes
from rxintake.llm.queries import repeated_strings
from rxintake.llm.run_index import RunIndex
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_prose,
    records,
    read_sample_texts,
    get_removed_spans,
    encode_utf8,
    with_colliding_columns,
)

BYTE_STRINGS = st.lists(st.sampled_from(b"\0a\xff"), max_size=40).map(bytes)


def _build_index(strings, copies):
    return RunIndex(*flatten_bytes(pa.array(strings, pa.binary())), np.array(copies))


def _assert_matches_brute_force(rows, min_length):
    texts = encode_utf8(row["text"] for row in rows)
    for row, text, spans in zip(
        rows, texts, brute_force.find_duplicate_substrings(texts, min_length)
    ):
        assert get_removed_spans(row) == spans
        assert row["kept_bytes"] == brute_force.remove_spans(text, spans)


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.tuples(BYTE_STRINGS, st.sampled_from([1, 1, 1, 3])), min_size=1, max_size=5
    )
)
def test_matching_statistics_equal_longest_repeated_prefix_lengths(weighted_texts):
    suffixes = [
        (text[i:], copies)
        for text, copies in weighted_texts
        for i in range(len(text) + 1)
    ]
    expected = [
        max(
            [
                len(commonprefix([suffix, other]))
                for j, (other, _) in enumerate(suffixes)
                if j != i
            ]
            + [len(suffix) if copies > 1 else 0]
        )
        for i, (suffix, copies) in enumerate(suffixes)
    ]
    assert (
        _build_index(*zip(*weighted_texts)).matching_statistics().tolist() == expected
    )


def test_index_stores_bwt_runs_and_duplicates_only_scale_run_lengths():
    single_index = _build_index([b"mississippi"], [1])
    duplicated_index = _build_index([b"mississippi"], [1000])
    runs = [(symbol, len(list(run))) for symbol, run in groupby("ipssm$pissii")]
    symbols = [
        chr(symbol - 2) if symbol > 1 else "$"
        for symbol in single_index.symbols.tolist()
    ]
    assert list(zip(symbols, single_index.lengths)) == runs
    assert duplicated_index.lengths.tolist() == [1000 * length for _, length in runs]


@settings(deadline=None)
@given(st.lists(BYTE_STRINGS, min_size=1, max_size=4), st.integers(1, 6))
def test_segments_partition_windows_and_equal_windows_share_an_anchor(
    texts, ngram_size
):
    data, offsets = flatten_bytes(pa.array(texts, pa.binary()))
    segments = anchored_segments(
        window_hashes(data.astype(np.uint64), ngram_size), ngram_size, offsets, 6
    )
    starts, anchors = [], {}
    for anchor, start, end, may_repeat in zip(*segments):
        windows = [bytes(data[pos : pos + 6]) for pos in range(start, end - 5)]
        starts += range(start, end - 5)
        assert all(anchors.setdefault(window, anchor) == anchor for window in windows)
        assert may_repeat or len(set(windows)) == len(windows)
    assert starts == [
        pos for start, end in pairwise(offsets) for pos in range(start, end - 5)
    ]


def test_query_matches_brute_force(spark, sample_dir):
    texts = encode_utf8(read_sample_texts(sample_dir))
    expected = []
    for doc_id, (text, spans) in enumerate(
        zip(texts, brute_force.find_duplicate_substrings(texts, 200))
    ):
        deduplicated = brute_force.remove_spans(text, spans)
        digest = hashlib.sha256(deduplicated).hexdigest()
        expected.append(
            (doc_id, len(text), len(text) - len(deduplicated), len(spans), digest)
        )
    assert [
        tuple(row.values()) for row in records(repeated_strings(spark, sample_dir))
    ] == expected


def test_edge_case_rows_and_repeat_patterns_match_brute_force(spark):
    passage = generate_prose(0, 60).encode()[:200].decode(errors="ignore")
    long_text = generate_prose(1, 180_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *["a" * 200, "b" * 201, "c" * 199, "c" * 199, "ab" * 5000, "é" * 150],
        *[f"x{passage}é", f"y{passage}è", passage[:100], passage[100:]],
        *[
            long_text,
            long_text[995_000:1_030_000],
            generate_prose(2, 80),
            generate_prose(2, 80),
        ],
    ]
    ids = [None, None, *range(len(texts) - 5), 7, 7, 7]
    docs = with_colliding_columns(create_documents_df(spark, texts, ids))
    rows = records(remove_repeated_strings(docs.withColumn("kept_bytes", docs.lang)))
    assert len(rows) == len(texts)
    _assert_matches_brute_force(rows, 200)


def test_resegmenting_skewed_anchors_preserves_matches(spark):
    rng = random.Random(3)
    texts = [
        "".join(
            [*rng.choices("ab", k=9), "the same in all texts", *rng.choices("ab", k=9)]
        )
        for _ in range(150)
    ]
    docs = create_documents_df(spark, texts + texts[:1] * 70)
    _assert_matches_brute_force(
        records(remove_repeated_strings(docs, 31, segments_per_anchor=4)), 31
    )


def test_empty_input_returns_no_rows(spark):
    assert records(remove_repeated_strings(create_documents_df(spark, []))) == []
