"""Tests for BagMinHash signatures and near-duplicate document clustering."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark import TaskContext

from rxintake.llm.arrays import sizes_to_offsets
from rxintake.llm.clustering import TaskLimits
from rxintake.llm.hashing import mix
from rxintake.llm.near_dedup import drop_near_duplicates, find_near_duplicate_clusters
from rxintake.llm.queries import near_duplicates
from rxintake.llm.shingles import Multisets
from rxintake.llm.signatures import Banding, bag_min_hash, min_hash
from tests.llm import brute_force
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_prose,
    records,
    read_sample_texts,
    encode_utf8,
    with_colliding_columns,
)


def _build_bags(counters):
    elements = mix(np.array([key for bag in counters for key in bag], np.uint64))
    weights = np.array([weight for bag in counters for weight in bag.values()])
    return Multisets(
        elements, weights, sizes_to_offsets(np.array([len(bag) for bag in counters]))
    )


def _build_disjoint_bags(weights, n_trials):
    """Build ``n_trials`` bags with the given weights and no elements in common."""
    return [
        {1000 * trial + key + 1: weight for key, weight in enumerate(weights) if weight}
        for trial in range(n_trials)
    ]


@pytest.mark.parametrize(
    "left, right",
    [
        ([1], [2]),
        ([5], [7]),
        ([3, 20, 0], [30, 7, 1]),
        ([1_000_000, 3], [700_001, 900_000]),
        ([1] * 90 + [0] * 10, [0] * 10 + [1] * 90),
    ],
)
def test_signatures_estimate_weighted_jaccard_with_binomial_variance(left, right):
    similarity = sum(map(min, left, right)) / sum(map(max, left, right))
    signatures = [
        bag_min_hash(_build_bags(_build_disjoint_bags(weights, 500)), 120)
        for weights in (left, right)
    ]
    estimates = (signatures[0] == signatures[1]).mean(axis=1)
    variance = similarity * (1 - similarity) / 120
    assert estimates.mean() == pytest.approx(
        similarity, abs=4 * (variance / 500) ** 0.5
    )
    assert estimates.var() == pytest.approx(variance, rel=0.25)


def test_signature_is_independent_of_batch_and_sampling_cutoff():
    counters = [{1: 1}, {2: 9, 3: 1}, dict.fromkeys(range(5000), 2)]
    batch_signatures = bag_min_hash(_build_bags(counters), 64, patience=0)
    for bag, signature in zip(counters, batch_signatures):
        assert (bag_min_hash(_build_bags([bag]), 64, patience=12) == signature).all()


def test_lsh_band_collision_rate_matches_tuned_probability():
    banding = Banding.tuned(0.8, 0.9, 40)
    assert banding == Banding(bands=6, rows=5)
    sides = [
        _build_bags(_build_disjoint_bags(w, 2000))
        for w in ([1] * 45 + [0] * 5, [0] * 5 + [1] * 45)
    ]
    keys = [
        banding.keys(min_hash(bags.elements, bags.offsets, banding.size))
        for bags in sides
    ]
    collisions = [
        bool(set(a) & set(b)) for a, b in zip(*(side.to_pylist() for side in keys))
    ]
    assert np.mean(collisions) == pytest.approx(
        banding.collision_chance(0.8), abs=0.025
    )
    with pytest.raises(ValueError, match="cannot reach"):
        Banding.tuned(0.1, 0.999, 8)


def test_query_matches_brute_force(spark, sample_dir):
    labels = brute_force.cluster_similar_texts(
        encode_utf8(read_sample_texts(sample_dir)), weighted=True
    )
    cluster_sizes = Counter(labels)
    expected = [
        (i, label, cluster_sizes[label], i != label) for i, label in enumerate(labels)
    ]
    assert [
        tuple(row.values()) for row in records(near_duplicates(spark, sample_dir))
    ] == expected


def test_handles_edge_case_rows_and_threshold_boundary(spark):
    words = generate_prose(0, 104).split()
    long_text = generate_prose(1, 150_000)
    at_threshold = " ".join(words[:84])
    below_threshold = " ".join(words[21:])
    paragraph = generate_prose(2, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *[" ".join(words), at_threshold, below_threshold, "ONE", "one two"],
        *[paragraph, " ".join([paragraph] * 9), "\n".join([paragraph] * 10)],
        *[long_text, replace_random_words(long_text, 0, 500)],
    ]
    expected = brute_force.cluster_similar_texts(encode_utf8(texts), weighted=True)
    assert expected == [0, 0, 0, 3, 4, 5, 6, 6, 8, 3, 10, 11, 12, 12, 14, 14]
    docs = create_documents_df(
        spark, [*texts, "alone", "alone"], [*range(len(texts)), None, None]
    )
    rows = records(find_near_duplicate_clusters(with_colliding_columns(docs)))
    assert [row["class_id"] for row in rows] == [*expected, None, None]
    assert [row["class_size"] for row in rows] == [*map(expected.count, expected), 2, 2]


def test_splitting_large_group_into_blocks_preserves_clusters(spark):
    rng = random.Random(4)
    template = generate_prose(3, 150)
    texts = [
        replace_random_words(template, seed, rng.randint(2, 5)) for seed in range(200)
    ]
    texts += texts[:1] * 100
    limits = TaskLimits(block_texts=4, graph_links=40)
    rows = records(
        find_near_duplicate_clusters(create_documents_df(spark, texts), limits=limits)
    )
    expected = brute_force.cluster_similar_texts(encode_utf8(texts), weighted=True)
    assert 20 < len(set(expected)) < 180
    assert [row["class_id"] for row in rows] == expected


def test_keeps_one_row_per_cluster_even_with_identical_rows(spark):
    text = generate_prose(5, 200)
    docs = create_documents_df(
        spark,
        [replace_random_words(text, 0, 1), text, text, "other", None],
        [9, 4, 4, 4, None],
    )
    deduplicated = records(drop_near_duplicates(with_colliding_columns(docs)))
    assert Counter((row["doc_id"], row["text"]) for row in deduplicated) == Counter(
        [(4, text), (4, "other"), (None, None)]
    )
    assert list(deduplicated[0]) == docs.columns


def test_task_retries_do_not_drop_or_duplicate_rows(spark):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    docs = create_documents_df(
        spark,
        [replace_random_words(generate_prose(n % 5, 200), n, 1) for n in range(20)],
    )
    rows = records(
        find_near_duplicate_clusters(docs.mapInArrow(fail_first_attempt, docs.schema))
    )
    assert [(row["class_id"], row["class_size"]) for row in rows] == [
        (n % 5, 4) for n in range(20)
    ]


def test_empty_input_returns_no_rows(spark):
    assert records(find_near_duplicate_clusters(create_documents_df(spark, []))) == []
