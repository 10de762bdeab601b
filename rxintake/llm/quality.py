"""Quality filtering by distribution divergence, using only built-in Spark functions.

A document's character class and common word histograms are compared with its language's baseline
by Jensen-Shannon distance. Baselines are computed from the corpus itself. Each distinct text has
equal weight, so neither heavy duplication nor one huge document can skew them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxintake.llm.columns import (
    bind,
    unique_column_name,
    text_or_empty,
    with_derived_columns,
)
from rxintake.llm.runtime import staged_steps
from rxintake.llm.text_measures import (
    BASE_MEASURES,
    N_CHARACTER_CLASSES,
    compute_measures,
    extract_words,
)
from rxintake.names import quoted
from rxintake.storage import stage


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for rejecting a document.

    The base rules require ``min_words`` words, with at most ``max_repeat_percent`` in repeated
    windows. A histogram is checked only for texts of at least ``min_*_words`` words, and fails
    above its ``max_*_distance``. That threshold is relaxed for short texts by ``noise_allowance``
    times the divergence expected from sampling noise. A language needs ``min_reference_texts``
    distinct texts to have a baseline. Its common words are the ``n_common_words`` with the highest
    document frequency among words of up to ``common_word_length`` letters.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    min_character_words: int = 40
    min_common_words: int = 80
    max_character_distance: float = 0.19
    max_word_distance: float = 0.2
    noise_allowance: float = 3.0
    min_reference_texts: int = 10
    n_common_words: int = 16
    common_word_length: int = 4


def assess_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """Apply the quality rules to documents with ``text`` and ``lang`` columns.

    Returns the ``carry`` columns (default: all) plus these, overwriting any of the same name:

    - ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words``; see
      :func:`rxintake.llm.text_measures.compute_measures`
    - ``base_failed``, which is true for a null or empty text, and ``kept``
    - ``character_distance`` and ``word_distance``, from 0 to 1. They are null, and do not affect
      ``kept``, if the text is too short or its language has no baseline.

    Documents without a language are compared with each other, by characters only. Duplicate rows
    get the same result, and ties between common words are broken by code point order. Texts may be
    of any length. They are scanned twice and never shuffled.
    """
    metrics_col = unique_column_name(docs, "measured")
    passthrough_cols = [
        quoted(column) for column in (docs.columns if carry is None else carry)
    ]
    with staged_steps(docs, "quality") as step:
        vocabulary = step(common_words(docs, rules))
        docs_with_vocab, language_vocab = _join_language_stats(
            docs, _language(), vocabulary
        )
        metrics_struct = F.struct(
            _language().alias("lang"),
            F.xxhash64(text_or_empty()).alias("text_key"),
            compute_measures(text_or_empty(), language_vocab["words"]).alias("counts"),
        )
        metrics = stage(
            docs_with_vocab.select(*passthrough_cols, metrics_struct.alias(metrics_col))
        )
        baselines = stage(
            _compute_language_baselines(metrics.select(f"{metrics_col}.*"), rules)
        )

    joined, baseline = _join_language_stats(
        metrics, F.col(metrics_col)["lang"], baselines
    )
    quality_cols = _build_quality_columns(F.col(metrics_col)["counts"], baseline, rules)
    scored = with_derived_columns(
        joined,
        F.struct(*[value.alias(column) for column, value in quality_cols.items()]),
        lambda computed: {column: computed[column] for column in quality_cols},
    )
    return scored.drop(*joined.columns[len(passthrough_cols) :])


def common_words(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the most common ``words`` for each ``lang``, by document frequency in the corpus."""
    doc_words = docs.where(_language() != "").select(
        _language().alias("lang"),
        F.explode(F.array_distinct(extract_words(text_or_empty()))).alias("word"),
    )
    is_short = F.length("word") <= rules.common_word_length
    doc_frequencies = doc_words.where(is_short).groupBy("lang", "word").count()
    is_alphabetic = F.col("word").rlike(r"^[\p{L}\p{M}]+\z")
    rank_window = Window.partitionBy("lang").orderBy(
        is_alphabetic.desc(), F.desc("count"), "word"
    )
    ranked = doc_frequencies.withColumn("rank", F.row_number().over(rank_window))
    top_words_by_lang = ranked.where(F.col("rank") <= rules.n_common_words).groupBy(
        "lang"
    )
    words = F.collect_list(F.when(is_alphabetic, F.col("word")))
    return top_words_by_lang.agg(F.sort_array(words).alias("words"))


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the Jensen-Shannon distance (0 to 1) between two histograms over the same bins."""

    def divergence(p: Column, q: Column) -> Column:
        mixture = (p + q) / 2
        return (
            sum(F.when(x > 0, x * F.log2(x / mixture)).otherwise(0.0) for x in (p, q))
            / 2
        )

    return F.sqrt(
        F.abs(
            _array_sum(
                F.zip_with(_to_proportions(left), _to_proportions(right), divergence)
            )
        )
    )


def _compute_language_baselines(metrics: DataFrame, rules: QualityRules) -> DataFrame:
    """Compute each language's median character and mean word proportions over distinct texts."""
    counts = F.col("counts")
    valid_texts = metrics.where(~_fails_base_rules(counts, rules)).select(
        "lang", "text_key", "counts.characters", "counts.common_words"
    )
    proportions = valid_texts.distinct().select(
        "lang",
        _to_proportions(F.col("characters")).alias("characters"),
        _to_proportions(F.col("common_words")).alias("common_words"),
    )
    # Rounding reduces cardinality, so the exact median needs little memory.
    char_medians = [
        F.median(F.round(F.get("characters", i), 3)) for i in range(N_CHARACTER_CLASSES)
    ]
    word_means = [
        F.round(F.avg(F.get("common_words", i)), 6)
        for i in range(rules.n_common_words + 1)
    ]
    baselines = proportions.groupBy("lang").agg(
        F.count("*").alias("n_texts"),
        F.array(*char_medians).alias("characters"),
        F.array_compact(F.array(*word_means)).alias("common_words"),
    )
    return baselines.where(F.col("n_texts") >= rules.min_reference_texts)


def _build_quality_columns(
    counts: Column, baseline: Column, rules: QualityRules
) -> dict[str, Column]:
    def compare_to_baseline(
        field: str, min_words: int, threshold: float
    ) -> tuple[Column, Column]:
        observed = counts[field]
        is_long_enough = counts["n_words"] >= min_words
        distance = F.when(
            is_long_enough, jensen_shannon_distance(observed, baseline[field])
        )
        sampling_noise = F.try_divide(
            F.size(observed) - 1, 8 * math.log(2) * _array_sum(observed)
        )
        is_outlier = distance > F.sqrt(
            threshold**2 + rules.noise_allowance * sampling_noise
        )
        return distance, F.coalesce(is_outlier, F.lit(False))

    character_distance, is_character_outlier = compare_to_baseline(
        "characters", rules.min_character_words, rules.max_character_distance
    )
    word_distance, is_word_outlier = compare_to_baseline(
        "common_words", rules.min_common_words, rules.max_word_distance
    )
    base_failed = _fails_base_rules(counts, rules)
    return {
        **{measure: counts[measure] for measure in BASE_MEASURES},
        "base_failed": base_failed,
        "kept": ~(base_failed | is_character_outlier | is_word_outlier),
        "character_distance": character_distance,
        "word_distance": word_distance,
    }


def _fails_base_rules(counts: Column, rules: QualityRules) -> Column:
    is_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    return (counts["n_words"] < rules.min_words) | is_repetitive


def _language() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit(""))


def _join_language_stats(
    df: DataFrame, language: Column, stats: DataFrame
) -> tuple[DataFrame, Column]:
    """Left join a staged table with one row per language. Spark broadcasts it if it is small."""
    stats_col = unique_column_name(df, "language")
    nested_stats = stats.select(F.struct("*").alias(stats_col))
    return df.join(nested_stats, language == F.col(stats_col)["lang"], "left"), F.col(
        stats_col
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _to_proportions(counts: Column) -> Column:
    return bind(
        _array_sum(counts),
        lambda total: F.transform(counts, lambda n: F.try_divide(n, total)),
    )
