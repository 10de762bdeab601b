"""Row-level column expressions that compute counts and histograms for a text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rxintake.llm.columns import bind

BASE_MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOLS = r"#*$%&|<>"
_REPEAT_WINDOW = 8

# Lowercase and caseless letters, which together with whitespace make up most prose.
_PLAIN = r"a-z\p{Ll}\p{Lo}\p{Lm}\p{M}"

# Uppercase letters, digits and prose punctuation. All other characters form one additional class.
_MARKED_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{N}",
    r""".,;:!?'"()\p{Pd}\p{Pi}\p{Pf}¡¿。、，！？""",
)
N_CHARACTER_CLASSES = len(_MARKED_CLASSES) + 3


def extract_words(text: Column) -> Column:
    """Split the text into words on ASCII whitespace."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def compute_measures(text: Column, common_words: Column) -> Column:
    """Return a struct with the following counts.

    - ``n_words`` and ``word_chars``: words, and code points within words
    - ``n_symbols``: characters in ``#*$%&|<>``
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line
    - ``n_repeat_words``: words covered by 8-grams that occur at least twice in the text
    - ``characters``: whitespace, lowercase or caseless letters, uppercase, digits, punctuation
      and all others
    - ``common_words``: out-of-vocabulary words, then each given word; null if none are given
    """

    def build_struct(words: Column, non_plain: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        base_counts = [
            F.size(words),
            word_chars,
            _count_chars(_SYMBOLS, non_plain),
            _count_duplicate_lines(text),
            _count_words_in_repeats(words),
        ]
        return F.struct(
            *[
                count.cast("long").alias(name)
                for name, count in zip(BASE_MEASURES, base_counts)
            ],
            bind(word_chars, lambda n: _character_counts(text, n, non_plain)).alias(
                "characters"
            ),
            _word_counts(words, common_words).alias("common_words"),
        )

    non_plain = F.regexp_replace(text, f"[{_WHITESPACE_CHARS}{_PLAIN}]+", "")
    return bind(
        extract_words(text),
        lambda words: bind(non_plain, lambda chars: build_struct(words, chars)),
    )


def _count_chars(char_class: str, text: Column) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _character_counts(text: Column, word_chars: Column, non_plain: Column) -> Column:
    other_chars = F.regexp_replace(non_plain, f"[{''.join(_MARKED_CLASSES)}]+", "")
    return F.array(
        F.length(text) - word_chars,
        word_chars - F.length(non_plain),
        *[_count_chars(char_class, non_plain) for char_class in _MARKED_CLASSES],
        F.length(other_chars),
    )


def _word_counts(words: Column, common_words: Column) -> Column:
    def build_histogram(matches: Column) -> Column:
        counts = F.transform(
            common_words, lambda w: F.size(matches) - F.size(F.array_remove(matches, w))
        )
        return F.array_prepend(counts, F.size(words) - F.size(matches))

    def filter_to_vocab(vocab: Column, limit: Column) -> Column:
        return F.filter(
            words, lambda w: (F.octet_length(w) <= limit) & F.array_contains(vocab, w)
        )

    max_bytes = F.array_max(
        F.transform(common_words, lambda word: F.octet_length(word))
    )
    matches = bind(
        common_words,
        lambda vocab: bind(max_bytes, lambda limit: filter_to_vocab(vocab, limit)),
    )
    return bind(matches, build_histogram)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return bind(
        non_blank, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def _count_words_in_repeats(words: Column) -> Column:
    def count_repeated_words(windows: Column) -> Column:
        has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
        indexed = F.transform(
            windows, lambda key, i: F.struct(key.alias("key"), i.alias("at"))
        )
        starts = bind(F.sort_array(indexed), _repeated_positions)
        return F.when(
            has_repeats, bind(F.sort_array(starts), _count_covered_words)
        ).otherwise(0)

    return bind(_hash_windows(words, _REPEAT_WINDOW), count_repeated_words)


def _hash_windows(words: Column, width: int) -> Column:
    """Compute each window's 64-bit hash from its two halves. ``width`` must be a power of two."""
    if width == 1:
        return words
    half = width // 2

    def combine_halves(keys: Column) -> Column:
        second_halves = F.slice(keys, half + 1, F.size(keys))
        return F.transform(second_halves, lambda second, i: F.xxhash64(keys[i], second))

    return bind(_hash_windows(words, half), combine_halves)


def _repeated_positions(ordered: Column) -> Column:
    def has_adjacent_duplicate(window: Column, index: Column) -> Column:
        prev_window = F.get(ordered, index - 1)
        next_window = F.get(ordered, index + 1)
        return (window["key"] == prev_window["key"]) | (
            window["key"] == next_window["key"]
        )

    return F.filter(ordered, has_adjacent_duplicate)["at"]


def _count_covered_words(starts: Column) -> Column:
    def count_newly_covered(start: Column, index: Column) -> Column:
        return F.least(start - F.get(starts, index - 1), F.lit(_REPEAT_WINDOW))

    return F.aggregate(
        F.transform(starts, count_newly_covered), F.lit(0), lambda acc, n: acc + n
    )
