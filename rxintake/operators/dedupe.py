"""Deterministic deduplication.

Rows are selected by aggregation rather than a window to handle skew: with partial aggregation,
even a hot key that holds a third of all rows shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.message import ARRIVAL_ORDER, DISPENSATION_KEY
from rxintake.names import quoted, unique_names

# Maximum number of 64-bit words in a key filter, regardless of the number of keys.
_FILTER_WORDS = 1 << 22


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row by ``order`` for each key. Null keys compare equal."""
    return _select_row_per_key(rows, key, order, F.min_by)


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row by ``order`` for each key. Null keys compare equal."""
    return _select_row_per_key(rows, key, order, F.max_by)


def deduplicate_dispensations(
    dispensations: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep the earliest arrival of each dispensation within each ``group_cols`` group."""
    return first_per_key(dispensations, [*group_cols, *DISPENSATION_KEY], ARRIVAL_ORDER)


def deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep the first envelope of each message, so that resent messages count once."""
    return first_per_key(messages, ["messageID"], ["envelope_id"])


def null_safe_anti_join(
    rows: DataFrame, known: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``known``, using null-safe equality."""
    join_condition = [
        F.col(quoted("rows", name)).eqNullSafe(F.col(quoted("known", name)))
        for name in key
    ]
    return rows.alias("rows").join(known.alias("known"), join_condition, "left_anti")


def prefilter_by_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all ``stored`` rows whose key is in ``incoming``, plus a few false positives.

    Null keys compare equal. The incoming keys set bits in a bounded-size filter that is broadcast
    to the scan, so a downstream join shuffles only the relevant rows instead of the full history.
    """
    return split_by_filter(stored, build_key_filter(incoming, key), key)[0]


def build_key_filter(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a bounded-size, single-hash Bloom filter over the keys in ``rows``."""
    return _build_hash_filter(rows, _hash_key(key))


def build_duplicate_key_filter(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Build a filter of duplicate keys (see :func:`build_key_filter`). Only hashes are shuffled."""
    duplicate_hashes = (
        rows.groupBy(_hash_key(key).alias("code")).count().where("count > 1")
    )
    return _build_hash_filter(duplicate_hashes, F.col("code"))


def split_by_filter(
    rows: DataFrame, key_filter: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that match the filter and the rest. Rows sharing a key stay together.

    Neither side is shuffled. The filter allows false positives, so an exact check must follow.
    """
    word_col, bits_col = unique_names(["word", "bits"], rows.columns)
    word_index, bit_mask = _filter_bit_position(_hash_key(key))
    is_set = (F.col(word_col) == word_index) & (
        F.col(bits_col).bitwiseAND(bit_mask) != 0
    )
    key_filter = F.broadcast(key_filter.toDF(word_col, bits_col))
    return rows.join(key_filter, is_set, "left_semi"), rows.join(
        key_filter, is_set, "left_anti"
    )


def _hash_key(key: Sequence[str]) -> Column:
    return F.xxhash64(*map(quoted, key))


def _filter_bit_position(code: Column) -> tuple[Column, Column]:
    word_index = F.pmod(F.shiftright(code, 6), F.lit(_FILTER_WORDS))
    bit_mask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), code.bitwiseAND(63).cast("int")
    )
    return word_index, bit_mask


def _build_hash_filter(rows: DataFrame, code: Column) -> DataFrame:
    word_index, bit_mask = _filter_bit_position(code)
    return rows.groupBy(word_index.alias("word")).agg(F.bit_or(bit_mask).alias("bits"))


def _select_row_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[Column | str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    non_key_struct = F.struct(
        *[quoted(name) for name in rows.columns if name not in key]
    )
    deduplicated = rows.groupBy(*key).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("winner")
    )
    return deduplicated.select(*key, "winner.*")
