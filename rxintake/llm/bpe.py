"""Byte-level BPE encoding and decoding by corpus-level merge replay.

Each task splits its partition into words and applies the merges, in rank order, to all distinct
words that are not yet cached. No text is shuffled, so frequent words cannot become hot keys.
"""

from __future__ import annotations

import sys
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.llm.arrays import (
    to_binary_array,
    slice_by_bytes,
    flatten_bytes,
    find_true_runs,
)
from rxintake.llm.columns import valid_utf8_text
from rxintake.llm.merge_replay import MergeTable, read_ranks
from rxintake.llm.runtime import limit_arrow_batch_size, cache_per_worker
from rxintake.llm.word_cache import ID_TYPE, WordCache

# Pre-tokenization pattern for the 50k byte-level vocabularies. Tokens never span two matches.
WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Chunk size in bytes. Data takes far more memory once split into separate words or tokens.
_SPLIT_BYTES = 1 << 18

_PRIVATE_USE = "\ue000"

BatchFunction = Callable[[pa.Array], pa.Array]


def encode(docs: DataFrame, ranks_path: str, pattern: str = WORD_PATTERN) -> DataFrame:
    """Tokenize the text, adding ``ids`` (packed little-endian uint32 token IDs) and ``n_tokens``.

    ``ranks_path`` is a rank file on the submitting machine. There are no special tokens. Null or
    empty text produces no IDs, and texts and words may be any length. Identical pairs in a word
    merge leftmost first. Rows are encoded independently, so duplicate rows get the same IDs.
    """
    encode_texts = _build_encoder(docs.sparkSession, read_ranks(ranks_path), pattern)
    return _with_token_count(
        docs.withColumn("ids", F.arrow_udf(encode_texts, "binary")(valid_utf8_text()))
    )


def decode(df: DataFrame, ranks_path: str) -> DataFrame:
    """Decode ``ids`` into a binary ``decoded`` column, which may end mid-character.

    Null ``ids`` are treated as empty. A row with an out-of-vocabulary or truncated ID decodes
    to null.
    """
    decode_udf = F.arrow_udf(
        _build_decoder(df.sparkSession, read_ranks(ranks_path)), "binary"
    )
    ids = F.coalesce("ids", F.lit(b""))
    is_aligned = F.length(ids) % ID_TYPE.itemsize == 0
    decoded = decode_udf(F.when(is_aligned, ids).otherwise(F.lit(b"")))
    return df.withColumn("decoded", F.when(is_aligned, decoded))


def round_trip(
    docs: DataFrame, ranks_path: str, pattern: str = WORD_PATTERN
) -> DataFrame:
    """Combine :func:`encode` and :func:`decode`, using one Python worker per task instead of two."""
    spark = docs.sparkSession
    ranks = read_ranks(ranks_path)
    encode_texts = _build_encoder(spark, ranks, pattern)
    decode_ids = _build_decoder(spark, ranks)

    @F.arrow_udf("ids binary, decoded binary")
    def encode_and_decode(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts)
        return pa.StructArray.from_arrays([ids, decode_ids(ids)], ["ids", "decoded"])

    result = encode_and_decode(valid_utf8_text())
    return _with_token_count(
        docs.withColumns({"ids": result["ids"], "decoded": result["decoded"]})
    )


def _with_token_count(df: DataFrame) -> DataFrame:
    return df.withColumn("n_tokens", (F.length("ids") / ID_TYPE.itemsize).cast("long"))


def _build_encoder(
    spark: SparkSession, ranks: dict[bytes, int], pattern: str
) -> BatchFunction:
    limit_arrow_batch_size(spark)
    get_word_cache = cache_per_worker(
        spark,
        lambda worker_ranks: WordCache(MergeTable(worker_ranks).encode_words),
        ranks,
    )
    newer_char_class = _newer_unicode_char_class()

    def encode_texts(texts: pa.Array) -> pa.Array:
        word_chunks = [
            _words(texts[chunk], pattern, newer_char_class)
            for chunk in slice_by_bytes(texts, _SPLIT_BYTES)
        ]
        return get_word_cache().encode(pa.concat_arrays(word_chunks))

    return encode_texts


def _build_decoder(spark: SparkSession, ranks: dict[bytes, int]) -> BatchFunction:
    limit_arrow_batch_size(spark)
    get_vocab = cache_per_worker(spark, _tokens_by_id, ranks)

    def decode_chunk(packed_ids: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(packed_ids)
        offsets //= ID_TYPE.itemsize
        tokens = get_vocab().take(np.minimum(data.view(ID_TYPE), len(get_vocab()) - 1))
        token_bytes, token_offsets = flatten_bytes(tokens)
        unknown_indices = np.flatnonzero(
            tokens.is_null().to_numpy(zero_copy_only=False)
        )
        has_unknown_id = np.diff(np.searchsorted(unknown_indices, offsets)) > 0
        decoded = to_binary_array(token_bytes, token_offsets[offsets])
        return decoded.take(pa.array(np.arange(len(packed_ids)), mask=has_unknown_id))

    def decode_ids(packed_ids: pa.Array) -> pa.Array:
        chunks = slice_by_bytes(packed_ids, _SPLIT_BYTES)
        return pa.concat_arrays([decode_chunk(packed_ids[chunk]) for chunk in chunks])

    return decode_ids


def _words(texts: pa.Array, pattern: str, newer_char_class: str) -> pa.ListArray:
    word_regex = regex.compile(pattern)
    words = [word_regex.findall(text, concurrent=False) for text in texts.to_pylist()]
    for row_index in np.flatnonzero(pc.match_substring_regex(texts, newer_char_class)):
        text = texts[row_index].as_py()
        matches = word_regex.finditer(regex.sub(newer_char_class, _PRIVATE_USE, text))
        words[row_index] = [text[match.start() : match.end()] for match in matches]
    return pa.array(words, pa.list_(pa.string()))


@cache
def _newer_unicode_char_class() -> str:
    """Build a character class of letters and digits found only in ``regex``'s newer Unicode tables.

    Arrow uses the same Unicode version as tiktoken, which splits these characters as symbols.
    """
    all_chars = (
        np.arange(sys.maxunicode + 1, dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "ignore")
    )
    alnums = pa.array(regex.findall(r"[\p{L}\p{N}]", all_chars))
    is_new = np.zeros(sys.maxunicode + 1, bool)
    is_new[
        list(map(ord, alnums.filter(pc.invert(pc.utf8_is_alnum(alnums))).to_pylist()))
    ] = True
    char_ranges = [
        f"{chr(start)}-{chr(stop - 1)}" for start, stop in zip(*find_true_runs(is_new))
    ]
    return f"[{_PRIVATE_USE}{''.join(char_ranges)}]"


def _tokens_by_id(ranks: dict[bytes, int]) -> pa.Array:
    """Return token bytes indexed by ID, with nulls for unused IDs and one trailing null sentinel."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 2)], pa.binary())
