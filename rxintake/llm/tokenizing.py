"""Encode text as token ids using a word-level vocabulary from the ``tokenizers`` library."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from rxintake.llm.arrays import to_binary_array, slice_by_bytes, sizes_to_offsets
from rxintake.llm.columns import valid_utf8_text
from rxintake.llm.runtime import limit_arrow_batch_size, cache_per_worker
from rxintake.llm.word_cache import ID_TYPE, WordCache

_CALL_BYTES = 1 << 12


def tokenize(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """Add an ``ids`` column of token ids followed by ``end_id``, as little-endian 32-bit integers.

    ``tokenizer_path`` is read on the driver. The tokenizer must discard whitespace, so that each
    distinct word only needs to be tokenized once. Null or empty text yields only ``end_id``.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not _drops_white_space(Tokenizer.from_str(tokenizer_json)):
        raise ValueError(
            f"{tokenizer_path} encodes white space; use rxintake.llm.bpe for that"
        )
    get_cache = cache_per_worker(
        docs.sparkSession,
        lambda json_str: WordCache(
            partial(_encode_words, Tokenizer.from_str(json_str))
        ),
        tokenizer_json,
    )

    @F.arrow_udf("binary")
    def encode_texts(texts: pa.Array) -> pa.Array:
        return get_cache().encode(pc.ascii_split_whitespace(texts))

    limit_arrow_batch_size(docs.sparkSession)
    end_token = F.lit(np.array(end_id, ID_TYPE).tobytes())
    return docs.withColumn("ids", F.concat(encode_texts(valid_utf8_text()), end_token))


def _drops_white_space(tokenizer: Tokenizer) -> bool:
    probe = " Two  words,\n\tand 3 more. "
    full_text_ids, *per_word_ids = [
        tokenizer.encode(text, add_special_tokens=False).ids
        for text in [probe, *probe.split()]
    ]
    return full_text_ids == [token_id for ids in per_word_ids for token_id in ids]


def _encode_words(tokenizer: Tokenizer, words: pa.Array) -> pa.Array:
    ids, counts = [], []
    for batch_slice in slice_by_bytes(words, _CALL_BYTES):
        batch = words[batch_slice].to_pylist()
        encoding = tokenizer.encode(
            batch, is_pretokenized=True, add_special_tokens=False
        )
        ids.append(np.array(encoding.ids, ID_TYPE))
        counts.append(
            np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
        )
    return to_binary_array(
        np.concatenate(ids), sizes_to_offsets(np.concatenate(counts))
    )
