"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names of the operators' internal columns, plus some names that require quoting.
COLLIDING_COLUMN_NAMES = """
    doc_key TEXT_KEY bytes start end found computed measured language number node rank root band
    spans first copies salt winner prefix digest shard block group words a.b `tick
""".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "naïve café 💊 東京 \u00a0\u2028 e\u0301 \x00\x1c\x85 İstanbul ΣΊΣΥΦΟΣ",
    "it's  they'll\n\n  don't   stop 12345 !!! <|endoftext|> \n",
]

_FUNCTION_WORDS = "the of and to a in is that it for was on with be as by".split()
_SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate a single line of random sentences from function words and pseudowords."""
    rng, words = random.Random(seed), []
    for _ in range(n_words):
        if rng.random() < 0.3:
            (word,) = rng.choices(_FUNCTION_WORDS, [1 / rank for rank in range(1, 17)])
        else:
            word = "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 4)))
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(f"{word}." if rng.random() < 0.08 else word)
    return " ".join(words)


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with newly generated ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Create a DataFrame of documents tagged as English, numbered from 0 unless ``ids`` is given."""
    rows = [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "n_chars": text and len(text) or None,
        }
        for doc_id, text in zip(range(len(texts)) if ids is None else ids, texts)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENT_SCHEMA))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add each column in ``COLLIDING_COLUMN_NAMES``, using its name as a literal value."""
    return df.select("*", *[F.lit(name).alias(name) for name in COLLIDING_COLUMN_NAMES])


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, sorted by ``doc_id`` (nulls last) if present.

    If the colliding columns were added, assert that they are unchanged and drop them.
    """
    rows = df.toArrow().to_pylist()
    if COLLIDING_COLUMN_NAMES[-1] in df.columns:
        assert all(
            [row.pop(name) for name in COLLIDING_COLUMN_NAMES] == COLLIDING_COLUMN_NAMES
            for row in rows
        )
    return sorted(
        rows, key=lambda row: (row.get("doc_id") is None, row.get("doc_id") or 0)
    )


def read_sample_texts(data_dir: str) -> list[str]:
    """Read document texts in ``doc_id`` order. IDs must be consecutive, starting at 0."""
    table = pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id")
    assert table["doc_id"].to_pylist() == list(range(len(table)))
    return [text or "" for text in table["text"].to_pylist()]


def encode_utf8(texts: Iterable[str | None]) -> list[bytes]:
    return [(text or "").encode() for text in texts]


def get_removed_spans(row: dict) -> list[tuple[int, int]]:
    return [(span["start"], span["end"]) for span in row["removed_spans"]]
