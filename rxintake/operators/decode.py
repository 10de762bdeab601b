"""Decode an envelope's base64 payload and extract the message text and version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.execution import evaluate_once
from rxintake.functions.text import (
    NAMESPACE_PREFIXES,
    WHITESPACE,
    extract_tag_value,
    strip_namespace_prefixes,
)

PAYLOAD = "smc"
TEXT = "smc_decoded"
VERSION = "smcversionpre"

_BYTES_PER_BASE64_CHAR = 0.75


def decode(envelopes: DataFrame) -> DataFrame:
    """Add ``smc_decoded``, ``n_prefixes`` and ``smcversionpre`` to envelopes.

    The payload is decoded from base64 to UTF-8 text and stripped of namespace prefixes, which
    ``n_prefixes`` counts. The version is empty if the text has none. All three columns are null
    if the payload is null, blank or invalid base64.
    """
    payload = F.col(PAYLOAD)
    payload_bytes = F.col("payload_octets")
    prefixed_text = F.col("prefixed_text")
    text = F.col(TEXT)
    utf8_text = F.when(
        _is_base64_text(payload, payload_bytes),
        F.make_valid_utf8(payload_bytes.cast("string")),
    )
    decoded_envelopes = (
        envelopes.withColumn("payload_octets", _decode_base64(payload))
        .withColumn("prefixed_text", utf8_text)
        .withColumn(TEXT, strip_namespace_prefixes(prefixed_text))
    )
    n_bytes_removed = F.octet_length(prefixed_text) - F.octet_length(text)
    output_columns = {
        TEXT: text,
        "n_prefixes": (n_bytes_removed / len(NAMESPACE_PREFIXES[0])).cast("int"),
        VERSION: F.coalesce(
            extract_tag_value(text, "version"), F.when(text.isNotNull(), "")
        ),
    }
    return evaluate_once(decoded_envelopes, **output_columns).drop(
        "payload_octets", "prefixed_text"
    )


def _decode_base64(payload: Column) -> Column:
    """Decode base64, retrying without whitespace because Spark rejects it inside the padding."""
    base64 = F.lit("base64")
    stripped_payload = F.regexp_replace(payload, f"[{WHITESPACE}]", "")
    return F.coalesce(
        F.try_to_binary(payload, base64), F.try_to_binary(stripped_payload, base64)
    )


def _is_base64_text(payload: Column, payload_bytes: Column) -> Column:
    """Check that the payload is valid, non-empty base64.

    Spark's decoder also skips Unicode spaces, which base64 doesn't allow. Searching for them is
    slow, and unnecessary if the lengths show that nothing was skipped.
    """
    n_padding = (
        F.when(payload.endswith("=="), 2).when(payload.endswith("="), 1).otherwise(0)
    )
    n_bytes = F.octet_length(payload_bytes)
    has_expected_length = F.octet_length(payload) - n_padding == F.ceil(
        n_bytes / _BYTES_PER_BASE64_CHAR
    )
    has_only_valid_chars = ~payload.rlike(f"[^A-Za-z0-9+/={WHITESPACE}]")
    return (n_bytes > 0) & (has_expected_length | has_only_valid_chars)
