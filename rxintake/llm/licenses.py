"""Licence recognition by sentence rules (German, Manabe and Inoue, 2010).

Legal sentences are normalised and mapped to identifiers, and the document's sequence of
identifiers is matched against ordered rules. An unknown legal sentence within a licence text
breaks the sequence, so a licence with an added clause is not taken for the original. All of it
happens within the row, in built-in functions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.functions.constants import struct_array_literal
from rxintake.llm.columns import bind, text_or_empty, with_derived_columns
from rxintake.llm.license_catalog import COMMON_LICENSES, LicenseCatalog

UNKNOWN = "unknown"

# A sentence may run over several lines, but not over one that holds only comment marks.
# The full stop in "v. 2.0" ends none.
_SENTENCE_END = r"[.!?](?<!\bv\.)(?<!\bver\.)\s|\n[ \t\r#*/;-]*+\n"
_NON_WORD_PATTERN = r"(?<!\d)\.|\.(?!\d)|[^\p{L}\p{N}.]+"
_PLUS_AFTER_VERSION = r"(?<=[-v.]\d)\+"


def scan_licenses(
    docs: DataFrame, catalog: LicenseCatalog = COMMON_LICENSES
) -> DataFrame:
    """Add ``license_sentences`` and ``licenses``.

    ``license_sentences`` has the identifiers of the legal sentences in order, with ``unknown`` for
    those not in the catalog. ``licenses`` has each recognised licence once, in the order of first
    mention, and all of those between which a notice offers a choice. Both are empty for a null or
    empty text. Texts may be of any length, and rows are independent of each other.
    """
    return with_derived_columns(
        docs,
        bind(F.lower(text_or_empty()), lambda text: _sentence_ids(text, catalog)),
        lambda ids: {
            "license_sentences": ids,
            "licenses": _match_licenses(ids, catalog.rules),
        },
    )


def _sentence_ids(text: Column, catalog: LicenseCatalog) -> Column:
    def is_legal(passage: Column) -> Column:
        return reduce(or_, [passage.contains(cue) for cue in catalog.cues])

    def identifiers(sentence: Column) -> Column:
        """All known sentences within this one, since notices often lack their full stops."""
        places = [
            F.struct(
                F.regexp_instr(sentence, F.lit(pattern)).alias("at"),
                F.lit(name).alias("id"),
            )
            for name, pattern in catalog.sentences.items()
        ]
        known = F.sort_array(F.filter(F.array(*places), lambda place: place["at"] > 0))[
            "id"
        ]
        return bind(
            known, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit([UNKNOWN]))
        )

    legal = F.when(is_legal(text), F.filter(F.split(text, _SENTENCE_END), is_legal))
    normalised = F.transform(
        legal, lambda sentence: _normalise_sentence(sentence, catalog.rewordings)
    )
    return F.coalesce(F.flatten(F.transform(normalised, identifiers)), F.array())


def _normalise_sentence(
    sentence: Column, rewordings: Sequence[tuple[str, str]]
) -> Column:
    spelled_out = F.regexp_replace(sentence, _PLUS_AFTER_VERSION, " or later")
    words = F.array_remove(F.split(spelled_out, _NON_WORD_PATTERN), "")
    sentence = F.replace(F.array_join(words, " "), F.lit("licence"), F.lit("license"))
    for pattern, replacement in rewordings:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_licenses(ids: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Write the identifiers as ``<a><b>``, and let each rule turn its sequence into ``[name]``."""
    rewrites = struct_array_literal(
        (_build_rewrite_rule(name, sequence.split()) for name, sequence in rules),
        "needed string, pattern string, replacement string",
    )

    def apply(written: Column, rule: Column) -> Column:
        rewritten = F.regexp_replace(written, rule["pattern"], rule["replacement"])
        return F.when(written.contains(rule["needed"]), rewritten).otherwise(written)

    written = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    names = F.regexp_extract_all(
        F.aggregate(rewrites, written, apply), F.lit(r"\[(.*?)\]")
    )
    return F.when(F.size(ids) > 0, F.array_distinct(names)).otherwise(F.array())


def _build_rewrite_rule(name: str, steps: Sequence[str]) -> dict[str, str]:
    required = [step for step in steps if not step.endswith("?")]
    if not required:
        raise ValueError(f"the rule for {name} requires no sentence")
    pattern = "".join(
        f"(?:<{re.escape(step.rstrip('?'))}>){'' if step in required else '?'}"
        for step in steps
    )
    return {
        "needed": f"<{required[0]}>",
        "pattern": pattern,
        "replacement": f"[{name}]",
    }
