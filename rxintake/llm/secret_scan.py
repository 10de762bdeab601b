"""Detect and redact secrets using fixed regex patterns and a zstandard-based novelty score.

Names, paths and placeholders compress well because their substrings also occur in ordinary code,
the surrounding text or the document's other identifiers. A randomly generated secret adds nearly
its full length to the compressed size. Strings in a sensitive context are reported when their
novelty (added compressed bytes per character) reaches a threshold.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxintake.llm.columns import valid_utf8_text, with_derived_columns
from rxintake.llm.runtime import limit_arrow_batch_size

NOVEL = "novel"

# Maps each kind to (regex, capture group, minimum length of that group).
_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
}
KINDS = (*_PATTERNS, NOVEL)

_SENSITIVE = (
    r"(?i:passw|passphrase|pwd|secret|token|credential|bearer|authoriz|\bauth\b"
    r"|(?:api|access|private|signing|encryption|account|license)[_ -]?key|\bkey\b|_key)"
)

# Contexts recognized by their syntax. Group 1 captures a URL password or a private key body. The
# body may follow a few headers, contain JSON-escaped line breaks, or be truncated.
_URL_PASSWORD = r"://[^\s/:@]*:([^\s/@]+)@"
_KEY_TITLE = r"PRIVATE KEY(?: BLOCK)?-----"
_BREAK = r"(?:\s|\\[rn])++"
_FULL_LINE = r"[A-Za-z0-9+/=]{40,}+"
_KEY_BODY = (
    rf"{_KEY_TITLE}{_BREAK}(?:[A-Za-z-]++: [^\n\\]{{0,200}}+{_BREAK}){{0,16}}+"
    rf"({_FULL_LINE}(?:{_BREAK}{_FULL_LINE})*+"
    rf"(?:(?:{_BREAK}[A-Za-z0-9+/=]++){{1,2}}(?={_BREAK}-----END))?)"
)

# Matches a sensitive name and any assignment syntax up to its value, which may be on the next line
# (as in YAML) or inside an XML element. The operator is optional so each name is scanned only once.
_ASSIGNMENT = (
    rf"{_SENSITIVE}[\w.-]*+"
    r"""(?P<sign>["']?\]?(?:: *+\w++(?= +=))?[ \t]*+(?::=|=>|[:=]|(?<=\w)>)[ \t]*+"""
    r"(?:(?:[|>][+-]?|[(\\])?[ \t]*+\r?\n[ \t]*+(?:- +)?)?)?"
)
_QUOTED = r"""[(\[{]{0,2}[bru]?(["'`])(?P<value>(?:\\.|(?!\1).)*+)\1(?!\w)"""
_UNQUOTED = r"(?:(?!</[\w:.-]++>)\S)++"

# If a value has no inner punctuation, treat outer punctuation as part of the surrounding text.
_ENCLOSED = re.compile(
    r"""["'`(\[{<]*+([\w+/=-]++(?:\.[\w+/=-]++)*+)["'`)\]}>.,;:]*+"""
)

# Prefilter matching every text that could have a finding. Arrow evaluates it in one linear pass.
_ANY_FINDING = f"{_SENSITIVE}|{_URL_PASSWORD}|{_KEY_TITLE}|AKIA|[0-9a-f]{{32}}"

# Long strings are scored in chunks of at least this length. Otherwise the compressor would learn a
# long key's alphabet, giving it a lower novelty score than an equally random password.
_PIECE_LENGTH = 64

# Matches words within an identifier. Shorter words occur too often by chance in random strings.
_WORD = re.compile(r"[A-Za-z][a-z]{3,}")

# Signs that a string is not a plain word: a digit, a lower-to-uppercase transition, or a symbol.
_NON_WORD_HINTS = re.compile(r"[0-9]|[a-z][A-Z]|[#$%&*@^~]|[!?]\S")

# Common words in the identifiers, paths and placeholders of code and configuration files.
IDENTIFIER_WORDS = tuple("""
    access account address admin application authentication authorization bearer buffer builder
    cache callback certificate change changeme client cluster command config configuration connect
    connection content context controller create credential credentials current database default
    delete development directory dummy encrypted encryption endpoint environment error example
    exception expired factory fetch field file filter format from function generate handler header
    here hidden identifier identity index insert instance internal invalid length local localhost
    manager message method module name none null number object options parameter password path
    placeholder private production profile project property provider public read redacted refresh
    replace repository request required resource response result sample secret secrets security
    server service session settings signature staging storage store string system temporary test
    this token update user username validate value variable version with your
    0123456789 1234567890 abcdefghijklmnopqrstuvwxyz
    """.split())

FINDINGS_TYPE = (
    "array<struct<kind: string, start: bigint, end: bigint, novelty: double>>"
)
Finding = tuple[str, int, int, float | None]


@dataclass(frozen=True)
class SecretRules:
    """Settings for novelty-based secret detection.

    Candidates are private key bodies, plus URL passwords and values assigned to a sensitive name
    (on the same or next line) with at least ``min_assigned_length`` characters. Strings of at least
    ``min_length`` characters also qualify if they follow a sensitive keyword on the same line
    within ``reach`` characters. Values are delimited by quotes, or by whitespace if unquoted.

    A candidate is reported if it, or one of its chunks, adds at least ``min_novelty`` compressed
    bytes per character to the ``context`` characters on either side. The compressor is primed with
    ``identifier_words`` and words from the document's other identifiers. Long dot-separated
    segments are treated as one string.
    """

    min_length: int = 16
    reach: int = 40
    context: int = 512
    min_novelty: float = 0.75
    identifier_words: tuple[str, ...] = IDENTIFIER_WORDS
    min_assigned_length: int = 8


def find_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Add a ``secrets`` array of structs with ``kind``, ``start``, ``end`` and ``novelty``.

    Offsets are zero-based code point positions with exclusive ends. Findings are sorted by start,
    then in ``KINDS`` order. Fixed patterns report their full match, and kinds may overlap. A
    ``novel`` span is added only if not already fully covered. Null or empty text yields an empty
    array. Texts may be of any length, and rows are processed independently.
    """

    @F.arrow_udf(FINDINGS_TYPE)
    def scan(texts: pa.Array) -> pa.Array:
        fields = {"kind": pa.string(), "start": pa.int64(), "end": pa.int64()}
        arrow_type = pa.list_(pa.struct({**fields, "novelty": pa.float64()}))
        return pa.array(_Scanner(rules).scan_all(texts), arrow_type)

    limit_arrow_batch_size(docs.sparkSession)
    return with_derived_columns(
        docs, scan(valid_utf8_text()), lambda secrets: {"secrets": secrets}
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace each span of ``text`` reported by :func:`find_secrets` with ``replacement``.

    All rows are preserved. Null texts and texts without secrets are unchanged.
    """

    @F.arrow_udf("string")
    def redact(texts: pa.Array) -> pa.Array:
        scanned = zip(texts, _Scanner(rules).scan_all(texts))
        redacted = [
            _redact_text(text.as_py(), findings, replacement) if findings else None
            for text, findings in scanned
        ]
        return pa.array(redacted, pa.string())

    limit_arrow_batch_size(docs.sparkSession)
    return docs.withColumn("text", F.coalesce(redact(valid_utf8_text()), "text"))


def _redact_text(text: str, findings: list[Finding], replacement: str) -> str:
    segments, last_end = [], 0
    for _, start, end, _ in findings:
        if start > last_end or not segments:
            segments.append(text[last_end:start])
        last_end = max(last_end, end)
    return replacement.join([*segments, text[last_end:]])


def _shared_words(text: str) -> set[str]:
    """Return the lowercased words that appear in at least two distinct identifiers in the text."""
    identifiers = set(re.findall("[A-Za-z0-9]+", text))
    counts = Counter(
        word for name in identifiers for word in {*map(str.lower, _WORD.findall(name))}
    )
    return {word for word, count in counts.items() if count > 1}


def _value_span(match: re.Match[str]) -> tuple[int, int]:
    """Return the span of a value, excluding surrounding quotes and punctuation."""
    if match["value"] is not None:
        return match.span("value")
    enclosed = _ENCLOSED.fullmatch(match.string, *match.span())
    return enclosed.span(1) if enclosed else match.span()


class _Scanner:
    def __init__(self, rules: SecretRules):
        self._rules = rules
        self._sensitive = re.compile(_SENSITIVE, re.ASCII)
        self._places = [
            re.compile(pattern, re.ASCII) for pattern in (_KEY_BODY, _URL_PASSWORD)
        ]
        self._assignment = re.compile(_ASSIGNMENT, re.ASCII)
        self._value = re.compile(f"{_QUOTED}|{_UNQUOTED}", re.ASCII)
        segment = rf"[A-Za-z0-9+/_-]{{{rules.min_length},}}=*"
        self._long_string = re.compile(rf"(?!(?<=\\)[nrt]){segment}(?:\.{segment})*")
        words = " ".join(rules.identifier_words)
        compression_dict = zstandard.ZstdCompressionDict(
            f"{words.upper()} {words.title()} {words}".encode(),
            zstandard.DICT_TYPE_RAWCONTENT,
        )
        self._compressor = zstandard.ZstdCompressor(
            level=19, dict_data=compression_dict
        )

    def scan_all(self, texts: pa.Array) -> list[list[Finding]]:
        needs_scan = pc.match_substring_regex(texts, _ANY_FINDING).to_pylist()
        return [
            self._scan(texts[i].as_py()) if flag else []
            for i, flag in enumerate(needs_scan)
        ]

    def _scan(self, text: str) -> list[Finding]:
        findings: list[Finding] = [
            (kind, *match.span(), None)
            for kind, (pattern, group, min_length) in _PATTERNS.items()
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        covered = bytearray(len(text))
        for _, start, end, _ in findings:
            covered[start:end] = b"\1" * (end - start)
        shared_words = None
        for start, end in self._candidates(text):
            if all(covered[start:end]) or not self._could_be_generated(text[start:end]):
                continue
            if shared_words is None:
                shared_words = _shared_words(text)
            for novelty in self._novelties(text, start, end, shared_words):
                if novelty >= self._rules.min_novelty:
                    findings.append((NOVEL, start, end, novelty))
                    covered[start:end] = b"\1" * (end - start)
                    break
        return sorted(
            findings, key=lambda finding: (finding[1], KINDS.index(finding[0]))
        )

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of all candidate strings in a sensitive context."""
        syntax_spans = [
            match.span(1) for regex in self._places for match in regex.finditer(text)
        ]
        for spans, min_length in (
            (syntax_spans, self._rules.min_assigned_length),
            (self._assigned_values(text), self._rules.min_assigned_length),
            (self._nearby_values(text), self._rules.min_length),
        ):
            yield from (
                (start, end) for start, end in spans if end - start >= min_length
            )
        for match in self._long_string.finditer(text):
            start, end = match.span()
            prefix = text[max(0, start - self._rules.reach) : start].rpartition("\n")[2]
            if self._sensitive.search(prefix):
                yield start, end

    def _assigned_values(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of values assigned to sensitive names."""
        starts = [
            match.end() for match in self._assignment.finditer(text) if match["sign"]
        ]
        last_end = 0
        for start, next_start in pairwise([*starts, len(text)]):
            # Stop nested values at the next assignment to keep the search linear.
            if match := self._value.match(
                text, start, next_start if start < last_end else len(text)
            ):
                last_end = max(last_end, match.end())
                yield _value_span(match)

    def _nearby_values(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield value spans that start within ``reach`` of a sensitive keyword on the same line."""
        last_end = 0
        for keyword in self._sensitive.finditer(text):
            rest = text[
                keyword.end() : keyword.start() + self._rules.reach + 1
            ].partition("\n")[0]
            for delimiter in re.finditer(r"""\s(?=\S)|[(\[,](?=["'`])""", rest):
                start = keyword.end() + delimiter.end()
                if start >= last_end and (match := self._value.match(text, start)):
                    last_end = match.end()
                    # Require mostly ASCII: in scripts without spaces, a match is a whole sentence.
                    if 2 * len(match[0].encode("ascii", "ignore")) > len(match[0]):
                        yield _value_span(match)

    def _could_be_generated(self, candidate: str) -> bool:
        """Return whether the candidate looks generated. False for plain words in any language."""
        return _NON_WORD_HINTS.search(candidate) is not None

    def _novelties(
        self, text: str, start: int, end: int, words: set[str]
    ) -> Iterator[float]:
        """Yield each chunk's novelty: the compressed bytes it adds to its context per character."""
        candidate = text[start:end]
        width = self._rules.context
        surrounding_text = text[max(0, start - width) : start] + text[end : end + width]
        # Remove other occurrences so that a repeated secret cannot compress against itself.
        context = surrounding_text.replace(candidate, "")
        n_chunks = max(1, len(candidate) // _PIECE_LENGTH)
        for lo, hi in pairwise(
            len(candidate) * n // n_chunks for n in range(n_chunks + 1)
        ):
            chunk = candidate[lo:hi]
            # Only document words that occur in the chunk can reduce its compressed size.
            known_words = sorted(
                {word for word in _WORD.findall(chunk) if word.lower() in words}
            )
            prefix = " ".join([*known_words, context])
            yield (self._size(prefix + chunk) - self._size(prefix)) / len(chunk)

    def _size(self, text: str) -> int:
        return len(self._compressor.compress(text.encode()))
