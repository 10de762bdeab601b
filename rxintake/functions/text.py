"""Expressions on message text that work whether or not the text is well-formed XML."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace characters as defined by XML and JSON.
WHITESPACE = " \t\r\n"

# Namespace prefixes that senders use on tags, in removal order.
NAMESPACE_PREFIXES = ("ns2:", "ns3:", "ns4:")

# Matches a DOCTYPE that references an external subset or declares anything other than elements.
ACTIVE_DTD = (
    r"(?s)\A\uFEFF?(?:\s++|<\?.*?\?>|<!--.*?-->)*+<!DOCTYPE\s++[^\s>\[]++\s*+"
    r"(?:\[(?:\s++|<\?.*?\?>|<!--.*?-->|<!ELEMENT\s[^<>%]*+>)*+\]\s*+)?+[^>]"
)

_BYTE_ORDER_MARK = "\ufeff"

# Matches a CDATA section (captured to preserve it), a comment or a processing instruction.
_COMMENT_OR_PI_PATTERN = r"(?s)(<!\[CDATA\[.*?\]\]>)|<!--.*?-->|<\?.*?\?>"


def trim_whitespace(text: Column) -> Column:
    """Remove leading and trailing whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def is_blank(text: Column) -> Column:
    """Check for null, empty or whitespace-only text. The regex only runs if it sorts before "!"."""
    return text.isNull() | ((text < "!") & ~text.rlike(f"[^{WHITESPACE}]"))


def strip_namespace_prefixes(text: Column) -> Column:
    """Remove all occurrences of the namespace prefixes, including those in element content."""
    for prefix in NAMESPACE_PREFIXES:
        text = F.replace(text, F.lit(prefix))
    return text


def extract_tag_value(text: Column | str, tag: str) -> Column:
    """Return the trimmed content of the first ``<tag>...</tag>`` with no nested markup, or null."""
    element = F.regexp_substr(text, F.lit(f"<{tag}>[^<]*+</{tag}>"))
    return trim_whitespace(F.regexp_extract(element, ">([^<]*)<", 1))


def sanitize_xml(text: Column) -> Column:
    """Prepare text for XML parsing by stripping any leading byte order mark.

    Return null if the text has a DTD that could trigger file access (XXE) or entity expansion.
    """
    return (
        F.when(text.contains("<!DOCTYPE") & text.rlike(ACTIVE_DTD), None)
        .when(text.startswith(_BYTE_ORDER_MARK), F.substr(text, F.lit(2)))
        .otherwise(text)
    )


def may_have_comments_or_pis(text: Column) -> Column:
    """Return false only if no comment or processing instruction follows the XML declaration."""
    return text.contains("<!--") | F.substr(text, F.lit(2)).contains("<?")


def strip_comments_and_pis(text: Column) -> Column:
    """Remove comments and processing instructions from well-formed XML."""
    return F.regexp_replace(text, _COMMENT_OR_PI_PATTERN, "$1")


def parse_iso_date(text: Column | str) -> Column:
    """Parse the first ten characters of an ISO date or timestamp as a date."""
    return F.substring(text, 1, 10).try_cast("date")


def parse_local_time(text: Column | str) -> Column:
    """Parse an ISO timestamp as local time, dropping fractional seconds and the UTC offset."""
    return F.substring(text, 1, 19).try_cast("timestamp_ntz")
