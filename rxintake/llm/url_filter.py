"""URL allowlists and blocklists, matched on hash prefixes using only built-in functions.

Each URL is expanded into the host-suffix and path-prefix expressions that a rule could match.
These are equi-joined to the rules on the first four bytes of their SHA-256 digests, and each match
is verified against the full digest. Rule lists can be any size: Spark broadcasts a small list, and
otherwise splits the skewed partitions of the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.execution import collect_distinct_values
from rxintake.functions.constants import typed_literal
from rxintake.llm.columns import unique_column_name

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "host string, path string, verdict string"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# Duplicates of a URL are salted across this many buckets to avoid a hot key.
_NUM_SALTS = 1 << 16


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, prefix_bytes: int = 4
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to pages with a ``page_id`` and a ``url``.

    A rule (see ``RULE_SCHEMA``) matches its host and all subdomains when the URL's path starts
    with the rule's path. The longest rule takes precedence; ties go to the longer host, then to a
    block verdict. If no rule matches, ``rule`` is null and the verdict is ``default``.

    A URL that is null or lacks ``://`` has an empty host and path. A rule without a host or verdict
    is ignored, and one without a path matches every path. Duplicate rules count once. Each input
    row yields one output row, regardless of its id. Other columns pass through unless an output
    column has the same name.
    """
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parsed_pages = pages.withColumns(
        {
            "host": _lower_ascii(F.regexp_extract(url, _HOST_AND_PATH, 1)),
            "path": F.regexp_extract(url, _HOST_AND_PATH, 2),
        }
    )
    salt = F.pmod(F.xxhash64("page_id"), F.lit(_NUM_SALTS))
    salted_urls = parsed_pages.select(salt.alias("salt"), "host", "path")
    best_matches = _match_best_rules(
        salted_urls, _filter_valid_rules(rules), prefix_bytes
    )

    match_alias = unique_column_name(parsed_pages, "winner")
    best_match = F.col(match_alias)
    join_condition = [
        best_match.salt == salt,
        best_match.host == F.col("host"),
        best_match.path == F.col("path"),
    ]
    joined = parsed_pages.join(
        best_matches.select(F.struct("*").alias(match_alias)), join_condition, "left"
    )
    verdict = F.coalesce(best_match.verdict, F.lit(default))
    return joined.withColumns({"rule": best_match.rule, "verdict": verdict}).drop(
        match_alias
    )


def _filter_valid_rules(rules: DataFrame) -> DataFrame:
    return rules.where((F.col("host") != "") & F.isnotnull("verdict")).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
        "verdict",
    )


def _match_best_rules(
    urls: DataFrame, rules: DataFrame, prefix_bytes: int
) -> DataFrame:
    """Return the matched URLs, each with its highest-precedence ``rule`` and ``verdict``."""
    rule = F.concat("host", "path")
    precedence = F.struct(
        F.length(rule),
        F.length("host"),
        F.col("verdict") == BLOCK,
        rule.alias("rule"),
        F.col("verdict"),
    )
    hashed_rules = rules.select(
        *_digest(F.col("host"), F.col("path"), prefix_bytes, "rule_digest"),
        precedence.alias("precedence"),
    )
    expressions = urls.select(
        "*", F.explode(_host_suffixes(rules)).alias("suffix")
    ).select("*", F.explode(_path_prefixes(rules)).alias("start"))
    probes = expressions.select(
        *urls.columns, *_digest(F.col("suffix"), F.col("start"), prefix_bytes, "digest")
    )
    verified_precedence = F.when(
        F.col("digest") == F.col("rule_digest"), F.col("precedence")
    )
    matches_by_url = probes.join(hashed_rules, "prefix").groupBy(*urls.columns)
    best_matches = matches_by_url.agg(F.max(verified_precedence).alias("best"))
    return best_matches.select(*urls.columns, "best.rule", "best.verdict")


def _host_suffixes(rules: DataFrame) -> Column:
    """Return the host suffixes whose label count matches that of any rule's host."""
    label_counts = collect_distinct_values(rules, F.size(F.split("host", r"\.")))
    counts = typed_literal(label_counts, "array<int>")
    return F.array_distinct(
        F.transform(
            counts, lambda n: F.call_function("substring_index", "host", F.lit("."), -n)
        )
    )


def _path_prefixes(rules: DataFrame) -> Column:
    """Return the path prefixes whose length and last character match those of any rule's path."""

    def build_signature(path: Column) -> Column:
        return F.concat_ws(":", F.length(path), F.right(path, F.lit(1)))

    signatures = collect_distinct_values(rules, build_signature(F.col("path")))
    lengths = typed_literal(
        sorted({int(sig.partition(":")[0]) for sig in signatures}), "array<int>"
    )
    prefixes = F.array_distinct(
        F.transform(lengths, lambda length: F.left("path", length))
    )
    return F.filter(prefixes, lambda prefix: build_signature(prefix).isin(signatures))


def _digest(
    host: Column, path: Column, prefix_bytes: int, digest_alias: str
) -> list[Column]:
    """Return the hash ``prefix`` and full digest of a host and path.

    ``#`` is a safe separator because no host or path contains it.
    """
    digest = F.unhex(F.sha2(F.concat_ws("#", host, path), 256))
    return [
        F.substring(digest, 1, prefix_bytes).alias("prefix"),
        digest.alias(digest_alias),
    ]


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, _ASCII_UPPERCASE, _ASCII_UPPERCASE.lower())
