"""Tests for URL filtering rules. All URLs are synthetic."""

import random

import duckdb
import pytest

from rxintake.execution import session_settings
from rxintake.llm import sql
from rxintake.llm.queries import url_verdicts
from rxintake.llm.url_filter import RULE_SCHEMA, apply_url_rules
from tests.comparison import assert_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.corpora import records, with_colliding_columns

RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("example.com", "/en/blog", "block"),
    ("ads.test", "", "block"),
    ("both.test", "/", "allow"),
    ("both.test", "/", "block"),
]

URLS = [
    *[None, "", "example.com/en/", "://", "http://com", "http://notexample.com/en/"],
    *[
        "HTTP://WWW.Example.COM/en/x?a=/b#c",
        "http://example.com/EN/",
        "http://example.com/en",
    ],
    *[
        "http://a.b.www.example.com/en/blog1",
        "http://m.example.com/en/blogs",
        "x://ads.test?q",
    ],
    *[
        "http://example.com:80/en/",
        "http://u@example.com/en/",
        "http://example.com./en/",
    ],
    *[
        "http://É.com/\n/é",
        "a?b://.com/#",
        "http://x/y://example.com/en/",
        "http://both.test/",
    ],
    "http://" + "a." * 50_000 + "example.com/en/" + "b/" * 50_000,
]


def _run_url_filter(spark, pages, rules, **options):
    pages = with_colliding_columns(
        spark.createDataFrame(pages, "page_id long, url string")
    )
    pages = pages.withColumn("verdict", pages.page_id)
    return records(
        apply_url_rules(pages, spark.createDataFrame(rules, RULE_SCHEMA), **options)
    )


def _assert_matches_brute_force(rows, rules):
    for row in rows:
        actual = row["host"], row["path"], row["rule"], row["verdict"]
        assert actual == brute_force.classify_url(row["url"], rules)


def test_query_matches_reference_sql_without_python_udfs(spark, sample_dir):
    result = url_verdicts(spark, sample_dir)
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/pages.parquet").create_view("pages")
        expected = conn.sql(sql.URL_VERDICTS)
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())
    assert not any(
        name in get_physical_plan(result)
        for name in ("Python", "Arrow", "html", "NestedLoop")
    )


def test_handles_edge_case_urls_and_rules(spark):
    pages = [(None if n % 3 else 1, url) for n, url in enumerate(URLS)] * 2
    invalid_rules = [(None, "/", "block"), ("", "", "block"), ("com", "/e", None)]
    rows = _run_url_filter(
        spark, pages, [*RULES, *RULES, *invalid_rules, ("ADS.test", None, "block")]
    )
    assert len(rows) == len(pages)
    _assert_matches_brute_force(rows, RULES)


def test_resolves_hash_prefix_collisions_without_broadcast_join(spark):
    rng = random.Random(0)

    def generate_host_and_path():
        labels, path_chars = (
            rng.choices("abc/"[:size], k=rng.randint(1, 4)) for size in (3, 4)
        )
        return ".".join(labels), "/" + "".join(path_chars)

    rules = [
        (*generate_host_and_path(), rng.choice(["allow", "block"])) for _ in range(400)
    ]
    pages = [(n, "http://" + "".join(generate_host_and_path())) for n in range(400)]
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        _assert_matches_brute_force(
            _run_url_filter(spark, pages, rules, prefix_bytes=1), rules
        )


@pytest.mark.parametrize("pages, rules", [([], RULES), ([(1, "http://a.com/")], [])])
def test_empty_pages_or_rules_yield_only_default_verdicts(spark, pages, rules):
    rows = _run_url_filter(spark, pages, rules, default="block")
    assert [(row["rule"], row["verdict"]) for row in rows] == [(None, "block")] * len(
        pages
    )
