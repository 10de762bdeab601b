"""Tests that queries with exact results match their brute-force or SQL reference."""

import duckdb
import pytest

from rxintake.queries import sql
from rxintake.queries.catalogue import all_queries
from tests.comparison import (
    assert_matches_brute_force,
    assert_rows,
    find_brute_force_impl,
)

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    "explode_staged",
    "flatten_structs",
    "leaf_rename",
    "wrap_repeatables",
    "align_union",
]
QUERIES_WITH_FIELD_VALUES = [
    "validate_messages",
    "parsed_stage",
    "product_table",
    "hcparty_table",
    "metadata_table",
    "drug_related_problems",
    "schema_discovery",
    "type_conformance",
]
QUERIES_WITH_STAGING = [
    "audit_counts",
    "amendment_groups",
    "similar_recipes",
    "merge_current_dispensations",
]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if find_brute_force_impl(name)]
)
def test_query_matches_brute_force(spark, data_dir, name):
    assert_matches_brute_force(QUERIES[name](spark, data_dir), name, data_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_FIELD_VALUES)
def test_query_matches_brute_force_on_randomized_xml(spark, random_dir, name):
    assert_matches_brute_force(QUERIES[name](spark, random_dir), name, random_dir)


@pytest.mark.parametrize(
    "name", ["version_compatibility", "product_table", "schema_discovery"]
)
def test_query_matches_brute_force_on_rare_pilot_feed_markup(spark, pilot_dir, name):
    assert_matches_brute_force(QUERIES[name](spark, pilot_dir), name, pilot_dir)


def test_non_numeric_claim_amount_is_null(spark, awkward_dir):
    claim = QUERIES["claims_match"](spark, awkward_dir).where(
        "dispensationGUID = 'in-words'"
    )
    assert_rows(claim, [("in-words", 0, 1, None, "unknown_dispensation")])


@pytest.mark.parametrize("name", QUERIES_WITH_STAGING)
def test_query_handles_empty_stages(spark, all_rejected_dir, name):
    assert_matches_brute_force(
        QUERIES[name](spark, all_rejected_dir), name, all_rejected_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir)
    with duckdb.connect() as connection:
        for table in ("staged_messages", "staged_rx", "staged_otc"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql.get_sql(name))
        assert result.columns == expected.columns
        assert_rows(result, expected.fetchall())


def test_all_queries_have_docstrings():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
