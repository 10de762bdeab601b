"""Tests for table integrity checks within a load and comparisons between loads."""

from operator import itemgetter

from rxintake.plans.tables import MESSAGES, METADATA, PATIENTS, PRESCRIBERS, PRODUCTS
from rxintake.queries.loads import (
    load_comparison,
    stored_table_integrity,
    table_integrity,
)
from rxintake.reports.integrity import check_tables, compare_loads
from tests.brute_force import messages as expected
from tests.brute_force.feed import group_by, read_feed, table
from tests.comparison import assert_rows, collect_rows

KEY_SCHEMA = "messageID string, sessionID string, dispensationGUID string"


def test_counts_integrity_violations_by_rule(spark):
    messages = [
        ("m", "s", "a", "p"),
        ("m", "s", None, "unknown"),
        ("m", "s", None, "p"),
    ]
    tables = {
        MESSAGES: spark.createDataFrame(
            messages, f"{KEY_SCHEMA}, patientConcat string"
        ),
        PRODUCTS: spark.createDataFrame(
            [("m", "s", "a"), ("m", "s", "b"), ("m", "s", "c")], KEY_SCHEMA
        ),
        METADATA: spark.createDataFrame([("m", "s", "a")], KEY_SCHEMA),
        PATIENTS: spark.createDataFrame(
            [("p",), ("p",), ("unused",)], "patientConcat string"
        ),
    }
    assert_rows(
        check_tables(tables).where("n_breaches > 0").drop("n_keys"),
        [
            (MESSAGES, "repeated", 1),
            (PRODUCTS, "orphaned", 2),
            (METADATA, "missing", 1),
            (PATIENTS, "missing", 1),
        ],
    )


def test_load_has_no_integrity_violations(spark, awkward_dir):
    results = table_integrity(spark, awkward_dir).collect()
    assert len(results) == 19 and not any(result.n_breaches for result in results)
    key_counts = {result.n_keys for result in results if result.output != PATIENTS}
    assert key_counts == {len(read_feed(awkward_dir).kept)}


def test_reports_stored_load_violations_per_day(spark, sample_dir):
    def group_by_key(rows):
        return group_by(rows, itemgetter("messageid", "sessionid", "dispensationguid"))

    def get_shared_values(rows):
        return set(
            map(itemgetter("operation", "messagecreatedate", "sessiondatetime"), rows)
        )

    actual_counts = {
        row[:3]: row[4]
        for row in collect_rows(stored_table_integrity(spark, sample_dir))
    }
    stored_tables = {
        name: group_by(table(sample_dir, f"stored_{name}"), itemgetter("load_day"))
        for name in ("messages", "metadata", "product", "hcparty", "care", "patient")
    }
    for day in stored_tables["messages"]:
        tables = {
            name: rows_by_day.get(day, [])
            for name, rows_by_day in stored_tables.items()
        }
        latest_batch_date = max(
            row["batchdate"] or "" for rows in tables.values() for row in rows
        )
        for output, name in {METADATA: "metadata", PRESCRIBERS: "hcparty"}.items():
            parents, children = group_by_key(tables["messages"]), group_by_key(
                tables[name]
            )
            matched_keys = parents.keys() & children.keys()
            expected_counts = {
                "repeated": sum(len(rows) > 1 for rows in children.values()),
                "orphaned": len(children.keys() - matched_keys),
                "missing": len(parents.keys() - matched_keys),
                "differing": sum(
                    get_shared_values(parents[key]) != get_shared_values(children[key])
                    for key in matched_keys
                ),
                "stale": sum(
                    row["batchdate"] != latest_batch_date for row in tables[name]
                ),
            }
            assert {
                rule: actual_counts.get((day, output, rule), 0)
                for rule in expected_counts
            } == expected_counts
    assert {
        rule for (*_, rule), n_violations in actual_counts.items() if n_violations
    } == set(expected_counts)


def test_compares_values_across_column_types(spark):
    old = [("m", None, "a", 1, "x", "then"), ("m", None, "b", 2, "x", "then")]
    new = [("m", None, "a", [1], "y", "now"), ("m", None, "c", [2], "x", "now")]
    old = spark.createDataFrame(
        old, f"{KEY_SCHEMA}, n int, gone string, BatchDate string"
    )
    new = spark.createDataFrame(
        new, f"{KEY_SCHEMA}, n array<bigint>, added string, BatchDate string"
    )
    differences = compare_loads({MESSAGES: old}, {MESSAGES: new}).drop("output")
    assert_rows(
        differences.where("not old_type <=> new_type or n_different > 0"),
        [
            ("n", "int", "array<bigint>", 0, 1, 1, 1),
            ("gone", "string", None, 1, 1, 1, 1),
            ("added", None, "string", 1, 1, 1, 1),
        ],
    )


def test_legacy_and_current_loads_differ_only_in_fingerprint(spark, data_dir):
    feed = read_feed(data_dir)
    columns = load_comparison(spark, data_dir).collect()
    legacy_fingerprints = {
        row[:2]: row[-1] for row in expected.compounds_id_columnwise(feed)
    }
    n_changed = sum(
        row[-1] != legacy_fingerprints[row[0], row[2]]
        for row in expected.product_table(feed)
    )
    assert not any(column.n_only_old or column.n_only_new for column in columns)
    changed_columns = [
        c for c in columns if c.n_different and c.old_type and c.new_type
    ]
    assert [(c.column_name, c.n_different) for c in changed_columns] == [
        ("compoundsID", n_changed)
    ]
