"""Tests for replaying quarantined messages against the newer XSD."""

import json

import pytest

from rxintake import MESSAGE_SOURCE, LoadOptions, ingest
from rxintake.plans.load import load_batch
from rxintake.plans.outputs import read_quarantine, read_tables
from rxintake.plans.replay import replay_quarantine, upgrade_load
from rxintake.plans.tables import PATIENTS, PRESCRIBERS, PRODUCTS
from rxintake.queries.loads import xsd_upgrade
from rxintake.reports.integrity import check_tables
from rxintake.sources.xsd import NEW_XSD
from tests.brute_force import messages as expected
from tests.brute_force.feed import XsdValidator, read_feed, values
from tests.builders import (
    compound,
    encode_base64,
    envelope,
    message,
    over_the_counter,
    product,
    tag,
    write_lines,
)
from tests.comparison import assert_rows, collect_rows


def _build_message_requiring_newer_xsd(*guids, units):
    """Build an old-version message with an element that only the newer XSD allows."""
    products = [
        product(guid, units=units, after=tag("lotNumber", "L")) for guid in guids
    ]
    return message("m", over_the_counter(*products))


def test_replay_inserts_released_messages_into_all_tables_once(spark, xsds, tmp_path):
    payloads = [
        message("m", over_the_counter(product("kept", units=1))),
        _build_message_requiring_newer_xsd("kept", "new", None, units=2),
        _build_message_requiring_newer_xsd("new", units=3),
        "no XML",
    ]
    records = [
        {
            "envelope_id": envelope_id,
            "smc": encode_base64(payload),
            "patientInsurer": f"i{envelope_id}",
        }
        for envelope_id, payload in enumerate(payloads)
    ]
    write_lines(tmp_path / "in.json", map(json.dumps, records))
    folder = str(tmp_path / "out")
    ingest(
        spark,
        str(tmp_path / "in.json"),
        folder,
        MESSAGE_SOURCE,
        xsds,
        LoadOptions("load"),
    )

    outcomes = replay_quarantine(spark, folder, xsds, stamp="replay").drop("reason")
    assert_rows(outcomes, [(1, True, 2), (2, True, 0), (3, False, 0)])
    assert_rows(replay_quarantine(spark, folder, xsds), [(3, "invalid_xml", False, 0)])

    tables = read_tables(spark, folder)
    assert_rows(
        tables[PRODUCTS].select(
            "dispensationGUID", "numberOfUnits", "patientConcat", "BatchDate"
        ),
        [("kept", 1, "i0", "load"), ("new", 2, "i1", "replay")],
    )
    assert_rows(tables[PATIENTS].select("patientInsurer"), [("i0",), ("i1",), ("i2",)])
    assert_rows(check_tables(tables).where("n_breaches > 0"), [])
    quarantine_df = read_quarantine(spark, folder).select(
        "smc", "other_members.patientInsurer"
    )
    assert_rows(quarantine_df, [(encode_base64("no XML"), "i3")])


def test_replay_preserves_legacy_layout_and_counts_duplicates_once(
    spark, xsds, tmp_path
):
    compounds = [compound("A", 1, "1", "g"), compound("B", 2, "2", "ml")]
    instructions = tag("administrationInstructions", tag("site", "ear"))
    old_xml, new_xml = (
        message(
            "m",
            over_the_counter(
                product(guid, None, 1, compounds, instructions, trailing_xml)
            ),
        )
        for guid, trailing_xml in {"old": "", "new": tag("lotNumber", "L")}.items()
    )
    write_lines(
        tmp_path / "in.json",
        [
            json.dumps({"smc": encode_base64(xml)})
            for xml in (old_xml, new_xml, new_xml)
        ],
    )
    folder = str(tmp_path / "out")
    legacy_options = LoadOptions(legacy_fingerprint=True, boxed_values=True)
    ingest(
        spark, str(tmp_path / "in.json"), folder, MESSAGE_SOURCE, xsds, legacy_options
    )
    assert_rows(
        replay_quarantine(spark, folder, xsds).select("n_inserted"), [(1,), (0,)]
    )
    segment = "A|B|1.0|2.0|g|ml"
    assert_rows(
        read_tables(spark, folder)[PRODUCTS].select(
            "dispensationGUID", "compoundsID", "site"
        ),
        [
            ("old", segment, [{"site": "ear"}]),
            ("new", f"{segment}||{segment}", [{"site": "ear"}]),
        ],
    )


def test_upgrade_recovers_from_failure_and_is_idempotent(
    spark, xsds, wider_xsds, frame_of, tmp_path, monkeypatch
):
    new_elements = tag("substitution", tag("cnk", "0000007")) + tag("storeBelow", 8)
    products = (
        product("old", after=new_elements),
        product("old"),
        product("new", after=new_elements),
    )
    payloads = [
        message("m", over_the_counter(product_xml), version="3")
        for product_xml in products
    ]
    folder = str(tmp_path)
    load_batch(
        frame_of(
            *map(
                envelope,
                range(4),
                [*payloads, _build_message_requiring_newer_xsd("v1", units=1)],
            )
        ),
        folder,
        xsds,
    )

    def fail_write(*_):
        raise OSError("disk full")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="disk full"):
        patch.setattr("rxintake.plans.writing.write_lines", fail_write)
        upgrade_load(spark, folder, wider_xsds)
    assert_rows(upgrade_load(spark, folder, wider_xsds), [(3, "invalid_xml", False, 0)])
    products = spark.read.parquet(f"{folder}/{PRODUCTS}")
    assert_rows(
        products.select("dispensationGUID", "cnk", "product_substitution_cnk", "VALUE"),
        [("old", "0012345", None, None), ("new", "0012345", "0000007", None)],
    )
    assert_rows(check_tables(read_tables(spark, folder)).where("n_breaches > 0"), [])


def test_pilot_feed_upgrade_populates_new_fields(
    spark, sample_dir, pilot_dir, wider_xsds
):
    original_feed = read_feed(pilot_dir)
    upgraded_feed = expected.replay_with_xsd(
        original_feed, XsdValidator(wider_xsds.texts[NEW_XSD])
    )
    actual_stats = {
        row[:2]: row[2:] for row in collect_rows(xsd_upgrade(spark, sample_dir))
    }
    expected_counts = zip(
        expected.output_counts(original_feed), expected.output_counts(upgraded_feed)
    )
    for (name, n_before, _), (_, n_after, _) in expected_counts:
        assert actual_stats[name, ""] == (None, n_before, n_after, None, None)
    new_leaves = {
        (PRODUCTS, "product.pack.serialNumber"): [
            d.product for d in upgraded_feed.products
        ],
        (PRODUCTS, "product.substitution.cnk"): [
            d.product for d in upgraded_feed.products
        ],
        (PRESCRIBERS, "hcparty.practice.id"): [d.party for d in upgraded_feed.kept],
    }
    for (name, path), elements in new_leaves.items():
        texts = [
            text
            for element in elements
            for text in values(element, "/".join(path.split(".")[1:]))
        ]
        assert actual_stats[name, path] == (
            "string",
            0,
            len(texts),
            len(set(texts)),
            len("".join(texts)),
        )
