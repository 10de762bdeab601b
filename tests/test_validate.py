"""Decoding and XSD validation. The malformed and malicious payloads are synthetic."""

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from rxintake.message import MESSAGE, prune_message_schema
from rxintake.operators.decode import decode
from rxintake.operators.dispense import dispensations
from rxintake.operators.validate import (
    accepted,
    parse_accepted_messages,
    is_accepted,
    validate,
)
from rxintake.operators.xml_nodes import check_well_formed
from rxintake.queries import inputs
from rxintake.reports.validation import (
    CORRUPT_IDS,
    PROCESSED_FILES,
    report_daily_validation,
)
from rxintake.sources.xsd import NEW_XSD, OLD_XSD, XsdSet
from tests.brute_force.feed import read_feed
from tests.builders import (
    encode_base64,
    envelope,
    message,
    over_the_counter,
    prescribed,
    product,
    tag,
)
from tests.comparison import assert_rows, get_physical_plan

OTC_WITH_LOT_NUMBER = over_the_counter(product("g", after=tag("lotNumber", "L1")))


def test_decodes_only_valid_base64(frame_of):
    expected_by_payload = {
        "QUJD": "ABC",
        "QUI": "AB",
        "Q Q=\r\n=\n": "A",
        encode_base64(b"caf\xe9"): "caf\ufffd",
        None: None,
        "": None,
        " \n": None,
        "Q": None,
        "QUJD=": None,
        "QQ==QUJD": None,
        "QU-D": None,
        "QU\u2003JD": None,
    }
    envelopes_df = frame_of(
        *[
            envelope(n, None, smc=payload)
            for n, payload in enumerate(expected_by_payload)
        ]
    )
    assert_rows(
        decode(envelopes_df).select("smc", "smc_decoded"), expected_by_payload.items()
    )


def test_strips_namespace_prefixes_in_order_and_extracts_first_text_only_version(
    frame_of,
):
    envelopes_df = frame_of(
        envelope(1, "<ns2:version> 2.0.1\n</ns2:version><version>9</version>"),
        envelope(2, "nsns2:3:a nsns3:2:b NS4:c"),
        envelope(3, "<version><b/></version><version>7</version>"),
    )
    assert_rows(
        decode(envelopes_df).select("smc_decoded", "n_prefixes", "smcversionpre"),
        [
            ("<version> 2.0.1\n</version><version>9</version>", 2, "2.0.1"),
            ("a ns2:b NS4:c", 3, ""),
            ("<version><b/></version><version>7</version>", 0, "7"),
        ],
    )


def test_selects_xsd_by_version(frame_of, xsds):
    versions = ["2.0.5", "2.0.6", "2.0.10", None]
    payloads = [
        message("m", OTC_WITH_LOT_NUMBER, version=version) for version in versions
    ]
    results_df = validate(frame_of(*map(envelope, range(4), payloads)), xsds)
    assert_rows(
        results_df.select("smcversionpre", "xsd_file", "status"),
        [
            ("2.0.5", OLD_XSD, "invalid_xml"),
            ("2.0.6", NEW_XSD, "accepted"),
            ("2.0.10", NEW_XSD, "accepted"),
            ("", NEW_XSD, "accepted"),
        ],
    )


def test_validation_uses_provided_xsds(spark, frame_of, xsds):
    stricter_xsds = {
        name: text.replace('"9999"', '"5"') for name, text in xsds.texts.items()
    }
    envelopes_df = frame_of(
        *[
            envelope(units, message("m", prescribed(product("g", units=units))))
            for units in (5, 6)
        ]
    )
    accepted_df = accepted(
        validate(envelopes_df, XsdSet.from_texts(spark, stricter_xsds))
    )
    assert_rows(accepted_df.select("envelope_id"), [(5,)])


def test_rejects_external_entity_before_file_access(frame_of, xsds, tmp_path):
    secret_file = tmp_path / "secret.txt"
    secret_file.write_text("made-up secret")
    prolog = (
        f'<!-- hi --><!DOCTYPE message [<!ENTITY x SYSTEM "{secret_file.as_uri()}">]>'
    )
    results_df = validate(frame_of(envelope(1, prolog + message("&x;"))), xsds, MESSAGE)
    assert_rows(
        results_df.select("status", F.isnull("parsed")), [("invalid_xml", True)]
    )


def test_both_parsers_agree_on_doctypes_boms_and_namespace_prefixes(frame_of, xsds):
    well_formed_by_prolog = {
        "<!DOCTYPE message>": True,
        "<!DOCTYPE message [ <!-- none --> <!ELEMENT message ANY> ] >": True,
        "\ufeff": True,
        "\ufeff<?xml version='1.0'?><!DOCTYPE message[]>": True,
        "\ufeff\ufeff": False,
        "<!DOCTYPE message [<!ELEMENT >]>": False,
        "\ufeff<!DOCTYPE message [<!ENTITY a 'b'>]>": False,
        "<!DOCTYPE message [<!-- ]> --><!ENTITY % a SYSTEM 'b'>%a;]>": False,
    }
    payloads = [prolog + message("m") for prolog in well_formed_by_prolog] + [
        message("m", "<a:b/>")
    ]
    expected = list(enumerate([*well_formed_by_prolog.values(), False]))
    results_df = validate(
        frame_of(*map(envelope, range(len(payloads)), payloads)), xsds, MESSAGE
    )
    assert_rows(results_df.select("envelope_id", is_accepted()), expected)
    assert_rows(check_well_formed(results_df, "smc_decoded", ["envelope_id"]), expected)


def test_daily_report_lists_corrupt_ids_and_processed_files(
    spark, awkward_dir, tmp_path
):
    report_daily_validation(
        inputs.read_validation_results(spark, awkward_dir), str(tmp_path)
    )
    feed = read_feed(awkward_dir)
    rejected_ids = {(e.tag("messageID"), e.batch_day) for e in feed.rejected}
    expected_files = {(e.file_name, e.batch_day) for e in feed.envelopes}
    assert_rows(spark.read.parquet(f"{tmp_path}/{PROCESSED_FILES}"), expected_files)
    expected_ids = [row for row in rejected_ids if row[0] is not None]
    assert_rows(spark.read.parquet(f"{tmp_path}/{CORRUPT_IDS}"), expected_ids)


def test_embedded_xml_comment_does_not_truncate_value(frame_of, xsds):
    reimbursed_tag = tag("reimbursed", "tr<!---->ue")
    payload = message(
        "le<!-- note -->ft",
        prescribed(product("g", "001<?x?>2345", details=reimbursed_tag)),
    )
    dispensations_df = dispensations(
        parse_accepted_messages(frame_of(envelope(1, payload)), xsds, "product")
    )
    actual_df = dispensations_df.select(
        "messageID", "product.cnk", "product.dispensation.reimbursed"
    )
    assert_rows(actual_df, [("left", "0012345", True)])


def test_handles_deeply_nested_and_large_payloads(frame_of, xsds):
    status_by_payload = {
        "<a>" * 200_000: "invalid_xml",
        "<version>" * 100_000: "invalid_xml",
        "<!---->" * 100_000 + "<!DOCTYPE message []>" + message("m"): "accepted",
        "<!---->" * 100_000
        + "<!DOCTYPE message SYSTEM 'a'>"
        + message("m"): "invalid_xml",
        "<!--<![CDATA[" * 50_000: "invalid_xml",
        message("m", "<!---->" * 100_000, prescribed(product("g") * 5000)): "accepted",
    }
    envelopes_df = frame_of(
        *[envelope(n, payload) for n, payload in enumerate(status_by_payload)]
    )
    results_df = validate(envelopes_df, xsds, MESSAGE).select("envelope_id", "status")
    assert_rows(results_df, enumerate(status_by_payload.values()))


def test_invalid_xsd_fails_job_instead_of_rejecting_records(spark, frame_of, xsds):
    invalid_xsds = {
        name: text.replace('name="Code"', 'name="Gone"')
        for name, text in xsds.texts.items()
    }
    results_df = validate(
        frame_of(envelope(1, message("m"))), XsdSet.from_texts(spark, invalid_xsds)
    )
    with pytest.raises(Py4JJavaError, match="Cannot resolve the name"):
        results_df.collect()


def test_missing_or_malformed_xsd_raises(spark, xsds):
    with pytest.raises(ValueError, match="missing XSD"):
        XsdSet.from_texts(spark, {OLD_XSD: xsds.texts[OLD_XSD]})
    with pytest.raises(ValueError, match=NEW_XSD):
        XsdSet.from_texts(spark, {**xsds.texts, NEW_XSD: "<schema"})


def test_schema_pruning_rejects_unknown_element():
    with pytest.raises(ValueError, match="colour"):
        prune_message_schema("cnk", "colour")


def test_filters_do_not_reparse_xml(spark, sample_dir):
    plan = get_physical_plan(
        inputs.kept(spark, sample_dir, "product").where("product.cnk > '0'")
    )
    conditions = [line for line in plan.splitlines() if line.startswith("Condition")]
    assert conditions and not any("from_xml" in line for line in conditions)
    assert plan.count("Scan parquet  (") == 1
    assert "Python" not in plan and "Arrow" not in plan and "Join" not in plan


def test_filters_and_projections_are_pushed_down(spark, sample_dir):
    single_day_df = (
        inputs.read_validation_results(spark, sample_dir)
        .where("batch_day = '2024-02-20'")
        .select("status")
    )
    plan = get_physical_plan(single_day_df)
    assert "EqualTo(batch_day,2024-02-20)" in plan
    assert "ReadSchema: struct<batch_day:date,smc:string>" in plan
