"""End-to-end ingestion tests, from landing files to the six tables and the quarantine."""

import json
from datetime import date
from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException

from rxintake import MESSAGE_SOURCE, LoadOptions, XsdSet, ingest, ingest_days
from rxintake.plans import writing
from rxintake.plans.load import load_batch, load_days, load_stage, publish_batch
from rxintake.plans.manifest import read_manifests
from rxintake.plans.outputs import (
    count_outputs,
    day_folders,
    day_from_batch,
    is_complete,
    read_quarantine,
    read_tables,
)
from rxintake.plans.tables import (
    MESSAGES,
    OUTPUTS,
    PATIENTS,
    PRESCRIBERS,
    PRODUCTS,
    TABLES,
)
from rxintake.queries.loads import ingest_inferred_schema
from rxintake.sources.tables import read_envelopes
from rxintake.sources.xsd import NEW_XSD
from tests import awkward
from tests.brute_force import messages as expected
from tests.brute_force.feed import read_feed
from tests.builders import (
    encode_base64,
    envelope,
    write_landing_files,
    message,
    over_the_counter,
    prescribed,
    product,
    tag,
    write_lines,
)
from tests.comparison import (
    assert_matches_brute_force,
    assert_rows,
    get_file_mtimes,
    collect_rows,
)

DAYS = sorted({row["batch_day"] for row in awkward.envelopes()})


@pytest.fixture(scope="module")
def landing(tmp_path_factory):
    root = tmp_path_factory.mktemp("landing")
    write_landing_files(root, awkward.envelopes())
    return str(root)


@pytest.fixture
def full_disk(monkeypatch):
    """Make every product table write fail until the returned monkeypatch is undone."""
    original_write = writing.write_parquet

    def write_or_fail(df, path, *partition_by):
        if path.endswith(PRODUCTS):
            raise OSError("disk full")
        original_write(df, path, *partition_by)

    monkeypatch.setattr(writing, "write_parquet", write_or_fail)
    return monkeypatch


def _build_otc_message(message_id, guid="g", **product_kwargs):
    return message(
        message_id, over_the_counter(product(guid, **product_kwargs)), version="3"
    )


def test_ingest_writes_six_tables_and_quarantine(
    spark, landing, xsds, awkward_dir, tmp_path
):
    folder = str(tmp_path)
    ingest(
        spark,
        f"{landing}/*/*/*.gz",
        folder,
        MESSAGE_SOURCE,
        xsds,
        LoadOptions(stamp="run"),
    )
    tables = read_tables(spark, folder)
    counts = count_outputs(spark, [folder]).drop("batch")
    assert_matches_brute_force(counts, "ingest_messages", awkward_dir)
    assert_matches_brute_force(tables[MESSAGES], "messages_table", awkward_dir)
    assert_matches_brute_force(tables[PATIENTS], "patient_table", awkward_dir)
    assert_rows(
        read_quarantine(spark, folder).select(
            "envelope_id", "received_at", "smc", "reason"
        ),
        [
            (e.envelope_id, e.received_at, e.smc, e.status)
            for e in read_feed(awkward_dir).rejected
        ],
    )
    for table in tables.values():
        assert_rows(table.select("BatchDate").distinct(), [("run",)])


def test_empty_batch_overwrites_all_outputs(spark, xsds, frame_of, tmp_path):
    folder = str(tmp_path / "out")
    load_batch(
        frame_of(envelope(1, _build_otc_message("m")), envelope(2, None)), folder, xsds
    )
    write_lines(tmp_path / "in" / "blank.json.gz", [""])
    ingest(spark, str(tmp_path / "in"), folder, MESSAGE_SOURCE, xsds)
    counts = count_outputs(spark, [folder]).select("output", "n_rows")
    assert_rows(counts, [(name, 0) for name in OUTPUTS])
    assert "compoundsID" in read_tables(spark, folder)[PRODUCTS].columns


def test_deduplication_without_envelope_ids_ignores_line_order(spark, xsds, tmp_path):
    duplicates = [
        envelope(0, _build_otc_message("m", units=units), envelope_id=None)
        for units in range(1, 7)
    ]
    retained_rows = []
    for name, rows in {"forwards": duplicates, "backwards": duplicates[::-1]}.items():
        write_landing_files(tmp_path / name, rows)
        ingest(spark, f"{tmp_path}/{name}/*/*", f"{tmp_path}/out", MESSAGE_SOURCE, xsds)
        retained_rows += collect_rows(
            read_tables(spark, f"{tmp_path}/out")[PRODUCTS].drop("BatchDate")
        )
    assert len(retained_rows) == 2 and retained_rows[0] == retained_rows[1]


def test_resume_after_failure_skips_completed_days(
    spark, landing, xsds, awkward_dir, tmp_path, request
):
    root = str(tmp_path / "days")
    audit_path = str(tmp_path / "audit")
    options = LoadOptions(audit_path=audit_path)
    ingest_days(spark, landing, root, DAYS[:1], xsds, options)
    completed_folder, *pending_folders = day_folders(root, DAYS)
    mtimes_before = get_file_mtimes(completed_folder)

    full_disk = request.getfixturevalue("full_disk")
    with pytest.raises(OSError, match="disk full"):
        ingest_days(spark, landing, root, DAYS[1:], xsds, options)
    assert not any(is_complete(spark, folder) for folder in pending_folders)
    full_disk.undo()

    assert (
        ingest_days(spark, landing, root, DAYS, xsds, options, resume=True) == DAYS[1:]
    )
    assert get_file_mtimes(completed_folder) == mtimes_before
    counts = count_outputs(spark, [completed_folder, *pending_folders])
    daily_counts = counts.select(day_from_batch(), "output", "n_rows", "n_messages")
    assert_matches_brute_force(daily_counts, "ingest_daily_batches", awkward_dir)
    audit_df = spark.read.parquet(audit_path)
    step_counts = audit_df.select(
        day_from_batch(), "step", "rows_in", "rows_out", "BatchDate"
    )
    assert_matches_brute_force(step_counts, "audit_counts", awkward_dir)
    assert all(
        Path(path).is_dir()
        for (path,) in collect_rows(audit_df.select("target_path").dropna())
    )


def test_failed_load_recovers_from_staged_data(
    spark, xsds, frame_of, tmp_path, full_disk
):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_stages = set(checkpoint_dir.glob("*/load-*/parsed"))
    folder = str(tmp_path / "20240219")
    next_day = envelope(3, _build_otc_message("other"), "2024-02-20T10:00:00")
    envelopes = frame_of(
        envelope(1, _build_otc_message("m")), envelope(2, None), next_day
    )
    with pytest.raises(OSError, match="disk full"):
        load_days(envelopes, str(tmp_path), DAYS[:2], xsds)
    full_disk.undo()
    (stage_path,) = set(checkpoint_dir.glob("*/load-*/parsed")) - existing_stages
    staged_df = spark.read.parquet(str(stage_path))
    with pytest.raises(ValueError, match="20240220"):
        load_stage(staged_df, str(tmp_path / "both"))
    load_stage(staged_df, folder)
    counts = count_outputs(spark, [folder]).select("output", "n_rows")
    assert_rows(counts, [(name, 1) for name in OUTPUTS])


def test_task_retries_do_not_drop_or_duplicate_rows(spark, xsds, awkward_dir, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    envelopes = read_envelopes(spark, awkward_dir)
    load_batch(
        envelopes.mapInArrow(fail_first_attempt, envelopes.schema), str(tmp_path), xsds
    )
    counts = count_outputs(spark, [str(tmp_path)]).drop("batch")
    assert_matches_brute_force(counts, "ingest_messages", awkward_dir)


def test_failed_backfill_preserves_completed_runs(
    spark, landing, xsds, tmp_path, monkeypatch
):
    monkeypatch.setattr("rxintake.plans.ingest.DAYS_PER_RUN", 2)
    days = [*DAYS[:3], date(2030, 1, 1)]
    with pytest.raises(AnalysisException, match="20300101"):
        ingest_days(spark, landing, str(tmp_path), days, xsds)
    completion_flags = [
        is_complete(spark, folder) for folder in day_folders(str(tmp_path), days)
    ]
    assert completion_flags == [True, True, False, False]


def test_day_without_files_fails_before_any_write(spark, landing, xsds, tmp_path):
    with pytest.raises(AnalysisException, match="20200101"):
        ingest_days(spark, landing, str(tmp_path), [DAYS[0], date(2020, 1, 1)], xsds)
    assert get_file_mtimes(tmp_path) == {}


def test_new_xsd_element_becomes_column(spark, xsds, frame_of, tmp_path):
    xsd_texts = {
        **xsds.texts,
        NEW_XSD: xsds.texts[NEW_XSD].replace("lotNumber", "serial"),
    }
    envelopes = frame_of(
        envelope(1, _build_otc_message("007", "0042", after=tag("serial", "0815")))
    )
    load_batch(envelopes, str(tmp_path), XsdSet.from_texts(spark, xsd_texts))
    products = read_tables(spark, str(tmp_path))[PRODUCTS]
    codes = products.select("messageID", "dispensationGUID", "serial")
    assert_rows(codes, [("007", "0042", "0815")])


def test_inferred_schema_load_overwrites_all_tables(spark, xsds, frame_of, tmp_path):
    load_batch(
        frame_of(envelope(1, awkward.FULL_MESSAGE)),
        str(tmp_path),
        xsds,
        LoadOptions("old"),
    )
    options = LoadOptions("new", infer_schema=True)
    load_batch(
        frame_of(envelope(1, _build_otc_message("m"))), str(tmp_path), xsds, options
    )
    tables = read_tables(spark, str(tmp_path))
    assert set(tables) == set(TABLES)
    for table in tables.values():
        assert_rows(table.select("BatchDate"), [("new",)])


def test_inferred_schema_load_matches_declared_schema_counts(spark, data_dir):
    fields = ingest_inferred_schema(spark, data_dir).collect()
    feed = read_feed(data_dir)
    expected_counts = {name: n for name, n, _ in expected.output_counts(feed)}
    assert {
        field.output: field.n_values for field in fields if not field.path
    } == expected_counts
    assert not any(":" in field.path for field in fields)
    leaf_stats = {
        field.path.rpartition(".")[2]: (field.leaf_type, field.n_values)
        for field in fields
        if field.output == PRODUCTS
    }
    n_codes = sum(len(d.product.findall(".//substancecode")) for d in feed.products)
    assert leaf_stats["cnk"] == (
        "string",
        sum(d.cnk is not None for d in feed.products),
    )
    assert leaf_stats["substancecode"] == ("string", n_codes)
    assert leaf_stats["numberOfUnits"] == ("int", len(feed.products))


def test_inferred_schemas_are_consistent_and_preserve_codes(
    spark, xsds, frame_of, tmp_path
):
    party = tag(
        "hcparty", tag("id", "12345678901234567891"), tag("telecom", "+3221234567")
    )
    simple_message = message(
        "m", prescribed(party, product("g", details=tag("price", 2)))
    )
    loads = []
    for name, payload in {
        "plain": simple_message,
        "rich": awkward.FULL_MESSAGE,
    }.items():
        options = LoadOptions(infer_schema=True)
        load_batch(frame_of(envelope(1, payload)), str(tmp_path / name), xsds, options)
        loads.append(read_tables(spark, str(tmp_path / name)))
    assert all(loads[0][name].dtypes == loads[1][name].dtypes for name in TABLES)
    codes = loads[0][PRESCRIBERS].selectExpr(
        "id._VALUE AS ids", "telecom._VALUE AS phones"
    )
    assert_rows(codes, [(["12345678901234567891"], ["+3221234567"])])


def test_element_matching_xsd_wildcard_becomes_column(spark, xsds, frame_of, tmp_path):
    lot_element = '<xsd:element name="lotNumber" type="Code" minOccurs="0"/>'
    wildcard_element = """<xsd:element name="extras" minOccurs="0"><xsd:complexType><xsd:sequence>
        <xsd:any processContents="skip"/></xsd:sequence></xsd:complexType></xsd:element>"""
    xsd_texts = {
        **xsds.texts,
        NEW_XSD: xsds.texts[NEW_XSD].replace(lot_element, wildcard_element),
    }
    envelopes = frame_of(
        envelope(1, _build_otc_message("m", after=tag("extras", tag("seal", "+1E3"))))
    )
    load_batch(envelopes, str(tmp_path), XsdSet.from_texts(spark, xsd_texts))
    assert_rows(
        read_tables(spark, str(tmp_path))[PRODUCTS].select("extras.seal"),
        [([["+1E3"]],)],
    )


def test_preserves_overflow_and_malformed_envelope_fields(spark, xsds, tmp_path):
    extra_fields = {f"patient{i:04}": str(i) for i in range(1001)}
    malformed_record = {"envelope_id": "E-77", "received_at": "yesterday"}
    records = [
        {
            "smc": encode_base64(_build_otc_message("m")),
            "patient": "p",
            "patient_zip": "z",
            **extra_fields,
        },
        malformed_record,
    ]
    write_lines(tmp_path / "in.json", map(json.dumps, records))
    folder = str(tmp_path / "out")
    ingest(spark, str(tmp_path / "in.json"), folder, MESSAGE_SOURCE, xsds)
    tables = read_tables(spark, folder)
    patient_key = "||".join(["p", *extra_fields.values(), "z"])
    assert_rows(tables[MESSAGES].select("patientConcat"), [(patient_key,)])
    patient = tables[PATIENTS].first().asDict()
    stored_fields = patient | dict(patient["other_patient_attributes"])
    assert (
        extra_fields | {"patientConcat": patient_key}
    ).items() <= stored_fields.items()
    assert read_quarantine(spark, folder).first().other_members == malformed_record


def test_ingest_does_not_modify_outputs_of_other_sources(
    spark, landing, xsds, tmp_path
):
    output_dir = tmp_path / "out"
    for name in ("claims", "stock"):
        write_lines(tmp_path / f"{name}.json", ['{"n":1}'])
    ingest(spark, f"{tmp_path}/claims.json", str(output_dir), "claims")
    for source, input_glob in {
        MESSAGE_SOURCE: f"{landing}/*/*",
        "stock": f"{tmp_path}/stock.*",
    }.items():
        mtimes_before = get_file_mtimes(output_dir)
        ingest(spark, input_glob, str(output_dir), source, xsds)
        assert mtimes_before.items() < get_file_mtimes(output_dir).items()


def test_reloading_day_overwrites_manifest(spark, xsds, frame_of, tmp_path):
    for stamp, envelope_id in {"first": 1, "second": 2}.items():
        envelopes = frame_of(envelope(envelope_id, _build_otc_message("m")))
        load_days(envelopes, str(tmp_path), DAYS[:1], xsds, LoadOptions(stamp))
    manifest_df = read_manifests(spark, day_folders(str(tmp_path), DAYS[:1]))
    assert_rows(
        manifest_df.select("kind", "name", "BatchDate"),
        [("file", "file-2.json.gz", "second"), ("version", "3", "second")],
    )


def test_republishing_overwrites_managed_tables(spark, xsds, frame_of, tmp_path):
    for message_id in ("first", "second"):
        envelopes = frame_of(envelope(1, _build_otc_message(message_id)))
        table_names = publish_batch(envelopes, "published", xsds, str(tmp_path))
    assert [spark.table(name).count() for name in table_names] == [1] * len(TABLES)
    assert_rows(spark.table("published.messages").select("messageID"), [("second",)])
    assert {table.tableType for table in spark.catalog.listTables("published")} == {
        "MANAGED"
    }
    assert spark.catalog.currentDatabase() == "default"


def test_rejects_invalid_arguments(spark, tmp_path):
    with pytest.raises(ValueError, match="needs XSDs"):
        ingest(spark, str(tmp_path), str(tmp_path), MESSAGE_SOURCE)
    with pytest.raises(ValueError, match="outputs must be"):
        LoadOptions(outputs=["other"])
    with pytest.raises(ValueError, match="audited"):
        LoadOptions(outputs=[MESSAGES], audit_path=str(tmp_path))
