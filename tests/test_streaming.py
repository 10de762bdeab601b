"""Streaming results match batch results regardless of input order, restarts or replays."""

import re
from datetime import date

import pytest
from pyspark.errors import PySparkException

from rxintake import LoadOptions, ingest_days
from rxintake.plans.outputs import (
    count_files,
    count_outputs,
    day_folders,
    day_from_batch,
    read_tables,
)
from rxintake.plans.tables import OUTPUTS
from rxintake.plans.writing import compact_outputs
from rxintake.reports.integrity import check_tables
from rxintake.sources.landing import stream_landing
from rxintake.storage import publish_files
from rxintake.streaming import dispensations, monitors, passthrough, resends
from rxintake.streaming.load import start_load
from tests import awkward
from tests.brute_force import messages as expected
from tests.brute_force.feed import deduplicate_by, read_feed
from tests.builders import (
    compound,
    envelope,
    write_landing_files,
    message,
    over_the_counter,
    product,
    write_lines,
)
from tests.comparison import assert_matches_brute_force, assert_rows, collect_rows

ENVELOPES = sorted(awkward.envelopes(), key=lambda envelope: envelope["received_at"])
INTERLEAVED_BATCHES = [ENVELOPES[start::3] for start in (2, 0, 1)]
ORDERED_BATCHES = [ENVELOPES[:20], ENVELOPES[20:34], ENVELOPES[34:]]


def _delete_last_commit(output_dir):
    """Delete the last checkpoint commit to simulate a crash between write and commit."""
    commits_dir = output_dir / "_checkpoint" / "commits"
    batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(batch_id)).unlink()
    (commits_dir / f".{batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def streamed(spark, tmp_path):
    """Provide a runner that streams each batch, replays the second and returns the output path."""

    def run(start_query, *args, deliveries=INTERLEAVED_BATCHES):
        landing_dir = tmp_path / "landing"
        output_dir = tmp_path / "output"
        for batch_id, envelopes in enumerate(deliveries):
            write_landing_files(landing_dir, envelopes, prefix=f"{batch_id}-")
            start_query(
                stream_landing(spark, str(landing_dir)), *args, str(output_dir)
            ).awaitTermination()
            if batch_id == 1:
                _delete_last_commit(output_dir)
        return str(output_dir)

    return run


def test_streaming_load_writes_complete_daily_tables(
    spark, streamed, xsds, awkward_dir
):
    day_dirs = day_folders(
        streamed(start_load, xsds), list(read_feed(awkward_dir).days)
    )
    counts_df = count_outputs(spark, day_dirs).select(
        day_from_batch(), "output", "n_rows"
    )
    assert_matches_brute_force(counts_df, "stream_ingest", awkward_dir)
    assert_rows(
        check_tables(read_tables(spark, day_dirs[0])).where("n_breaches > 0"), []
    )


def _read_output_rows(spark, day_dir):
    """Return each output's sorted rows from a plain Spark read, excluding BatchDate."""
    readers = {name: spark.read.format(name.split(".")[1]) for name in OUTPUTS}
    output_dfs = {
        name: reader.load(f"{day_dir}/{name}") for name, reader in readers.items()
    }
    return {
        name: sorted(
            map(str, collect_rows(df.select(sorted(df.columns)).drop("BatchDate")))
        )
        for name, df in output_dfs.items()
    }


@pytest.mark.parametrize("is_legacy", [False, True])
def test_mixed_streaming_batch_and_compaction_match_fresh_load(
    spark, xsds, tmp_path, monkeypatch, is_legacy
):
    monkeypatch.setattr("rxintake.streaming.load.DELIVERIES_PER_COMPACTION", 1)
    landing_dir = tmp_path / "landing"
    output_root = str(tmp_path / "days")
    day = date(2024, 2, 19)
    (day_dir,) = day_folders(output_root, [day])
    options = LoadOptions(legacy_fingerprint=is_legacy, boxed_values=is_legacy)

    def land_file(envelope_id, *guids, **overrides):
        compounded_products = [
            product(guid, compounds=[compound(guid, 1, "2")]) for guid in guids
        ]
        sale = envelope(
            envelope_id,
            message("m", over_the_counter(*compounded_products)),
            **overrides,
        )
        write_landing_files(
            landing_dir,
            [sale, envelope(envelope_id + 30, "no XML")],
            prefix=f"{envelope_id}-",
        )

    def run_stream():
        envelopes_df = stream_landing(spark, str(landing_dir))
        start_load(envelopes_df, xsds, output_root, options=options).awaitTermination()

    land_file(1, "a")
    run_stream()
    land_file(2, "a", "b")
    ingest_days(spark, str(landing_dir), output_root, [day], xsds, options)
    land_file(3, "b", "c", patientInsurer="new")
    run_stream()
    compact_outputs(spark, [day_dir])
    assert_rows(count_files(spark, [day_dir]).select("n_data_files").distinct(), [(1,)])
    land_file(4, "a", "d", patient="p2")
    run_stream()

    ingest_days(spark, str(landing_dir), f"{tmp_path}/fresh", [day], xsds, options)
    assert _read_output_rows(spark, day_dir) == _read_output_rows(
        spark, f"{tmp_path}/fresh/20240219"
    )


def test_partially_written_micro_batch_completes_on_restart(
    spark, xsds, tmp_path, monkeypatch
):
    landing_dir = tmp_path / "landing"
    output_root = str(tmp_path / "days")
    published = []
    write_landing_files(
        landing_dir,
        [envelope(1, message("m", over_the_counter(product("g")))), envelope(2, None)],
    )

    def fail_after_third_publish(*args):
        published.append(publish_files(*args))
        if len(published) == 3:
            raise OSError("connection lost")

    def run_stream(**load_options):
        envelopes_df = stream_landing(spark, str(landing_dir))
        start_load(
            envelopes_df, xsds, output_root, options=LoadOptions(**load_options)
        ).awaitTermination()

    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="connection lost"
    ):
        patch.setattr("rxintake.plans.writing.publish_files", fail_after_third_publish)
        run_stream()
    with pytest.raises(PySparkException, match="another layout"):
        run_stream(boxed_values=True)
    run_stream()
    counts_df = count_outputs(spark, [f"{output_root}/20240219"]).select(
        "output", "n_rows"
    )
    assert_rows(counts_df, [(name, 1) for name in OUTPUTS])


def test_deduplication_keeps_dispensation_from_first_micro_batch(
    spark, streamed, xsds, awkward_dir
):
    output_dir = streamed(dispensations.start_first_copies, xsds)
    batch_by_envelope = {
        row["envelope_id"]: n
        for n, rows in enumerate(INTERLEAVED_BATCHES)
        for row in rows
    }
    records = sorted(
        read_feed(awkward_dir).dispensations,
        key=lambda d: batch_by_envelope[d.envelope_id],
    )
    assert_rows(
        dispensations.read_first_copies(spark, output_dir),
        [
            (*d.key, d.envelope_id, d.cnk, d.units)
            for d in deduplicate_by(records, lambda d: d.key)
        ],
    )


@pytest.mark.parametrize(
    "deliveries", [INTERLEAVED_BATCHES, INTERLEAVED_BATCHES[::-1], ORDERED_BATCHES]
)
def test_live_totals_reflect_latest_records(
    spark, streamed, xsds, awkward_dir, deliveries
):
    output_dir = streamed(dispensations.start_live_totals, xsds, deliveries=deliveries)
    totals_df = dispensations.read_live_totals(spark, output_dir)
    assert_matches_brute_force(totals_df, "stream_live_totals", awkward_dir)
    current_df = dispensations.read_live_dispensations(spark, output_dir)
    assert_matches_brute_force(current_df, "merge_current_dispensations", awkward_dir)


def test_amendment_skips_unrelated_batch_partitions(spark, xsds, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"
    for batch_id, guid in enumerate(["old", "other", "old"]):
        for file in output_dir.glob("winners/delivery=1/*.parquet"):
            file.write_text("made unreadable for the test")
        payload = message("m", over_the_counter(product(guid, units=10**batch_id)))
        write_landing_files(landing_dir, [envelope(batch_id, payload)])
        envelopes_df = stream_landing(spark, str(landing_dir))
        dispensations.start_live_totals(
            envelopes_df, xsds, str(output_dir)
        ).awaitTermination()
    assert_rows(
        dispensations.read_live_totals(spark, str(output_dir)),
        [("00000001", 2, 0, 110)],
    )


def test_totals_are_correct_when_clock_moves_backward(spark, xsds, tmp_path):
    landing_dir = tmp_path / "landing"
    output_dir = tmp_path / "output"

    def run_stream():
        envelopes_df = stream_landing(spark, str(landing_dir))
        dispensations.start_live_totals(
            envelopes_df, xsds, str(output_dir)
        ).awaitTermination()

    for units in (1, 5):
        write_landing_files(
            landing_dir,
            [
                envelope(
                    units, message("m", over_the_counter(product("g", units=units)))
                )
            ],
        )
        run_stream()
    _delete_last_commit(output_dir)
    offsets_file = output_dir / "_checkpoint" / "offsets" / "1"
    offsets_file.write_text(
        re.sub(r'(?<="batchTimestampMs":)\d+', "1000", offsets_file.read_text())
    )
    offsets_file.with_name(".1.crc").unlink(missing_ok=True)
    run_stream()
    assert_rows(
        dispensations.read_live_totals(spark, str(output_dir)), [("00000001", 1, 0, 5)]
    )


def test_rejections_are_counted_by_hour(spark, streamed, xsds, awkward_dir):
    hourly_df = monitors.read_hourly_rejections(
        spark, streamed(monitors.start_hourly_rejections, xsds)
    )
    assert_matches_brute_force(hourly_df, "stream_rejections_hourly", awkward_dir)


def test_running_stream_ingests_new_files(spark, xsds, awkward_dir, tmp_path):
    output_dir = str(tmp_path / "output")
    landing_dir = tmp_path / "landing"
    envelopes_df = stream_landing(spark, str(landing_dir))
    query = monitors.start_hourly_rejections(
        envelopes_df, xsds, output_dir, every="100 milliseconds"
    )
    try:
        for batch_id, batch in enumerate(ORDERED_BATCHES):
            # Files must appear atomically, so stage them elsewhere and hard-link them in.
            write_landing_files(tmp_path / str(batch_id), batch, prefix=f"{batch_id}-")
            for file in (tmp_path / str(batch_id)).rglob("*.gz"):
                target = landing_dir.joinpath(*file.parts[-3:])
                target.parent.mkdir(parents=True, exist_ok=True)
                target.hardlink_to(file)
            query.processAllAvailable()
        # The previous call may have returned on a listing taken before the last files appeared.
        query.processAllAvailable()
    finally:
        query.stop()
    hourly_df = monitors.read_hourly_rejections(spark, output_dir)
    assert_matches_brute_force(hourly_df, "stream_rejections_hourly", awkward_dir)


def test_path_registry_contains_every_path(spark, streamed, awkward_dir):
    registry_df = monitors.read_path_register(
        spark, streamed(monitors.start_path_register)
    )
    assert_matches_brute_force(registry_df, "stream_new_paths", awkward_dir)


def test_late_envelopes_are_quarantined_and_resends_deduplicated(
    spark, streamed, xsds, awkward_dir
):
    output_dir = streamed(monitors.start_pharmacy_hours, xsds)
    expected_rows = list(expected.stream_pharmacy_hourly(read_feed(awkward_dir)))
    assert_rows(monitors.read_pharmacy_hours(spark, output_dir), expected_rows)
    late_df = spark.read.parquet(f"{output_dir}/{monitors.LATE_ENVELOPES}").select(
        "envelope_id"
    )
    assert late_df.distinct().count() == sum(n_late for *_, n_late in expected_rows) > 0


def test_envelope_with_null_received_at_is_quarantined(spark, streamed, xsds):
    deliveries = [[envelope(7, message("m"), received_at=None)]]
    output_dir = streamed(monitors.start_pharmacy_hours, xsds, deliveries=deliveries)
    quarantined_df = spark.read.parquet(f"{output_dir}/{monitors.UNSTAMPED_ENVELOPES}")
    assert_rows(quarantined_df.select("envelope_id"), [(7,)])


@pytest.mark.parametrize("deliveries", [ORDERED_BATCHES, INTERLEAVED_BATCHES])
def test_resends_are_paired_across_micro_batches(
    spark, streamed, xsds, awkward_dir, monkeypatch, deliveries
):
    monkeypatch.setattr(resends, "BLOCK_SIZE", 1)
    output_dir = streamed(resends.start_resend_pairs, xsds, deliveries=deliveries)
    pairs_df = resends.read_resend_pairs(spark, output_dir)
    assert not pairs_df.isEmpty()
    assert_matches_brute_force(pairs_df, "stream_resend_match", awkward_dir)


def test_resend_arriving_one_week_late_is_paired(spark, streamed, xsds):
    deliveries = [
        [envelope(1, message("m")[:-1], "2024-03-31T01:30:00")],
        [envelope(2, message("other"), "2024-04-07T10:00:00")],
        [envelope(3, message("m"), "2024-03-31T03:30:00")],
    ]
    output_dir = streamed(resends.start_resend_pairs, xsds, deliveries=deliveries)
    assert_rows(resends.read_resend_pairs(spark, output_dir), [(1, 3, "m", 7200)])


def test_passthrough_ingests_exactly_once_under_schema_drift(
    spark, awkward_dir, tmp_path
):
    files = list(awkward.feed_lines().items())
    output_dir = tmp_path / "output"
    for start in range(3):
        for path, lines in files[start::3]:
            write_lines(tmp_path / path, lines)
        pattern = f"{tmp_path}/landing/other/*"
        passthrough.start_pass_through(
            spark, pattern, str(output_dir)
        ).awaitTermination()
        _delete_last_commit(output_dir)

    counts_df = passthrough.count_by_file(spark, str(output_dir))
    relative_path_df = counts_df.selectExpr(
        "substring_index(file_path, '/', -3)", *counts_df.columns[1:]
    )
    assert_matches_brute_force(relative_path_df, "stream_passthrough", awkward_dir)
    shapes_df = passthrough.read_dataset(spark, str(output_dir), "shapes")
    assert_rows(
        shapes_df.select("big", "flag").dropna("all"), [(1.0, None), (1e20, True)]
    )
    keys_df = passthrough.read_dataset(spark, str(output_dir), "keys")
    assert_rows(keys_df.select("id_", "ID").dropna("all"), [(1, 2), (3, None)])
    columns = [
        "delivery",
        "shape",
        "_file_path_",
        "_corrupt_record_",
        "_corrupt_record",
    ]
    schema = ", ".join(f"{name} string" for name in columns)
    raw_df = spark.read.schema(schema).parquet(f"{output_dir}/keys")
    assert_rows(
        raw_df.select(columns).dropna(thresh=2),
        [("express", "box", "mine", "fine", None)],
    )
