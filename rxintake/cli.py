"""Validate, load and monitor pharmacy dispensing messages."""

from __future__ import annotations

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rxintake.plans import current, patient_history, session_days
from rxintake.plans.ingest import MESSAGE_SOURCE, ingest, ingest_days
from rxintake.plans.load import load_stage, publish_batch, publish_days
from rxintake.plans.options import LoadOptions
from rxintake.plans.outputs import read_tables
from rxintake.plans.replay import replay_quarantine, upgrade_load
from rxintake.plans.tables import new_stamp
from rxintake.plans.writing import compact_outputs
from rxintake.queries.catalogue import all_queries
from rxintake.reports.integrity import check_tables, compare_loads
from rxintake.sinks import write_parquet
from rxintake.sources.landing import (
    ENVELOPE_FILES,
    read_envelope_files,
    read_landing_days,
    stream_landing,
)
from rxintake.sources.xsd import NEW_XSD, XSD_FILES, XsdSet
from rxintake.streaming import dispensations, monitors, resends
from rxintake.streaming.load import start_load
from rxintake.streaming.passthrough import start_pass_through

_MERGES = {
    "current": current.merge_days,
    "current-at-once": current.merge_at_once,
    "patient-history": patient_history.merge_days,
    "session-days": session_days.add_days,
}

_VALIDATING_STREAMS = {
    "first-copies": dispensations.start_first_copies,
    "live-totals": dispensations.start_live_totals,
    "rejections": monitors.start_hourly_rejections,
    "pharmacy-hours": monitors.start_pharmacy_hours,
    "resend-pairs": resends.start_resend_pairs,
}
_STREAMS = ("load", *_VALIDATING_STREAMS, "paths", "pass-through")

# Boolean LoadOptions fields, each enabled by a CLI flag of the same name.
_OPTION_FLAGS = ("infer_schema", "legacy_fingerprint", "boxed_values", "record_fields")

_MAX_DISPLAY_ROWS = 100


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("rxintake").setLevel(logging.INFO)
    return (
        args.run(SparkSession.getActiveSession() or _create_session(args.conf), args)
        or 0
    )


def _load(spark: SparkSession, args: Namespace) -> None:
    """Load JSON Lines files as one batch: messages into six tables, other sources unchanged."""
    xsds = _load_xsds(spark, args) if args.source == MESSAGE_SOURCE else None
    ingest(spark, args.input, args.output, args.source, xsds, _build_load_options(args))


def _load_days(spark: SparkSession, args: Namespace) -> None:
    """Load each day from LANDING/yyyyMM/yyyyMMdd into OUTPUT/yyyyMMdd."""
    xsds = _load_xsds(spark, args)
    options = _build_load_options(args)
    ingest_days(
        spark,
        args.landing,
        args.output,
        args.days,
        xsds,
        options,
        args.files,
        args.resume,
    )


def _load_stage(spark: SparkSession, args: Namespace) -> None:
    """Complete a load from a Parquet staging table of parsed messages."""
    load_stage(spark.read.parquet(args.stage), args.output)


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Load envelope files as one batch into six managed tables."""
    envelopes = read_envelope_files(spark, args.input)
    publish_batch(
        envelopes,
        args.database,
        _load_xsds(spark, args),
        args.location,
        _build_load_options(args),
    )


def _publish_days(spark: SparkSession, args: Namespace) -> None:
    """Combine the daily loads under OUTPUT and publish them as six managed tables."""
    publish_days(spark, args.output, args.days, args.database, args.location)


def _replay(spark: SparkSession, args: Namespace) -> None:
    """Revalidate quarantined messages against one XSD and add valid ones to their batch tables."""
    _show_outcomes(
        replay_quarantine(spark, args.folders, _load_xsds(spark, args), args.xsd_file)
    )


def _upgrade(spark: SparkSession, args: Namespace) -> None:
    """Migrate loaded batches to extended XSDs, adding new columns and newly valid messages."""
    _show_outcomes(upgrade_load(spark, args.folders, _load_xsds(spark, args)))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in daily streaming outputs."""
    compact_outputs(spark, args.folders)


def _compact_current(spark: SparkSession, args: Namespace) -> None:
    """Remove superseded versions from a table of current dispensations."""
    current.compact(spark, args.table)


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge daily landing data into a cumulative table."""
    envelopes = read_landing_days(spark, args.landing, args.days, args.files)
    _MERGES[args.kind](envelopes, _load_xsds(spark, args), args.table)


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Start or resume a streaming job on a landing root or on other JSON files."""
    if args.job == "pass-through":
        query = start_pass_through(spark, args.input, args.output, every=args.every)
    elif args.job == "load":
        envelopes = stream_landing(spark, args.input, args.files)
        xsds = _load_xsds(spark, args)
        query = start_load(
            envelopes, xsds, args.output, args.every, _build_load_options(args)
        )
    elif args.job == "paths":
        envelopes = stream_landing(spark, args.input, args.files)
        query = monitors.start_path_register(envelopes, args.output, every=args.every)
    else:
        envelopes = stream_landing(spark, args.input, args.files)
        xsds = _load_xsds(spark, args)
        query = _VALIDATING_STREAMS[args.job](
            envelopes, xsds, args.output, every=args.every
        )
    query.awaitTermination()


def _check(spark: SparkSession, args: Namespace) -> int:
    """Run cross-table integrity checks on a batch and fail on any violation."""
    violations = (
        check_tables(read_tables(spark, args.folder)).where("n_breaches > 0").collect()
    )
    for row in violations:
        print(f"{row.output}: {row.n_breaches} of {row.n_keys} keys {row.rule}")
    return 1 if violations else 0


def _compare(spark: SparkSession, args: Namespace) -> None:
    """Show column-level differences between two loads of the same envelopes."""
    _show(compare_loads(read_tables(spark, args.old), read_tables(spark, args.new)))


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query on a data directory."""
    result_df = all_queries()[args.name](spark, args.data)
    if args.output:
        write_parquet(result_df, args.output)
    else:
        _show(result_df)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rxintake", description=__doc__)
    parser.add_argument(
        "--conf", action="append", default=[], help="a Spark setting, KEY=VALUE"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *positional_args: str
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in positional_args:
            subparser.add_argument(argument)
        return subparser

    load = add_command("load", _load, "input", "output")
    load.add_argument("--source", default=MESSAGE_SOURCE, help="the name of the source")
    load_days = add_command("load-days", _load_days, "landing", "output")
    load_days.add_argument(
        "--resume", action="store_true", help="skip days that are complete"
    )
    add_command("load-stage", _load_stage, "stage", "output")
    publish = add_command("publish", _publish, "input", "database")
    publish_all = add_command("publish-days", _publish_days, "output", "database")
    replay = add_command("replay", _replay)
    replay.add_argument("--xsd-file", choices=XSD_FILES, default=NEW_XSD)
    upgrade = add_command("upgrade", _upgrade)
    compact = add_command("compact", _compact)
    add_command("compact-current", _compact_current, "table")
    merge = add_command("merge", _merge, "landing", "table")
    merge.add_argument("--kind", choices=_MERGES, required=True)
    stream = add_command("stream", _stream, "input", "output")
    stream.add_argument("--job", choices=_STREAMS, default="load")
    stream.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )
    add_command("check", _check, "folder")
    add_command("compare", _compare, "old", "new")
    query = add_command("query", _query)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of %(choices)s"
    )
    query.add_argument("data")
    query.add_argument("--output", help="write the whole result here, and show nothing")

    parser.set_defaults(stamp=None, audit=None)
    for subparser in (load, load_days, publish):
        subparser.add_argument(
            "--stamp", help="the BatchDate of all rows; by default the time"
        )
    for subparser in (load, load_days):
        subparser.add_argument(
            "--audit", help="a Parquet table to add audit records to"
        )
    for subparser in (load, load_days, publish, stream):
        for flag in _OPTION_FLAGS:
            subparser.add_argument(f"--{flag.replace('_', '-')}", action="store_true")
    for subparser in (publish, publish_all):
        subparser.add_argument(
            "--location", help="where to create the database if it is absent"
        )
    for subparser in (replay, upgrade, compact):
        subparser.add_argument(
            "folders", nargs="+", help="the folders of loaded batches"
        )
    for subparser in (load_days, publish_all, merge):
        subparser.add_argument(
            "days", nargs="+", type=date.fromisoformat, help="as YYYY-MM-DD"
        )
    for subparser in (load_days, merge, stream):
        subparser.add_argument(
            "--files", default=ENVELOPE_FILES, help="the files of a day folder"
        )
    for subparser in (load, load_days, publish, replay, upgrade, merge, stream):
        subparser.add_argument(
            "--xsds", help=f"the folder with {' and '.join(XSD_FILES)}"
        )
    return parser


def _create_session(settings: Sequence[str]) -> SparkSession:
    conf = {"spark.ui.enabled": "false"} | dict(
        setting.split("=", 1) for setting in settings
    )
    return SparkSession.builder.appName("rxintake").config(map=conf).getOrCreate()


def _load_xsds(spark: SparkSession, args: Namespace) -> XsdSet:
    if not args.xsds:
        raise SystemExit("rxintake: --xsds is needed to validate messages")
    return XsdSet.from_folder(spark, args.xsds)


def _build_load_options(args: Namespace) -> LoadOptions:
    flags = {name: getattr(args, name) for name in _OPTION_FLAGS}
    return LoadOptions(stamp=args.stamp or new_stamp(), audit_path=args.audit, **flags)


def _show_outcomes(outcomes: DataFrame) -> None:
    _show(outcomes.groupBy("reason", "released").agg(F.count("*"), F.sum("n_inserted")))


def _show(df: DataFrame) -> None:
    df.show(_MAX_DISPLAY_ROWS, truncate=60)
