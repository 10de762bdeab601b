"""Entry points for ingesting landing files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import SparkSession

from rxintake.plans.load import load_batch, load_days
from rxintake.plans.options import LoadOptions
from rxintake.plans.outputs import day_folders, is_complete
from rxintake.plans.passthrough import pass_through
from rxintake.sources.landing import (
    ENVELOPE_FILES,
    read_envelope_files,
    read_landing_days,
    read_lines,
)
from rxintake.sources.xsd import XsdSet

# The source whose files hold envelopes with dispensing messages.
MESSAGE_SOURCE = "single-message"

# Maximum days per pass. Limits a backfill's staged data and the work lost on failure.
DAYS_PER_RUN = 31


def ingest(
    spark: SparkSession,
    input_path: str,
    output_path: str,
    source: str,
    xsds: XsdSet | None = None,
    options: LoadOptions | None = None,
) -> None:
    """Load the JSON Lines files that match ``input_path`` into the folder ``output_path``.

    The source ``single-message`` is validated against ``xsds`` and loaded as one batch into six
    tables and a quarantine. Any other source is converted to Parquet unchanged, in a folder
    named after the input's base name up to its first dot, or after the source if that part of
    the name is a glob pattern. In both cases, only this call's outputs are overwritten.
    """
    if source == MESSAGE_SOURCE:
        if xsds is None:
            raise ValueError(f"the source {MESSAGE_SOURCE!r} needs XSDs")
        load_batch(read_envelope_files(spark, input_path), output_path, xsds, options)
        return
    stem = input_path.rstrip("/").rpartition("/")[2].partition(".")[0]
    dataset = stem if re.fullmatch(r"[^*?\[\]{}\\]+", stem) else source
    pass_through(read_lines(spark, input_path), output_path, dataset)


def ingest_days(
    spark: SparkSession,
    landing_root: str,
    output_root: str,
    days: Sequence[date],
    xsds: XsdSet,
    options: LoadOptions | None = None,
    file_pattern: str = ENVELOPE_FILES,
    resume: bool = False,
) -> list[date]:
    """Load each day from ``landing_root/yyyyMM/yyyyMMdd`` into ``output_root/yyyyMMdd``.

    Each day overwrites only its own output, so any day can be reloaded. With ``resume``, days
    whose last load completed are skipped. A day without landing files raises an error, and its
    existing output is preserved. Returns the days that were loaded.
    """
    days = sorted(set(days))
    if resume:
        folders = day_folders(output_root, days)
        days = [
            day for day, folder in zip(days, folders) if not is_complete(spark, folder)
        ]
    for start in range(0, len(days), DAYS_PER_RUN):
        run_days = days[start : start + DAYS_PER_RUN]
        envelopes = read_landing_days(spark, landing_root, run_days, file_pattern)
        load_days(envelopes, output_root, run_days, xsds, options)
    return days
