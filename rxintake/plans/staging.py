"""Staging steps shared by batch and streaming loads.

Each envelope is read, validated and parsed once into the first staging dataset, regardless of the
number of batches. Dispensations, distinct patients and rejected envelopes are then staged,
partitioned by batch, and every output is derived from one of these three datasets. Only
dispensations with a potentially duplicate key are shuffled.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType

from rxintake.execution import cluster_by_column, run_concurrently, sized_for
from rxintake.functions.patients import patient_key
from rxintake.message import GUID, OPTIONAL_SUBTREES
from rxintake.operators.align import TypedColumn
from rxintake.operators.decode import PAYLOAD, TEXT
from rxintake.operators.dedupe import (
    deduplicate_dispensations,
    build_duplicate_key_filter,
    split_by_filter,
)
from rxintake.operators.dispense import dispensations, with_product_count
from rxintake.operators.inference import infer_schema
from rxintake.operators.legacy import (
    columnwise_fingerprints,
    select_segment_records,
    with_columnwise_segment,
)
from rxintake.operators.validate import (
    accepted,
    is_accepted,
    parse_xml,
    rejected,
    validate,
)
from rxintake.plans.keys import DIGEST, key_digest, drop_known_keys
from rxintake.plans.manifest import build_manifest_rows
from rxintake.plans.options import LoadOptions
from rxintake.plans.outputs import BATCH, MANIFEST, SEGMENTS
from rxintake.plans.tables import (
    MESSAGES,
    PATIENTS,
    QUARANTINE,
    build_keyed_tables,
    patient_table,
    select_table_columns,
)
from rxintake.sinks import logged_step
from rxintake.sources.landing import with_new_patient_columns
from rxintake.sources.xsd import XsdSet
from rxintake.storage import join_path, stage

# Deduplication key for dispensations, also the grouping key for the legacy fingerprint.
DEDUP_KEY = (BATCH, "messageID", GUID)


def stage_validation_results(
    envelopes: DataFrame,
    xsds: XsdSet,
    staging_dir: str,
    options: LoadOptions,
    xsd_file: str | None = None,
) -> DataFrame:
    """Stage each envelope's status, plus its parsed XML if accepted or payload and text if not.

    The parsed struct includes every element declared in the XSDs. Additional elements are inferred
    on request, or whenever an XSD allows them, so that valid elements are never dropped.
    """
    path = join_path(staging_dir, "parsed")
    with logged_step("parse", target=path):
        if options.infer_schema or xsds.needs_inference:
            unparsed = _nullify_if_accepted(
                validate(envelopes, xsds, xsd_file=xsd_file), PAYLOAD
            )
            results = _parse_with_inferred_schema(
                stage(unparsed, join_path(staging_dir, "texts")), xsds
            )
        else:
            results = validate(envelopes, xsds, xsds.schema, xsd_file)
        unneeded_cols = [PAYLOAD] if options.record_fields else [PAYLOAD, TEXT]
        results = with_product_count(_nullify_if_accepted(results, *unneeded_cols))
        return stage(results, path, dictionaries=False)


def stage_outputs(
    validation_results: DataFrame,
    staging_dir: str,
    options: LoadOptions,
    xsds: XsdSet | None = None,
    known: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Build the requested outputs and ledger per ``batch`` from :func:`stage_validation_results`.

    ``xsds`` provides the field types when the manifest records fields. Incremental loads pass the
    existing key digests of their batches as ``known`` and get back only the new table rows.
    """
    run_timestamp = options.stamp
    output_names = options.outputs
    messages = _with_envelope_columns(
        with_new_patient_columns(accepted(validation_results))
    )
    frames = {MESSAGES: _extract_dispensations(messages)}
    ledger = {}
    if options.legacy_fingerprint:
        frames[MESSAGES] = with_columnwise_segment(frames[MESSAGES])
    if PATIENTS in output_names:
        patients = patient_table(
            messages.where("n_products > 0"), run_timestamp, [BATCH]
        )
        frames[PATIENTS] = cluster_by_column(patients, BATCH)
    if QUARANTINE in output_names:
        frames[QUARANTINE] = cluster_by_column(
            rejected(validation_results).drop("n_products"), BATCH
        )
    frames[MANIFEST] = build_manifest_rows(
        validation_results, run_timestamp, xsds if options.record_fields else None
    )

    def stage_new_rows(name: str) -> DataFrame:
        rows = frames[name]
        needs_key_lookup = known is not None and name in (MESSAGES, PATIENTS)
        if needs_key_lookup:
            rows = rows.select("*", key_digest(name, rows))
        rows = _stage_by_batch(rows, staging_dir, name)
        if name == MESSAGES:
            if options.legacy_fingerprint:
                ledger[SEGMENTS] = select_segment_records(rows, [BATCH])
            rows = _deduplicate_staged(rows, staging_dir, options.legacy_fingerprint)
        if needs_key_lookup:
            rows = drop_known_keys(rows, known, staging_dir).drop(DIGEST)
        return rows

    with logged_step("dedupe", BatchDate=run_timestamp), sized_for(validation_results):
        writes = [partial(stage_new_rows, name) for name in frames]
        staged = dict(
            zip(frames, run_concurrently(validation_results.sparkSession, writes))
        )
    tables = build_keyed_tables(
        staged.pop(MESSAGES), run_timestamp, output_names, [BATCH], options.boxed_values
    )
    return tables | staged | ledger


def _stage_by_batch(rows: DataFrame, staging_dir: str, name: str) -> DataFrame:
    return stage(rows, join_path(staging_dir, name), [BATCH], dictionaries=False)


def _extract_dispensations(messages: DataFrame) -> DataFrame:
    """Extract dispensations, null-filling missing subtrees so their tables are still overwritten."""
    df = dispensations(messages)
    missing_subtrees = {
        name: dtype
        for name, dtype in OPTIONAL_SUBTREES.items()
        if name not in df.columns
    }
    null_cols = [
        F.lit(None).cast(dtype).alias(name) for name, dtype in missing_subtrees.items()
    ]
    return select_table_columns(df, [BATCH]).select("*", *null_cols)


def _deduplicate_staged(
    copies: DataFrame, staging_dir: str, legacy_fingerprint: bool
) -> DataFrame:
    """Keep the first row received per key, without shuffling or restaging known-unique rows."""
    duplicate_filter = stage(
        build_duplicate_key_filter(copies, DEDUP_KEY), join_path(staging_dir, "repeats")
    )
    if duplicate_filter.isEmpty():
        return copies
    candidates, unique_rows = split_by_filter(copies, duplicate_filter, DEDUP_KEY)
    deduplicated = deduplicate_dispensations(candidates, [BATCH])
    if legacy_fingerprint:
        fingerprints = columnwise_fingerprints(
            select_segment_records(candidates, [BATCH]), [BATCH]
        )
        fingerprints = fingerprints.drop("n_copies")
        deduplicated = deduplicated.drop("compoundsID").join(
            fingerprints, list(DEDUP_KEY), "left"
        )
    return unique_rows.unionByName(
        _stage_by_batch(cluster_by_column(deduplicated, BATCH), staging_dir, "firsts")
    )


def _nullify_if_accepted(validation_results: DataFrame, *columns: str) -> DataFrame:
    """Set large columns to null for accepted envelopes once only the quarantine needs them."""
    return validation_results.withColumns(
        {name: F.when(~is_accepted(), F.col(name)) for name in columns}
    )


def _parse_with_inferred_schema(
    validation_results: DataFrame, xsds: XsdSet
) -> DataFrame:
    """Parse accepted messages with a schema inferred from those messages only.

    This prevents an invalid message from turning a key field into an array.
    """
    schema = infer_schema(validation_results.where(is_accepted()), xsds.schema)
    return validation_results.withColumn(
        "parsed", F.when(is_accepted(), parse_xml(F.col(TEXT), schema))
    )


def _with_envelope_columns(messages: DataFrame) -> DataFrame:
    """Add missing envelope columns. For ordering, ``envelope_id`` falls back to a content hash."""
    string_cols = {
        name: TypedColumn.of(messages, name).to(StringType())
        for name in ("operation", "patient")
    }
    content_hash = F.xxhash64(
        *string_cols.values(), patient_key(messages.columns), "parsed"
    )
    envelope_id = F.coalesce(
        TypedColumn.of(messages, "envelope_id").to(LongType()), content_hash
    )
    return messages.withColumns({**string_cols, "envelope_id": envelope_id})
