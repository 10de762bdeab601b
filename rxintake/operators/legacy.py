"""Legacy column-wise compound fingerprint, as stored in tables written by earlier loads."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rxintake.functions.compounds import (
    COMPOUND_PATH,
    SEGMENT_SEPARATOR,
    legacy_fingerprint_segment,
)
from rxintake.message import ARRIVAL_ORDER, COMPOUNDS, GUID
from rxintake.operators.align import TypedColumn
from rxintake.operators.skew import concat_in_order


def build_columnwise_segments(
    dispensations: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the fingerprint segment (``compoundsID``) and arrival order of each row with a GUID."""
    return select_segment_records(with_columnwise_segment(dispensations), group_cols)


def with_columnwise_segment(dispensations: DataFrame) -> DataFrame:
    """Add each row's segment as ``compoundsID``. Without duplicates, this is the full fingerprint."""
    compounds = TypedColumn.of(dispensations, "product").at(COMPOUND_PATH).to(COMPOUNDS)
    return dispensations.withColumn(
        "compoundsID", legacy_fingerprint_segment(compounds)
    )


def select_segment_records(df: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Like :func:`build_columnwise_segments`, for rows whose segment is already computed."""
    with_guid_df = df.where(F.col(GUID).isNotNull())
    return with_guid_df.select(
        *group_cols, "messageID", GUID, *ARRIVAL_ORDER, "compoundsID"
    )


def columnwise_fingerprints(
    segments: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Aggregate staged segments into ``compoundsID`` and ``n_copies`` per message and GUID.

    The fingerprint concatenates all segments, including duplicates, in arrival order.
    """
    key_cols = [*group_cols, "messageID", GUID]
    fingerprints = concat_in_order(
        segments, key_cols, "compoundsID", ARRIVAL_ORDER, SEGMENT_SEPARATOR
    )
    return fingerprints.withColumnRenamed("n_texts", "n_copies")
