"""XSD validation and parsing of messages, in one map-only pass inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from rxintake.execution import evaluate_once
from rxintake.functions.text import (
    is_blank,
    may_have_comments_or_pis,
    sanitize_xml,
    strip_comments_and_pis,
)
from rxintake.message import prune_message_schema
from rxintake.operators.decode import PAYLOAD, TEXT, VERSION, decode
from rxintake.sources.xsd import NEW_XSD, OLD_XSD, XsdSet, xsd_for

ACCEPTED = "accepted"
BAD_JSON = "bad_json"
MISSING_PAYLOAD = "missing_payload"
BAD_BASE64 = "bad_base64"
INVALID_XML = "invalid_xml"

_CORRUPT = "corruptRecords"


def validate(
    envelopes: DataFrame,
    xsds: XsdSet,
    schema: StructType | None = None,
    xsd_file: str | None = None,
) -> DataFrame:
    """Decode and validate each envelope, adding ``xsd_file`` and ``status`` columns.

    The message version selects the XSD, unless ``xsd_file`` overrides it for all rows. If ``schema``
    is given, the same pass also adds ``parsed``, the typed struct of each accepted message.
    Malformed payloads never raise an error. Supports batch and streaming DataFrames.
    """
    text, parsed = F.col(TEXT), F.col("tree")
    selected_xsd = (
        F.when(text.isNotNull(), xsd_file) if xsd_file else xsd_for(F.col(VERSION))
    )
    xml = F.col("xml")
    if schema is not None:
        # Stripping comments is only safe for valid XML, so validate first; see parse_xml.
        is_valid_xml = _from_xml_by_version(xml, None, xsds)[_CORRUPT].isNull()
        xml = F.when(
            may_have_comments_or_pis(xml),
            F.when(is_valid_xml, strip_comments_and_pis(xml)),
        ).otherwise(xml)
    parsed_df = (
        decode(envelopes)
        .withColumns({"xsd_file": selected_xsd, "xml": sanitize_xml(text)})
        .withColumn("xml", xml)
        .withColumn("tree", _from_xml_by_version(F.col("xml"), schema, xsds))
    )

    passed_validation = parsed.isNotNull() & parsed[_CORRUPT].isNull()
    status = (
        F.when(passed_validation, ACCEPTED)
        .when(text.isNotNull(), INVALID_XML)
        .when(is_blank(F.col(PAYLOAD)), MISSING_PAYLOAD)
        .otherwise(BAD_BASE64)
    )
    if "corrupt_line" in envelopes.columns:
        status = F.when(F.col("corrupt_line").isNotNull(), BAD_JSON).otherwise(status)
    output_cols = {"status": status}
    if schema is not None:
        output_cols["parsed"] = F.when(passed_validation, parsed.dropFields(_CORRUPT))
    return evaluate_once(parsed_df, **output_cols).drop("xml", "tree", "n_prefixes")


def parse_accepted_messages(
    envelopes: DataFrame, xsds: XsdSet, *elements: str
) -> DataFrame:
    """Return the valid envelopes, parsing only the identifying elements and ``elements``."""
    return accepted(
        validate(envelopes, xsds, prune_message_schema(*elements, whole=xsds.schema))
    )


def is_accepted() -> Column:
    """Return a predicate matching rows that passed :func:`validate`."""
    return F.col("status") == ACCEPTED


def accepted(validation_results: DataFrame) -> DataFrame:
    """Return the accepted envelopes without their raw payload and decoded text."""
    return validation_results.where(is_accepted()).drop(
        PAYLOAD, TEXT, "corrupt_line", "xsd_file", "status"
    )


def rejected(validation_results: DataFrame) -> DataFrame:
    """Return the rejected envelopes with their original columns, decoded text and ``reason``."""
    rejected_df = validation_results.where(~is_accepted()).drop("parsed", "xsd_file")
    return rejected_df.withColumnRenamed("status", "reason")


def is_valid(text: Column, xsd_path: str) -> Column:
    """Check whether ``text`` is well-formed XML that conforms to the XSD at ``xsd_path``."""
    xml = sanitize_xml(text)
    return xml.isNotNull() & _from_xml(xml, None, xsd_path)[_CORRUPT].isNull()


def parse_xml(text: Column, schema: StructType) -> Column:
    """Parse XML that is known to be valid into a typed struct.

    Comments are stripped first, since Spark keeps only the last part of a value split by a comment.
    """
    xml = sanitize_xml(text)
    return F.from_xml(
        F.when(may_have_comments_or_pis(text), strip_comments_and_pis(xml)).otherwise(
            xml
        ),
        schema,
    )


def _from_xml_by_version(
    text: Column, schema: StructType | None, xsds: XsdSet
) -> Column:
    parsed_old, parsed_new = (
        _from_xml(text, schema, xsds.paths[name]) for name in (OLD_XSD, NEW_XSD)
    )
    return F.when(F.col("xsd_file") == OLD_XSD, parsed_old).otherwise(parsed_new)


def _from_xml(text: Column, schema: StructType | None, xsd_path: str) -> Column:
    fields = [*(schema or ()), StructField(_CORRUPT, StringType())]
    options = {"rowValidationXSDPath": xsd_path, "columnNameOfCorruptRecord": _CORRUPT}
    return F.from_xml(text, StructType(fields), options)
