"""Actionable validation errors for the senders of rejected messages.

Spark's validator only reports that a message is invalid. To find the cause, rejected messages
are split into elements and joined on path with the rules of the applicable XSD. Each rule is
a column expression, so every error in a message is reported, not just the first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxintake.execution import create_literal_df
from rxintake.functions.constants import lookup_value
from rxintake.functions.lists import flatten_non_null
from rxintake.functions.text import WHITESPACE, parse_iso_date, trim_whitespace
from rxintake.operators.decode import TEXT
from rxintake.operators.validate import INVALID_XML
from rxintake.operators.xml_nodes import extract_outlines
from rxintake.reports.validation import extract_message_id, extract_sender_id
from rxintake.sources.xsd import XsdSet
from rxintake.sources.xsd_rules import RULE_COLUMNS, parse_element_rules

UNEXPLAINED = "unexplained"

_DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)"
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_ZONE = r"(Z|[+-][0-9]{2}:[0-5][0-9])?"

# Regular expressions for the lexical forms of the built-in XSD types.
_LEXICAL_FORMS = {
    "boolean": "true|false|1|0",
    "decimal": _DECIMAL,
    "double": rf"{_DECIMAL}([eE][+-]?[0-9]+)?|-?INF|NaN",
    "int": "[+-]?[0-9]+",
    "integer": "[+-]?[0-9]+",
    "long": "[+-]?[0-9]+",
    "positiveInteger": r"\+?0*[1-9][0-9]*",
    "date": _DAY + _ZONE,
    "dateTime": rf"{_DAY}T([01][0-9]|2[0-4]):[0-5][0-9]:[0-5][0-9](\.[0-9]+)?{_ZONE}",
}


def find_validation_errors(validation_results: DataFrame, xsds: XsdSet) -> DataFrame:
    """Return one row per validation error in each envelope rejected as invalid XML.

    ``rule`` is the error type, ``path`` the affected element and ``location`` its position in
    the message. ``expected`` describes the constraint and ``found`` the actual value. An
    envelope that violates no supported rule still gets a row, marked ``unexplained``.
    """
    id_columns = [
        "envelope_id",
        "batch_day",
        "nihiiPharmacyNumber",
        "messageID",
        "xsd_file",
    ]
    invalid = validation_results.where(F.col("status") == INVALID_XML)
    rule_rows = [
        {"xsd_file": name, **rule}
        for name, xsd_text in xsds.texts.items()
        for rule in parse_element_rules(xsd_text)
    ]
    with_ids = invalid.select("*", extract_sender_id(), extract_message_id())
    elements = extract_outlines(
        with_ids, TEXT, [rule["path"] for rule in rule_rows], id_columns
    )
    # Safe to broadcast: there is one rule per XSD path, regardless of feed size.
    rule_schema = f"xsd_file string, {RULE_COLUMNS}"
    rules = F.broadcast(
        create_literal_df(validation_results.sparkSession, rule_rows, rule_schema)
    )
    checks = F.array(
        _document_errors(), _child_errors(), _attribute_errors(), _value_errors()
    )
    errors = elements.join(rules, ["xsd_file", "path"], "left").select(
        *id_columns, "location", F.inline(F.array_compact(flatten_non_null(checks)))
    )

    is_explained = F.col("rule") != UNEXPLAINED
    any_explained = F.bool_or(is_explained).over(Window.partitionBy("envelope_id"))
    reported = errors.withColumn("wanted", is_explained | ~any_explained).where(
        "wanted"
    )
    return reported.select(*id_columns, "rule", "path", "location", "expected", "found")


def summarize_validation_errors(errors: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`find_validation_errors`, most frequent first.

    Each group includes its earliest example.
    """
    example = F.min(F.struct("envelope_id", "location", "found", "messageID"))
    grouped = errors.groupBy("rule", "path", "expected").agg(
        F.count_distinct("envelope_id").alias("n_envelopes"),
        F.count_distinct("nihiiPharmacyNumber").alias("n_senders"),
        F.min("batch_day").alias("first_day"),
        F.max("batch_day").alias("last_day"),
        example["envelope_id"].alias("example_envelope_id"),
        example["messageID"].alias("example_messageID"),
        example["location"].alias("example_location"),
        example["found"].alias("example_found"),
    )
    return grouped.orderBy(F.desc("n_envelopes"), "rule", "path", "expected")


def _build_error(
    rule: str, expected: Column | str, found: Column | None, child: Column | None = None
) -> Column:
    """Build an error struct for the current element, or for its named ``child`` if given."""
    path = F.col("path") if child is None else F.concat("path", F.lit("/"), child)
    return F.struct(
        F.lit(rule).alias("rule"),
        path.alias("path"),
        F.lit(expected).alias("expected"),
        F.lit(found).cast("string").alias("found"),
    )


def _undeclared_error(rule: str, name: Column) -> Column:
    return _build_error(
        rule, F.format_string("none under %s", "xsd_file"), name, child=name
    )


def _document_errors() -> Column:
    error, path = F.col("syntax_error"), F.col("path")
    is_root = error.isNull() & path.rlike("^/[^/]+$")
    expected = F.format_string("no %s", error)
    malformed = _build_error(
        "not_well_formed", expected, F.format_string("inside %s", path)
    )
    return F.array(
        F.when(error.isNotNull(), malformed.withField("path", F.lit("/"))),
        F.when(
            is_root & F.col("slots").isNull(),
            _build_error("unknown_element", "a known root", path),
        ),
        F.when(is_root, _build_error(UNEXPLAINED, "validity under the XSD", None)),
    )


def _child_errors() -> Column:
    children = F.col("children")
    slots = F.col("slots")
    allowed = F.flatten(slots["names"])

    def check_cardinality(slot: Column) -> Column:
        count = F.size(
            F.filter(children, lambda child: F.array_contains(slot["names"], child))
        )
        name = F.array_join(slot["names"], "|")
        min_occurs = slot["least"]
        max_occurs = slot["most"]
        too_few = _build_error(
            "missing_element", F.format_string("at least %s", min_occurs), count, name
        )
        too_many = _build_error(
            "repeated_element", F.format_string("at most %s", max_occurs), count, name
        )
        return F.when(count < min_occurs, too_few).when(count > max_occurs, too_many)

    def get_slot_position(child: Column) -> Column:
        contains_child = F.transform(
            slots, lambda slot: F.array_contains(slot["names"], child)
        )
        return F.array_position(contains_child, True)

    unknown = F.array_except(children, allowed)
    positions = F.array_remove(F.transform(children, get_slot_position), 0)
    order_error = _build_error(
        "wrong_order", F.array_join(allowed, ", "), F.array_join(children, ", ")
    )
    return F.concat(
        F.transform(slots, check_cardinality),
        F.transform(unknown, lambda name: _undeclared_error("unknown_element", name)),
        F.array(F.when(positions != F.sort_array(positions), order_error)),
    )


def _attribute_errors() -> Column:
    def check_undeclared(name: Column) -> Column:
        is_allowed = name.startswith("xsi:") | (
            name.contains(":") & F.col("foreign_attributes")
        )
        return F.when(
            ~is_allowed,
            _undeclared_error("unknown_attribute", F.concat(F.lit("@"), name)),
        )

    return F.transform(
        F.array_except("attributes", "declared_attributes"), check_undeclared
    )


def _value_errors() -> Column:
    base_type = F.col("base_type")
    facets = F.col("facets")
    value = F.regexp_replace(trim_whitespace(F.col("value")), f"[{WHITESPACE}]+", " ")
    text_error = F.when(value != "", _build_error("stray_text", "elements only", value))
    is_invalid_date = (
        base_type.isin("date", "dateTime") & parse_iso_date(value).isNull()
    )
    is_wrong_type = (
        ~_is_full_match(value, lookup_value(_LEXICAL_FORMS, base_type))
        | is_invalid_date
    )
    enum_values = F.filter(facets, lambda facet: facet["name"] == "enumeration")[
        "value"
    ]
    violates_enum = (F.size(enum_values) > 0) & ~F.array_contains(enum_values, value)
    expected = F.format_string("one of %s", F.array_join(enum_values, ", "))
    return (
        F.when(F.col("slots").isNull() | F.col("syntax_error").isNotNull(), None)
        .when(base_type.isNull(), F.array(text_error))
        .when(is_wrong_type, F.array(_build_error("wrong_type", base_type, value)))
        .when(violates_enum, F.array(_build_error("restricted_value", expected, value)))
        .otherwise(F.transform(facets, lambda facet: _facet_error(value, facet)))
    )


def _facet_error(value: Column, facet: Column) -> Column:
    name = facet["name"]
    limit = facet["value"].try_cast("double")
    number = value.try_cast("double")
    length = F.length(value)
    fraction_digits = F.length(F.regexp_extract(value, r"\.([0-9]*[1-9])", 1))
    is_valid = (
        F.when(name == "pattern", _is_full_match(value, facet["value"]))
        .when(name == "length", length == limit)
        .when(name == "minLength", length >= limit)
        .when(name == "maxLength", length <= limit)
        .when(name == "minInclusive", number >= limit)
        .when(name == "maxInclusive", number <= limit)
        .when(name == "minExclusive", number > limit)
        .when(name == "maxExclusive", number < limit)
        .when(name == "fractionDigits", fraction_digits <= limit)
    )
    return F.when(
        ~is_valid,
        _build_error("restricted_value", F.concat_ws(" ", name, facet["value"]), value),
    )


def _is_full_match(value: Column, pattern: Column) -> Column:
    return F.regexp_like(value, F.concat(F.lit(r"\A(?:"), pattern, F.lit(r")\z")))
