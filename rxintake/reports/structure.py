"""Profile the actual structure of messages and envelopes against their declared schemas.

``decoded`` holds decoded envelopes. All well-formed messages are included, valid or not, because
format changes first appear in messages that fail validation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rxintake.execution import evaluate_once, create_literal_df
from rxintake.functions.constants import typed_literal, lookup_value
from rxintake.functions.json_text import parse_json_members
from rxintake.functions.lists import flatten_non_null
from rxintake.functions.patients import PATIENT_KEY, PATIENT_SEPARATOR, patient_members
from rxintake.operators.decode import TEXT, VERSION
from rxintake.operators.dispense import EVENT
from rxintake.operators.inference import NUMBER_PATTERN, to_dotted_path
from rxintake.operators.xml_nodes import extract_element_paths, extract_named_values
from rxintake.sources.xsd import XsdSet, xsd_for
from rxintake.sources.xsd_rules import parse_element_rules

# Leaf elements with a non-string type in the message schema.
TYPED_LEAVES = {
    "order": "int",
    "numberOfUnits": "int",
    "decimal": "double",
    "reimbursed": "boolean",
}


def count_type_mismatches(
    decoded: DataFrame, leaf_types: Mapping[str, str] = TYPED_LEAVES
) -> DataFrame:
    """Count values that don't match their declared type, per version and leaf element."""
    value = F.col("value")
    declared_type = F.col("declared_type")
    matches_type = (
        F.when(
            declared_type == "int",
            value.rlike(r"\A[+-]?[0-9]+\z") & value.try_cast("int").isNotNull(),
        )
        .when(declared_type == "double", value.rlike(NUMBER_PATTERN))
        .when(declared_type == "boolean", value.isin("true", "false", "1", "0"))
    )
    values = (
        extract_named_values(decoded, TEXT, list(leaf_types), ["envelope_id", VERSION])
        .withColumnsRenamed({VERSION: "version", "name": "leaf"})
        .withColumn("declared_type", lookup_value(leaf_types, "leaf"))
        .withColumn("bad", F.when(~matches_type, value))
    )
    bad_envelope_id = F.when(F.col("bad").isNotNull(), F.col("envelope_id"))
    return values.groupBy("version", "leaf", "declared_type").agg(
        F.count("*").alias("n_values"),
        F.count("bad").alias("n_bad"),
        F.count_distinct(bad_envelope_id).alias("n_bad_envelopes"),
        F.min("bad").alias("first_bad"),
    )


def extract_path_usage(
    decoded: DataFrame, passthrough_columns: Sequence[str]
) -> DataFrame:
    """Return one row per message and dotted element path, excluding namespaced paths."""
    paths = extract_element_paths(decoded, TEXT, passthrough_columns).where(
        ~F.col("path").contains(":")
    )
    return paths.withColumn("path", to_dotted_path("path"))


def detect_daily_schema_drift(decoded: DataFrame, days: Sequence[date]) -> DataFrame:
    """Compare each path's shape and envelope count between successive dates in ``days``."""
    sorted_days = typed_literal(sorted(days), "array<date>")
    shape = F.when(F.max("repeats") > 1, "array").otherwise("single")
    daily_usage = (
        extract_path_usage(decoded, ["batch_day"])
        .groupBy("batch_day", "path")
        .agg(shape.alias("shape"), F.count("*").alias("n_envelopes"))
    )

    # Emit each row twice: once for its own day and once as the baseline for the next day.
    next_day = F.get(
        sorted_days, F.array_position(sorted_days, F.col("batch_day")).cast("int")
    )
    exploded = daily_usage.withColumn("day", F.explode(F.array("batch_day", next_day)))
    is_current_day = F.col("day") == F.col("batch_day")

    def max_if(condition: Column, column: str, default: str | int) -> Column:
        return F.coalesce(F.max(F.when(condition, F.col(column))), F.lit(default))

    compared = (
        exploded.where(F.col("day") > F.get(sorted_days, 0))
        .groupBy(F.col("day").alias("batch_day"), "path")
        .agg(
            max_if(is_current_day, "shape", "absent").alias("shape"),
            max_if(~is_current_day, "shape", "absent").alias("previous_shape"),
            max_if(is_current_day, "n_envelopes", 0).alias("n_envelopes"),
            max_if(~is_current_day, "n_envelopes", 0).alias("previous_n_envelopes"),
        )
    )
    change = (
        F.when(F.col("previous_shape") == "absent", "added")
        .when(F.col("shape") == "absent", "removed")
        .when(F.col("shape") != F.col("previous_shape"), "reshaped")
        .otherwise("same")
    )
    return compared.withColumn("change", change)


def compare_xsd_usage(decoded: DataFrame, xsds: XsdSet) -> DataFrame:
    """Compare the element paths each XSD declares with those in the messages routed to it.

    ``state`` is ``used`` (the next XSD must keep the path), ``unused`` (it can be dropped) or
    ``undeclared`` (it would have to be added for more messages to pass validation).
    """
    declared_paths = [
        {"xsd_file": name, "path": ".".join(segments), "is_declaration": True}
        for name, xsd_text in xsds.texts.items()
        for rule in parse_element_rules(xsd_text)
        if (segments := rule["path"].split("/")[2:]) and "@" not in rule["path"]
    ]
    schema = "xsd_file string, path string, is_declaration boolean"
    used_paths = extract_path_usage(decoded, [VERSION]).select(
        xsd_for(F.col(VERSION)), "path", F.lit(False)
    )
    n_envelopes = F.count_if(~F.col("is_declaration"))
    state = F.when(n_envelopes == 0, "unused").when(F.bool_or("is_declaration"), "used")
    return (
        create_literal_df(decoded.sparkSession, declared_paths, schema)
        .union(used_paths)
        .groupBy("xsd_file", "path")
        .agg(
            n_envelopes.alias("n_envelopes"),
            state.otherwise("undeclared").alias("state"),
        )
    )


def count_attribute_usage(messages: DataFrame) -> DataFrame:
    """Count occurrences of each identifier scheme, contact kind and currency in parsed messages."""
    event = F.col(f"parsed.{EVENT}")
    prescriptions = event["dispensedForSamePrescription"]
    otc_sales = event["dispensedWithoutPrescription"]
    products = flatten_non_null(
        F.array(flatten_non_null(prescriptions["product"]), otc_sales["product"])
    )

    def extract_usages(
        element: str, items: Column, attribute: str, numeric: bool = False
    ) -> Column:
        def to_usage_struct(item: Column) -> Column:
            # Adding zero normalizes -0.0 to 0.0, so equal numbers cast to the same string.
            value = (item["_VALUE"] + 0.0).cast("string") if numeric else item["_VALUE"]
            return F.struct(
                F.lit(element).alias("element"),
                item[attribute].alias("attribute_value"),
                value.alias("value"),
            )

        return F.transform(F.array_compact(items), to_usage_struct)

    all_usages = F.concat(
        extract_usages(
            "id", flatten_non_null(prescriptions["hcparty"]["id"]), "_scheme"
        ),
        extract_usages(
            "telecom", flatten_non_null(prescriptions["hcparty"]["telecom"]), "_kind"
        ),
        extract_usages(
            "price", products["dispensation"]["price"], "_currency", numeric=True
        ),
    )
    return (
        messages.select("envelope_id", F.inline(all_usages))
        .groupBy("element", "attribute_value")
        .agg(
            F.count("*").alias("n_elements"),
            F.count_distinct("envelope_id").alias("n_envelopes"),
            F.count_distinct("value").alias("n_distinct"),
        )
    )


def count_patient_key_variants(lines: DataFrame) -> DataFrame:
    """Count raw JSON envelopes and distinct attribute sets per patient key.

    All top-level keys starting with ``patient`` are included, whether declared or not.
    """
    members = F.col("members")
    parsed = evaluate_once(lines, members=parse_json_members(F.col("line_text")))
    json_objects = parsed.where(members.isNotNull())
    variants = json_objects.groupBy(
        patient_members(members).alias("attributes")
    ).count()
    patient_key = F.array_join("attributes.value", PATIENT_SEPARATOR).alias(PATIENT_KEY)
    return variants.groupBy(patient_key).agg(
        F.sum("count").alias("n_envelopes"), F.count("*").alias("n_variants")
    )
