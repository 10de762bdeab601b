"""Flatten parsed messages to one row per session or per dispensed product.

The parsed struct may have the declared schema, a subset of it, or a schema inferred from a batch.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from rxintake.functions.lists import flatten_non_null
from rxintake.message import GUID
from rxintake.operators.align import TypedColumn, common_type, item_type

HEADER = "unsigned.header"
EVENT = "unsigned.eventFolder.events.event"

# The identifying columns of a session, mapped to their paths in the message.
SESSION_COLUMNS = {
    "messageID": f"{HEADER}.messageID",
    "messageCreateDate": f"{HEADER}.messageCreateDate",
    "sessionID": f"{EVENT}.id",
    "sessionDateTime": f"{EVENT}.sessionDateTime",
    "nihiiPharmacyNumber": f"{EVENT}.PharmacyID.nihiiPharmacyNumber",
}

# The optional subtrees of an event, which become columns when present in the schema.
SESSION_SUBTREES = ("max-Patient", "pharmaceuticalCareActivities", "metaDataList")

# The two branches that hold products, in document order, and whether they are prescribed.
BRANCHES = {"dispensedForSamePrescription": True, "dispensedWithoutPrescription": False}

_MINIMAL_PRODUCT_SCHEMA = StructType([StructField(GUID, StringType())])


def extract_sessions(messages: DataFrame) -> DataFrame:
    """Replace ``parsed`` with the session's identifying columns, subtrees and products.

    ``dispensed`` lists the products of both branches in document order, each with
    ``dispensedWithPrescription`` and, if present in the schema, its group's ``hcparty``.
    """
    parsed = TypedColumn.of(messages, "parsed")
    event = parsed.at(EVENT)
    subtrees = {name: event.child(name) for name in SESSION_SUBTREES}
    return messages.select(
        "*",
        *[
            parsed.at(path).to(StringType()).alias(name)
            for name, path in SESSION_COLUMNS.items()
        ],
        *[node.column.alias(name) for name, node in subtrees.items() if node.exists],
        _extract_dispensed_items(event).alias("dispensed"),
    ).drop("parsed")


def dispensations(messages: DataFrame) -> DataFrame:
    """Explode messages to one row per product, with its 1-based ``position`` in the message.

    Both branches are concatenated within the row, so the messages are read and parsed only once.
    """
    # A non-outer explode would make Catalyst build the array again to check whether it is empty.
    exploded = F.posexplode_outer("dispensed").alias("place", "item")
    items = (
        extract_sessions(messages)
        .select("*", exploded)
        .where(F.col("place").isNotNull())
    )
    return items.select(
        "*",
        (F.col("place") + 1).alias("position"),
        TypedColumn.of(items, "item")
        .child("product")
        .child(GUID)
        .to(StringType())
        .alias(GUID),
        "item.*",
    ).drop("dispensed", "place", "item", "max-Patient")


def with_product_count(messages: DataFrame) -> DataFrame:
    """Add ``n_products``, so staged products can be counted without scanning ``parsed``."""
    event = TypedColumn.of(messages, "parsed").at(EVENT)
    return messages.withColumn("n_products", F.size(_extract_dispensed_items(event)))


def _extract_dispensed_items(event: TypedColumn) -> Column:
    branches = {name: event.child(name) for name in BRANCHES}
    group_types = [item_type(branch.kind) for branch in branches.values()]
    product_types = [item_type(_field_type(group, "product")) for group in group_types]
    if not any(isinstance(t, StructType) and GUID in t.names for t in product_types):
        product_types.append(_MINIMAL_PRODUCT_SCHEMA)
    product_type = reduce(common_type, product_types)
    party_type = reduce(
        common_type, [_field_type(group, "hcparty") for group in group_types]
    )
    return F.concat(
        *[
            _extract_branch_items(
                branches[name], is_prescribed, product_type, party_type
            )
            for name, is_prescribed in BRANCHES.items()
        ]
    )


def _extract_branch_items(
    branch: TypedColumn,
    is_prescribed: bool,
    product_type: DataType,
    party_type: DataType,
) -> Column:
    group_type = item_type(branch.kind)

    def extract_group_items(column: Column) -> Column:
        group = TypedColumn(column, group_type)
        group_fields = [F.lit(is_prescribed).alias("dispensedWithPrescription")]
        if not isinstance(party_type, NullType):
            group_fields.append(group.child("hcparty").to(party_type).alias("hcparty"))
        products = F.array_compact(group.child("product").to(ArrayType(product_type)))
        return F.transform(
            products, lambda product: F.struct(product.alias("product"), *group_fields)
        )

    return flatten_non_null(
        F.transform(branch.to(ArrayType(group_type)), extract_group_items)
    )


def _field_type(data_type: DataType, name: str) -> DataType:
    is_present = isinstance(data_type, StructType) and name in data_type.names
    return data_type[name].dataType if is_present else NullType()
