"""Parse XSD declarations into small lookup tables for Spark to join with message elements.

Only Spark's validator decides whether a message is valid. These tables determine the structure and
types of the parsed tree and help explain rejections. They support named and anonymous types,
sequences, element choices, simple content and restriction facets.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from rxintake.message import TEXT_FIELD

_XS = "{http://www.w3.org/2001/XMLSchema}"

# XSD constructs that introduce content this parser does not resolve.
_UNSUPPORTED_CONSTRUCTS = (
    "all",
    "any",
    "attributeGroup",
    "group",
    "import",
    "include",
    "redefine",
)

# Maps built-in XSD types to Spark column types for leaf elements.
COLUMN_TYPES = {
    "string": "string",
    "int": "int",
    "positiveInteger": "int",
    "boolean": "boolean",
    "double": "double",
    "decimal": "double",
}

_SPARK_TYPES = {
    dtype.simpleString(): dtype
    for dtype in (StringType(), IntegerType(), BooleanType(), DoubleType())
}

RULE_COLUMNS = """
    path string,
    slots array<struct<names array<string>, least int, most int>>,
    declared_attributes array<string>,
    foreign_attributes boolean,
    base_type string,
    facets array<struct<name string, value string>>
"""


def parse_leaf_types(xsd_text: str) -> dict[str, str]:
    """Map element names to column types for elements whose XSD type is in ``COLUMN_TYPES``.

    The type may be referenced directly or as the immediate base of a named simple type. If a name
    has several such declarations, the last one is used.
    """
    schema = ElementTree.fromstring(xsd_text)
    base_types = {
        simple_type.get("name"): _local_name(restriction.get("base"))
        for simple_type in schema.findall(f"{_XS}simpleType")
        for restriction in simple_type.findall(f"{_XS}restriction")
    }
    leaf_types = {}
    for element in schema.iter(f"{_XS}element"):
        type_name = _local_name(element.get("type"))
        column_type = COLUMN_TYPES.get(base_types.get(type_name, type_name))
        if column_type:
            leaf_types[element.get("name")] = column_type
    return leaf_types


def parse_element_rules(xsd_text: str) -> list[dict]:
    """Return one ``RULE_COLUMNS`` record for each element and attribute path the XSD allows.

    ``slots`` lists the child particles (elements or choices) in order; ``most`` is null if
    ``maxOccurs`` is unbounded. ``base_type`` and ``facets`` constrain the element's direct text
    content, which is not allowed if they are absent.
    """
    schema = ElementTree.fromstring(xsd_text)
    named_types = {
        node.get("name"): node for node in schema if node.tag.endswith("Type")
    }

    def iter_rules(
        element: Element, parent_path: str, ancestors: tuple[Element, ...]
    ) -> Iterator[dict]:
        prefix = "@" if element.tag == f"{_XS}attribute" else ""
        path = f"{parent_path}/{prefix}{element.get('name')}"
        definitions, base_type = _resolve_type_hierarchy(element, named_types)
        if element in ancestors:
            return
        nodes = [node for definition in definitions for node in _type_body(definition)]
        slots = [slot for node in nodes for slot in _slots(node)]
        attributes = [node for node in nodes if node.tag == f"{_XS}attribute"]
        yield {
            "path": path,
            "slots": [_slot_rule(slot) for slot in slots],
            "declared_attributes": [attribute.get("name") for attribute in attributes],
            "foreign_attributes": any(
                node.tag == f"{_XS}anyAttribute" for node in nodes
            ),
            "base_type": base_type,
            "facets": [
                {"name": node.tag.removeprefix(_XS), "value": node.get("value")}
                for node in nodes
                if node.get("value") is not None
            ],
        }
        for child in [
            *attributes,
            *(child for slot in slots for child in _alternatives(slot)),
        ]:
            yield from iter_rules(child, path, (*ancestors, element))

    return [
        rule
        for root in schema.findall(f"{_XS}element")
        for rule in iter_rules(root, "", ())
    ]


def declared_schema(xsd_text: str) -> StructType:
    """Build the root element's Spark schema from an XSD that passes :func:`is_fully_followed`.

    Repeatable elements become arrays, and elements that allow attributes or children become
    structs. A leaf is a string unless every value of its XSD type fits one of ``COLUMN_TYPES``.
    """
    rules = {rule["path"]: rule for rule in parse_element_rules(xsd_text)}

    def build_type(path: str) -> DataType:
        rule, struct = rules[path], StructType()
        for name in rule["declared_attributes"]:
            struct.add(f"_{name}", build_type(f"{path}/@{name}"))
        for slot in rule["slots"]:
            for name in slot["names"]:
                if name not in struct.names:
                    n_slots = sum(name in other["names"] for other in rule["slots"])
                    dtype = build_type(f"{path}/{name}")
                    struct.add(
                        name,
                        dtype if slot["most"] == n_slots == 1 else ArrayType(dtype),
                    )
        text_fields = (
            [StructField(TEXT_FIELD, _value_type(rule))] if rule["base_type"] else []
        )
        return StructType([*text_fields, *struct]) if struct else _value_type(rule)

    return build_type(min(rules))


def is_fully_followed(xsd_text: str) -> bool:
    """Return whether the XSD is fully supported by :func:`parse_element_rules`.

    If so, the rules are guaranteed to cover every allowed path and its cardinality.
    """

    def is_supported(node: Element) -> bool:
        tag = node.tag.removeprefix(_XS)
        if tag == "sequence":
            return node.get("maxOccurs", "1") == "1"
        if tag == "choice":
            return all(
                x.tag == f"{_XS}element" and x.get("maxOccurs", "1") == "1"
                for x in node
            )
        return (
            tag not in _UNSUPPORTED_CONSTRUCTS
            and not node.get("ref")
            and node.get("mixed") != "true"
        )

    rules = parse_element_rules(xsd_text)
    paths = {rule["path"] for rule in rules}
    child_paths = {
        f"{r['path']}/{name}" for r in rules for s in r["slots"] for name in s["names"]
    }
    has_open_content = any(
        r["base_type"] in (None, "anyType") and not r["slots"] for r in rules
    )
    has_one_root = sum(path.count("/") == 1 for path in paths) == 1
    nodes = ElementTree.fromstring(xsd_text).iter()
    return (
        all(map(is_supported, nodes))
        and child_paths <= paths
        and has_one_root
        and not has_open_content
    )


def _value_type(rule: dict) -> DataType:
    upper_bounds = [
        facet["value"] for facet in rule["facets"] if facet["name"] == "maxInclusive"
    ]
    if rule["base_type"] == "positiveInteger" and not any(
        int(bound) < 2**31 for bound in upper_bounds
    ):
        return StringType()
    return _SPARK_TYPES[COLUMN_TYPES.get(rule["base_type"], "string")]


def _resolve_type_hierarchy(
    element: Element, named_types: dict[str, Element]
) -> tuple[list[Element], str | None]:
    """Return an element's type derivation chain, base first, and its built-in base type."""
    name = _local_name(element.get("type"))
    definition = next(
        (node for node in element if node.tag.endswith("Type")), named_types.get(name)
    )
    definitions: list[Element] = []
    while definition is not None and definition not in definitions:
        definitions.insert(0, definition)
        name = _local_name(_type_body(definition).get("base"))
        definition = named_types.get(name)
    return definitions, name or None


def _type_body(definition: Element) -> Element:
    """Return a type's restriction or extension node, or the type itself if it is not derived."""
    derivations = definition.findall("*[@base]") + definition.findall("*/*[@base]")
    return derivations[0] if derivations else definition


def _slots(node: Element) -> list[Element]:
    if node.tag == f"{_XS}sequence":
        return [slot for child in node for slot in _slots(child)]
    return [node] if node.tag in (f"{_XS}element", f"{_XS}choice") else []


def _alternatives(slot: Element) -> list[Element]:
    return slot.findall(f"{_XS}element") if slot.tag == f"{_XS}choice" else [slot]


def _slot_rule(slot: Element) -> dict:
    max_occurs = slot.get("maxOccurs", "1")
    return {
        "names": [
            child.get("name") or _local_name(child.get("ref"))
            for child in _alternatives(slot)
        ],
        "least": int(slot.get("minOccurs", "1")),
        "most": None if max_occurs == "unbounded" else int(max_occurs),
    }


def _local_name(qualified_name: str | None) -> str:
    return (qualified_name or "").rpartition(":")[2]
