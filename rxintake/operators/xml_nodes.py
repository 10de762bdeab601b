"""Shred XML documents of unknown schema into one row per element and attribute.

``from_xml`` requires a schema and casts values, so jobs that look for unknown elements or invalid
values cannot use it. Python only tokenises each document within an Arrow batch, and Spark does all
typing, grouping and joining of the rows.
"""

from __future__ import annotations

import re
import sys
from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain, filterfalse
from operator import attrgetter
from xml.etree.ElementTree import Element, ParseError, TreeBuilder, fromstring
from xml.parsers import expat

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from rxintake.functions.text import ACTIVE_DTD, WHITESPACE

_TEXTS_PER_CHUNK = 256

_ACTIVE_DTD = re.compile(ACTIVE_DTD, re.ASCII)
_DEFAULT_NAMESPACE = re.compile(r"xmlns\s*=")
_MAYBE_TYPED = re.compile(r"[0-9.+-]*|true|false")

# Serialise the tokenisers with each task, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def extract_distinct_nodes(
    df: DataFrame, text: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Extract the elements and attributes under each well-formed root, partially deduplicated.

    ``path`` has the form ``header/id/@scheme``, and ``value`` is the node's trimmed direct text; one
    non-numeric, non-boolean value represents all values at its path. Documents with the same
    ``group_cols`` are aggregated in chunks of a few hundred. Within a chunk, ``is_array`` means the
    element repeats under some parent, and ``is_struct`` that some occurrence has children or
    attributes. Prefixed nodes count towards ``is_struct``, but are omitted with their descendants.
    """
    input_df = df.select(*group_cols, text)
    node_schema = StructType.fromDDL(
        "path string, is_array boolean, is_struct boolean, value string"
    )
    schema = StructType([*input_df.schema[:-1], *node_schema])

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for key_arrays, texts in _iter_chunks(batches):
            groups = defaultdict(list)
            keys = [column.to_pylist() for column in key_arrays]
            for root, *key in zip(map(_parse_root_fast, texts), *keys):
                if root is not None:
                    groups[tuple(key)].append(root)
            nodes = [
                key + node
                for key, roots in groups.items()
                for node in _iter_distinct_nodes(roots)
            ]
            yield pa.record_batch(_to_arrow_arrays(nodes, schema), schema.names)

    return input_df.mapInArrow(aggregate_batches, schema)


def extract_element_paths(
    df: DataFrame, text: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one row per distinct element path in each well-formed document.

    ``repeats`` is the maximum number of occurrences under a single parent.
    """
    return _flat_map_texts(
        df, text, passthrough_cols, _parse_element_paths, "path string, repeats int"
    )


def extract_named_values(
    df: DataFrame,
    text: str,
    names: Collection[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Extract the trimmed direct text of the elements in ``names`` from well-formed documents."""
    return _flat_map_texts(
        df,
        text,
        passthrough_cols,
        partial(_parse_named_values, names),
        "name string, value string",
    )


def extract_outlines(
    df: DataFrame,
    text: str,
    declared: Collection[str],
    passthrough_cols: Sequence[str] = (),
) -> DataFrame:
    """Return a row for the root and each node at a ``declared`` path, with what XSD rules check.

    Undeclared elements appear only in their parent's ``children``, which bounds path length at any
    nesting depth. ``location`` is the path with sibling indexes. A malformed document yields
    a single row instead, with the ``syntax_error`` and the path of the elements open at that point.
    """
    schema_ddl = """
        path string, location string, children array<string>, attributes array<string>,
        value string, syntax_error string
    """
    return _flat_map_texts(
        df,
        text,
        passthrough_cols,
        partial(_parse_outline, frozenset(declared)),
        schema_ddl,
    )


def check_well_formed(
    df: DataFrame, text: str, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return a ``well_formed`` flag for each input row; false if the text is null."""
    return _flat_map_texts(
        df, text, passthrough_cols, _check_well_formed, "well_formed boolean"
    )


def _flat_map_texts(
    df: DataFrame,
    text: str,
    passthrough_cols: Sequence[str],
    parse_fn: Callable[[str | None], list[tuple]],
    schema_ddl: str,
) -> DataFrame:
    input_df = df.select(*passthrough_cols, text)
    record_schema = StructType.fromDDL(schema_ddl)
    names = [*passthrough_cols, *record_schema.names]

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passthrough_arrays, texts in _iter_chunks(batches):
            records_per_row = list(map(parse_fn, texts))
            row_indices = np.repeat(
                np.arange(len(records_per_row)), list(map(len, records_per_row))
            )
            values = _to_arrow_arrays(
                list(chain.from_iterable(records_per_row)), record_schema
            )
            yield pa.record_batch(
                [column.take(row_indices) for column in passthrough_arrays] + values,
                names,
            )

    return input_df.mapInArrow(
        parse_batches, StructType([*input_df.schema[:-1], *record_schema])
    )


def _iter_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[pa.Array], list]]:
    """Yield passthrough columns and XML strings in small chunks, so parsed trees fit in memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, _TEXTS_PER_CHUNK):
            *passthrough_arrays, texts = batch.slice(start, _TEXTS_PER_CHUNK).columns
            yield passthrough_arrays, texts.to_pylist()


def _to_arrow_arrays(records: list[tuple], schema: StructType) -> list[pa.Array]:
    return [
        pa.array([record[index] for record in records], to_arrow_type(field.dataType))
        for index, field in enumerate(schema)
    ]


def _check_syntax(
    parser: expat.XMLParserType, text: str, is_whole: bool = True
) -> None:
    """Raise ``ExpatError`` for syntax that validation also rejects, such as a DTD with entities."""
    if "<!DOCTYPE" in text and _ACTIVE_DTD.match(text):
        raise expat.ExpatError("DTD")
    parser.Parse(text, is_whole)


def _create_namespace_parser() -> expat.XMLParserType:
    """Create a parser that rejects undeclared prefixes and reports namespace-qualified names."""
    return expat.ParserCreate("utf-8", namespace_separator=" ")


def _parse_root(text: str | None) -> Element | None:
    """Return the root element with namespace prefixes preserved, or None for malformed XML."""
    try:
        _check_syntax(_create_namespace_parser(), text or "")
    except expat.ExpatError:
        return None
    parser = expat.ParserCreate("utf-8")
    builder = TreeBuilder()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    parser.Parse(text, True)
    return builder.close()


def _parse_root_fast(text: str | None) -> Element | None:
    """Like :func:`_parse_root`, but prefixed names may be returned as ``{namespace}name``.

    This lets the tree be built entirely in C, unless the document could have a default namespace.
    """
    if not text or "<!DOCTYPE" in text or _DEFAULT_NAMESPACE.search(text):
        return _parse_root(text)
    try:
        _check_syntax(_create_namespace_parser(), text)
        return fromstring(text)
    except (expat.ExpatError, ParseError):
        return _parse_root(text)


def _has_prefix(name: str) -> bool:
    return ":" in name or name.startswith("{")


def _children_by_tag(
    parents: Iterable[Element],
) -> tuple[dict[str, list[Element]], set[str]]:
    """Return all children grouped by tag, and the tags that repeat under any single parent."""
    children = defaultdict(list)
    repeated_tags = set()
    last_parent_by_tag = {}
    for parent in parents:
        for child in parent[:]:
            tag = child.tag
            children[tag].append(child)
            if last_parent_by_tag.get(tag) is parent:
                repeated_tags.add(tag)
            last_parent_by_tag[tag] = parent
    return children, repeated_tags


def _direct_text(element: Element) -> str:
    text = element.text or ""
    if len(element):
        text += "".join([child.tail or "" for child in element])
    return text.strip(WHITESPACE)


def _distinct_direct_texts(elements: list[Element]) -> set[str]:
    """Return the distinct direct text values. Only mixed content needs per-element concatenation."""
    tails = {child.tail for parent in filter(len, elements) for child in parent[:]}
    if any(tail and tail.strip(WHITESPACE) for tail in tails):
        return set(map(_direct_text, elements))
    return {
        (text or "").strip(WHITESPACE)
        for text in set(map(attrgetter("text"), elements))
    }


def _attributes(element: Element) -> list[tuple[str, str]]:
    return [item for item in element.items() if item[0].partition(":")[0] != "xmlns"]


def _iter_distinct_nodes(roots: list[Element]) -> Iterator[tuple]:
    """Traverse all trees together, yielding the distinct nodes at each path."""
    stack = [("", roots)]
    while stack:
        prefix, parents = stack.pop()
        for key, value in set(
            chain.from_iterable(map(_attributes, filter(Element.keys, parents)))
        ):
            if not _has_prefix(key):
                yield f"{prefix}@{key}", False, False, value.strip(WHITESPACE)
        children, repeated_tags = _children_by_tag(parents)
        for tag in filterfalse(_has_prefix, children):
            elements = children[tag]
            has_attributes = any(map(_attributes, filter(Element.keys, elements)))
            is_struct = has_attributes or any(map(len, elements))
            values = _distinct_direct_texts(elements)
            string_sample = next(filterfalse(_MAYBE_TYPED.fullmatch, values), None)
            for value in [string_sample] if string_sample else values:
                yield prefix + tag, tag in repeated_tags, is_struct, value
            if is_struct:
                stack.append((f"{prefix}{tag}/", elements))


def _parse_element_paths(text: str | None) -> list[tuple]:
    root = _parse_root(text)
    max_occurrences: dict[str, int] = {}
    stack = [] if root is None else [("", root)]
    while stack:
        prefix, parent = stack.pop()
        sibling_counts: dict[str, int] = {}
        for child in parent:
            path = prefix + child.tag
            sibling_counts[path] = occurrence = sibling_counts.get(path, 0) + 1
            if occurrence > max_occurrences.get(path, 0):
                max_occurrences[path] = occurrence
            if len(child):
                stack.append((f"{path}/", child))
    return list(max_occurrences.items())


def _parse_named_values(names: Collection[str], text: str | None) -> list[tuple]:
    root = _parse_root(text)
    if root is None:
        return []
    return [
        (name, _direct_text(element)) for name in names for element in root.iter(name)
    ]


def _check_well_formed(text: str | None) -> list[tuple]:
    return [(text is not None and _parse_root(text) is not None,)]


def _parse_outline(declared: Collection[str], text: str | None) -> list[tuple]:
    root = _parse_root(text)
    if root is None:
        return [_describe_syntax_error(text or "")]
    records = []
    stack = [(root, f"/{root.tag}", f"/{root.tag}")]
    while stack:
        element, path, location = stack.pop()
        children = [child.tag for child in element]
        attributes = dict(_attributes(element))
        records.append(
            (path, location, children, list(attributes), _direct_text(element), None)
        )
        for key, value in attributes.items():
            records.append(
                (f"{path}/@{key}", f"{location}/@{key}", [], [], value, None)
            )
        sibling_counts: dict[str, int] = {}
        for child in element:
            sibling_counts[child.tag] = occurrence = (
                sibling_counts.get(child.tag, 0) + 1
            )
            step = child.tag if occurrence == 1 else f"{child.tag}[{occurrence}]"
            if f"{path}/{child.tag}" in declared:
                stack.append((child, f"{path}/{child.tag}", f"{location}/{step}"))
    return records


def _describe_syntax_error(text: str) -> tuple:
    open_elements: list[str] = []
    parser = _create_namespace_parser()
    parser.StartElementHandler = lambda tag, _: open_elements.append(
        tag.rpartition(" ")[2]
    )
    parser.EndElementHandler = lambda _: open_elements.pop()
    try:
        _check_syntax(parser, text, is_whole=False)
        error_message = "early end of the text"
    except expat.ExpatError as error:
        error_message = str(error).partition(": line")[0]
    if error_message == expat.errors.XML_ERROR_INVALID_TOKEN:
        error_message = "invalid token, such as a bare '&'"
    location = (
        f"line {parser.CurrentLineNumber}, column {parser.CurrentColumnNumber + 1}"
    )
    return "/" + "/".join(open_elements), location, None, None, None, error_message
