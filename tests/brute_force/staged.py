"""Expected rows of the jobs on staged nested frames. Each function is named after its job."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.feed import n_distinct, table

_KINDS = {"list": "array", "int32": "int", "bool": "boolean", "large_string": "string"}


def _at(value, path):
    """All non-null values at a dotted path, where a list counts as its elements."""
    found = [value]
    for step in path.split("."):
        found = [item.get(step) for item in found]
        found = [
            x for item in found for x in (item if isinstance(item, list) else [item])
        ]
        found = [item for item in found if item is not None]
    return found


def _profile(fields, holders, parent=""):
    for field in fields:
        path = f"{parent}.{field.name}"
        kind = str(field.type).partition("<")[0]
        items = present = [
            row[field.name] for row in holders if row[field.name] is not None
        ]
        item_type, longest = field.type, None
        if kind == "list":
            item_type = field.type.value_type
            longest = max(map(len, present), default=None)
            items = [item for items in present for item in items if item is not None]
        yield path, parent, path.count("."), _KINDS.get(kind, kind), len(
            present
        ), longest
        if pa.types.is_struct(item_type):
            yield from _profile(item_type, items, path)


def path_profile(feed):
    for name in ("staged_messages", "staged_rx", "staged_otc"):
        rows = pq.read_table(f"{feed.data_dir}/{name}.parquet")
        yield from ((name, *row) for row in _profile(rows.schema, rows.to_pylist()))


def drop_namespaced(feed):
    for name, path, *_, n_present, _ in path_profile(feed):
        if name != "staged_otc" and ":" not in path:
            yield name, path, n_present


def schema_diff(feed):
    profile = list(path_profile(feed))
    kinds = {(name, path): kind for name, path, _, _, kind, *_ in profile}
    actions = {("struct", "array"): "wrap", ("array", "struct"): "keep"}
    for name, path, _, _, kind, n_present, _ in profile:
        lacking = {"staged_rx": "staged_otc", "staged_otc": "staged_rx"}.get(name)
        own = kinds.get((lacking, path))
        if (lacking, "." + path.split(".")[1]) in kinds and own != kind:
            action = actions.get((own, kind), "conflict") if own else "add"
            yield lacking, path, kind, action, n_present


def resume_from_stage(feed):
    keys, patients = set(), set()
    for row in table(feed.data_dir, "staged_messages"):
        message_id = next(iter(_at(row, "parsed.unsigned.header.messageID")), None)
        for event in _at(row, "parsed.unsigned.eventFolder.events.event"):
            for branch in (
                "dispensedForSamePrescription",
                "dispensedWithoutPrescription",
            ):
                for product in _at(event, f"{branch}.product"):
                    keys.add((message_id, event["id"], product["dispensationGUID"]))
                    patients.add(
                        tuple(row[name] for name in row if name.startswith("patient"))
                    )
    identified = {key for key in keys if key[0] is not None and key[2] is not None}
    tables = dict.fromkeys(["messages", "hcparty", "metaDataList"], keys) | {
        "product": identified
    }
    for name, rows in tables.items():
        yield f"smc_{name}.parquet", len(rows), n_distinct(key[0] for key in rows)
    yield "smc_patient.parquet", len(patients), None
