"""Expected rows for jobs that read raw JSON lines. Each result function is named after its job."""

from __future__ import annotations

import json

from tests.brute_force.feed import PATIENT_COLUMNS, WHITESPACE, group_by, table


class RawNumber(str):
    """A JSON number preserved as its original source text."""


def parse_json_object(line, parser=None):
    def reject(constant):
        raise ValueError(constant)

    try:
        record = json.loads(
            line, parse_constant=reject, parse_int=parser, parse_float=parser
        )
    except ValueError:
        return None
    return record if isinstance(record, dict) else None


def as_json(value):
    if isinstance(value, list):
        return f"[{','.join(map(as_json, value))}]"
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{as_json(key)}:{as_json(value[key])}" for key in value)
            + "}"
        )
    return (
        str(value)
        if isinstance(value, RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def as_text(value):
    return value if value is None or type(value) is str else as_json(value)


def parse_lines(data_dir, name):
    """Return (file path, raw text, parsed JSON object or None) for each non-blank line."""
    parser = RawNumber if name == "envelope_lines" else None
    rows = [(row["file_path"], row["line_text"]) for row in table(data_dir, name)]
    return [
        (path, line, parse_json_object(line, parser))
        for path, line in rows
        if line.strip(WHITESPACE)
    ]


def datasets(data_dir):
    lines = parse_lines(data_dir, "feed_lines")
    return group_by(lines, lambda line: line[0].split("/")[-1].split(".")[0])


def read_envelope_files(feed):
    declared_columns = ("operation", *PATIENT_COLUMNS, "smc")
    for path, line, record in parse_lines(feed.data_dir, "envelope_lines"):
        *fields, smc = [as_text((record or {}).get(key)) for key in declared_columns]
        yield path, *fields, None if smc is None else len(smc), (
            line if record is None else None
        )


def patient_prefix_columns(feed):
    def get_patient_attributes(record):
        keys = sorted(key for key in record if key.startswith("patient"))
        return tuple(
            (key, as_text(record[key])) for key in keys if record[key] is not None
        )

    records = [record for *_, record in parse_lines(feed.data_dir, "envelope_lines")]
    variants = [
        get_patient_attributes(record) for record in records if record is not None
    ]
    for key, group in group_by(
        variants, lambda pairs: "||".join(v for _, v in pairs)
    ).items():
        yield key, len(group), len(set(group))


def json_passthrough(feed):
    def infer_leaf_fields(values, path):
        values = [value for value in values if value is not None]
        types = set(map(type, values))
        if types == {list}:
            yield from infer_leaf_fields(
                [item for value in values for item in value], path
            )
        elif types == {dict} and any(values):
            for key in {key for value in values for key in value}:
                yield from infer_leaf_fields(
                    [value.get(key) for value in values], [*path, key]
                )
        elif types == {int} and all(-(2**63) <= value < 2**63 for value in values):
            yield path, "bigint", values
        elif types and types <= {int, float}:
            yield path, "double", list(map(float, values))
        else:
            yield path, "boolean" if types == {bool} else "string", list(
                map(as_text, values)
            )

    for name, lines in datasets(feed.data_dir).items():
        records = [
            {"_corrupt_record": line} if record is None else record
            for _, line, record in lines
        ]
        for path, dtype, values in infer_leaf_fields(records, []):
            yield name, ".".join(path), dtype, len(lines), len(values), len(set(values))


def stream_passthrough(feed):
    for name, lines in datasets(feed.data_dir).items():
        for path, group in group_by(lines, lambda line: line[0]).items():
            valid = [record for *_, record in group if record is not None]
            n_fields = sum(
                value is not None for record in valid for value in record.values()
            )
            yield path, name, len(group), len(group) - len(valid), n_fields
