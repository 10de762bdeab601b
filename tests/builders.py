"""Test data builders for messages, envelopes and landing files. All data is synthetic."""

from __future__ import annotations

import base64
import gzip
import json
from collections.abc import Iterable
from datetime import datetime
from pathlib import Path

import pyarrow as pa

from tests.brute_force.feed import group_by

ENVELOPE_SCHEMA = pa.schema(
    {
        "envelope_id": pa.int64(),
        "batch_day": pa.date32(),
        "file_name": pa.string(),
        "received_at": pa.timestamp("us"),
        "operation": pa.string(),
        "patient": pa.string(),
        "patient_birth_year": pa.string(),
        "patient_sex": pa.string(),
        "patient_zip": pa.string(),
        "smc": pa.string(),
    }
)


def tag(name: str, *content: object) -> str:
    """Wrap content in an XML element, or return an empty string if it is a single None."""
    return (
        "" if content == (None,) else f"<{name}>{''.join(map(str, content))}</{name}>"
    )


def compound(code, order=None, decimal=None, unit=None, medicinal=False) -> str:
    tag_names = (
        ("medicinalproduct", "intendedProduct")
        if medicinal
        else ("substance", "substancecode")
    )
    quantity = (
        tag("quantity", tag("decimal", decimal), tag("unit", unit)) if decimal else ""
    )
    return tag(
        "compound",
        tag("order", order),
        tag(tag_names[0], tag(tag_names[1], code)),
        quantity,
    )


def product(guid, cnk="0012345", units=1, compounds=(), details="", after="") -> str:
    description = (
        tag("description", tag("magistralPreparation", *compounds)) if compounds else ""
    )
    dispensation = tag("dispensation", tag("numberOfUnits", units), details)
    identifiers = tag("dispensationGUID", guid), tag("cnk", cnk)
    return tag("product", *identifiers, description, dispensation, after)


def prescribed(*content: str) -> str:
    return tag("dispensedForSamePrescription", *content)


def over_the_counter(*products: str) -> str:
    return tag("dispensedWithoutPrescription", *products)


def message(
    message_id,
    *content: str,
    version="2.0.1",
    created="2024-02-19",
    session="S1",
    time="2024-02-19T09:00:00",
    pharmacy="00000001",
    header="",
) -> str:
    create_date = tag("messageCreateDate", created)
    header_xml = tag(
        "header",
        tag("version", version),
        tag("messageID", message_id),
        create_date,
        header,
    )
    sender = tag("PharmacyID", tag("nihiiPharmacyNumber", pharmacy))
    event = tag(
        "event", tag("id", session), tag("sessionDateTime", time), sender, *content
    )
    body = tag("unsigned", header_xml, tag("eventFolder", tag("events", event)))
    return f'<message xmlns:ext="urn:test">{body}</message>'


def encode_base64(text: str | bytes) -> str:
    return base64.b64encode(text.encode() if isinstance(text, str) else text).decode()


def envelope(
    number: int, text: str | bytes | None, at="2024-02-19T10:00:00", **columns
) -> dict:
    received_at = datetime.fromisoformat(at)
    return {
        "envelope_id": number,
        "batch_day": received_at.date(),
        "file_name": f"file-{number % 3}.json.gz",
        "received_at": received_at,
        "operation": "create",
        "patient": "p1",
        "patient_birth_year": "1970",
        "patient_sex": "F",
        "patient_zip": "1000",
        "smc": None if text is None else encode_base64(text),
        **columns,
    }


def envelope_table(envelopes: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(envelopes), ENVELOPE_SCHEMA)


def write_lines(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    content = "".join(f"{line}\n" for line in lines).encode()
    path.write_bytes(gzip.compress(content) if path.suffix == ".gz" else content)


def write_landing_files(
    root: Path, envelopes: Iterable[dict], prefix: str = ""
) -> None:
    """Write envelopes as gzip JSON lines to ``root/yyyyMM/yyyyMMdd/<prefix><file_name>``."""
    path_columns = ("batch_day", "file_name")
    for (day, name), rows in group_by(
        envelopes, lambda e: (e["batch_day"], e["file_name"])
    ).items():
        records = [
            {key: row[key] for key in row if key not in path_columns} for row in rows
        ]
        lines = [json.dumps(record, default=datetime.isoformat) for record in records]
        write_lines(root / f"{day:%Y%m}" / f"{day:%Y%m%d}" / f"{prefix}{name}", lines)
