"""A small edge-case dataset. All messages, errors and input lines are synthetic."""

from __future__ import annotations

import json
import shutil
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import (
    compound,
    encode_base64,
    envelope,
    envelope_table,
    message,
    over_the_counter,
    prescribed,
    product,
    tag,
)

MINIMAL_MESSAGE = message("plain", prescribed(product("g-plain")))

_PARTY = """<hcparty ext:ref="1"><id>007</id><id scheme=" national ">00<!-- split -->42</id>
    <type>gp</type><name> Ann &amp; Bo </name><name>Second</name>
    <address><street>A 1</street><zip>0100</zip><city>Ville</city></address>
    <telecom kind="mail">a@b.invalid</telecom><telecom>123</telecom></hcparty>"""
_DETAILS = """<price currency="EUR">+1<?pi?>2.50</price><reimbursed> 1 </reimbursed>
    <administrationInstructions>
        <text/><site>ear</site><site>ear</site>
    </administrationInstructions>"""
_PROBLEM = tag(
    "drugRelatedProblem",
    tag("code", "P1"),
    tag("cause", "C2"),
    tag("cause", "C1"),
    tag("comment", "<![CDATA[ a < b <!-- kept --> ]]> ns2:💊"),
)
_CARE = tag(
    "pharmaceuticalCare",
    *[tag("productInformation", topic) for topic in "béaBa"],
    _PROBLEM,
)
_PATHOLOGIES = (
    tag("disease", "E11") * 2 + tag("disease", "e11") + tag("allergy", " E11 ")
)
_METADATA = """<metaDataList><metaData><key>note</key><value>first</value></metaData>
    <metaData><key> note </key></metaData><metaData><key>till</key><value/></metaData>
    <metaData><key>Channel</key><value>a=b|c</value></metaData></metaDataList>"""
_MIXTURE = [
    compound("0004", None, "2.50", "g"),
    compound("0000003", 10, "100", "ML", medicinal=True),
    compound("0002", "+09", ".001"),
    compound("0001", 9),
    compound("0004", None, "999999.", "g"),
]

FULL_MESSAGE = message(
    "rich",
    tag("max-Patient", tag("physiology", tag("chronicPathologies", _PATHOLOGIES))),
    "<dispensedForSamePrescription/>",
    prescribed(_PARTY),
    prescribed(
        _PARTY,
        product("g-mix", None, 2, _MIXTURE, _DETAILS, "<pharmaceuticalCare/>" + _CARE),
        product(None),
    ),
    prescribed("<hcparty/>", product(None, details="<price>12.5</price>")),
    over_the_counter(
        product("g-mix", units=7), product(" g-otc ", "9999999", after=_CARE)
    ),
    tag("pharmaceuticalCareActivities", _PROBLEM * 2),
    _METADATA,
    version=" 2.0.5\n",
    time="2024-02-18T10:00:00.750+02:00",
)


def _build_amendment_message(index: int, *guids: str, **fields) -> str:
    products = [product(guid, units=index) for guid in guids]
    return message(f"amend-{index * 7 % 23}", over_the_counter(*products), **fields)


def _build_recipe_message(index: int, codes: str) -> str:
    compounds = [compound(code, decimal=str(index)) for code in codes]
    return message(
        f"recipe-{index}", prescribed(product(f"g-r{index}", compounds=compounds))
    )


def envelopes() -> list[dict]:
    otc_with_lot = over_the_counter(product("g-lot", after=tag("lotNumber", "L1")))
    software = tag("software", tag("vendor", "v"), tag("version", "2.0.3"))
    wrapped_base64 = "\r\n".join(encode_base64(MINIMAL_MESSAGE + " "))
    first_day_cases = [
        (FULL_MESSAGE, {}),
        (FULL_MESSAGE, {"operation": None, "patient_zip": None}),
        (
            MINIMAL_MESSAGE.replace("<header>", "<ns3:header>").replace(
                "</header>", "</nsns2:4:header>"
            ),
            {},
        ),
        (
            message("latin", prescribed(product("g-é"))).encode("latin-1"),
            {"patient_sex": ""},
        ),
        (message("empty"), {"patient": "p2"}),
        (message("newer", otc_with_lot, version="2.0.10", time=None), {}),
        (message("unversioned", prescribed(product("g-u")), version=None), {}),
        (message("early", otc_with_lot), {}),
        (message("early", otc_with_lot, version="2.0.2"), {}),
        (message("borrowed", version=None, header=software), {}),
        (message("<![CDATA[cdata]]>", prescribed(product("g-c"))), {}),
        (
            message("future", prescribed(product("g-f")), time="2024-03-09T23:59:59Z"),
            {},
        ),
        (None, {}),
        (None, {"smc": ""}),
        (None, {"smc": " \t\r\n"}),
        (None, {"smc": "QUJD="}),
        (None, {"smc": "QUJDR"}),
        (None, {"smc": "\u2003" + encode_base64(MINIMAL_MESSAGE)}),
        (None, {"smc": encode_base64(MINIMAL_MESSAGE + "  ").rstrip("=")}),
        (None, {"smc": wrapped_base64}),
        ("not XML at all", {}),
        (" ", {}),
        (MINIMAL_MESSAGE[:-30], {}),
        (MINIMAL_MESSAGE + "<again/>", {}),
        (
            "<other a='1'><order>7</order><order>2147483648</order><x>t<y/>1</x></other>",
            {},
        ),
        (message("", prescribed(product("g-x"))), {}),
        (message("bad-amp", prescribed(product("a & b"))), {}),
        (
            message(
                "bad-count",
                prescribed(product("g-x", units=""), product("g-y", units=0)),
            ),
            {},
        ),
        (message("bad-code", prescribed(product("g-x", cnk="12345"))), {}),
        (message("bad-day", created="2024-02-30"), {}),
        (
            message(
                "bad-flag", prescribed(product("g-x", details=tag("reimbursed", "yes")))
            ),
            {},
        ),
        (message("bad-order", over_the_counter(), prescribed()), {}),
    ]
    null_patient = dict.fromkeys(
        ["patient", "patient_birth_year", "patient_sex", "patient_zip"]
    )
    other_pharmacy_message = _build_amendment_message(6, "e", "f", pharmacy="00000002")
    later_cases = [
        (MINIMAL_MESSAGE, "2024-02-20T10:00:00", {"patient_zip": "2000"}),
        (MINIMAL_MESSAGE, "2024-02-20T10:00:00.000001", {"patient_zip": None}),
        (message("bad-day"), "2024-02-20T09:00:00", {"patient_zip": None}),
        (message("empty", version="9")[:-1], "2024-02-20T11:00:00", {}),
        (None, "2024-02-21T00:00:00", {}),
        (MINIMAL_MESSAGE, "2024-02-24T23:59:59.999999", {}),
        (
            _build_amendment_message(1, "a"),
            "2024-02-24T08:00:00",
            {"operation": " DELETE\t", **null_patient},
        ),
        (
            _build_amendment_message(2, "a", "b"),
            "2024-03-01T08:00:00",
            {**null_patient, "patient_zip": "1970"},
        ),
        (
            _build_amendment_message(3, "b", "c"),
            "2024-02-20T08:00:00",
            {**null_patient, "patient_birth_year": "1970"},
        ),
        (
            _build_amendment_message(4, "c", "d"),
            "2024-02-24T08:00:00",
            {"operation": "Update"},
        ),
        (
            _build_amendment_message(5, "d", "e", "e", created="2024-02-25"),
            "2024-02-19T08:00:00",
            {},
        ),
        (other_pharmacy_message, "2024-03-01T08:00:00", {"operation": "delete"}),
        *[
            (
                _build_recipe_message(index, codes),
                "2024-03-01T12:00:00",
                {"patient": f"p{index}"},
            )
            for index, codes in enumerate(
                ["abc", "cba", "abcde", "abcd", "ab", "aab", "xy"], 1
            )
        ],
        *[
            (payload, "2024-03-01T13:00:00", {})
            for payload in (
                "<!DOCTYPE message []>"
                + message("doctype", prescribed(product("g-d"))),
                "\ufeff" + message("marked", prescribed(product("g-m"))),
                message("unbound", '<metaDataList other:a="1"/>'),
            )
        ],
    ]
    cases = [
        (payload, "2024-02-19T10:00:00", overrides)
        for payload, overrides in first_day_cases
    ] + later_cases
    return [
        envelope(5 * n - 20, payload, received_at, **overrides)
        for n, (payload, received_at, overrides) in enumerate(cases)
    ]


_MALFORMED_LINES = [
    "",
    " \t",
    "plain text",
    "null",
    '[{"x":1}]',
    '{"x":1} y',
    '{"x":1}{"x":2}',
    '{"x":1},{}]}',
    '{"x":1},"y":2}}',
    "{'x':1}",
    '{"x":"cu',
]


# Lines with numeric literals that a JSON parser would normalize, mapped to the expected text.
NUMBER_LITERAL_CASES = {
    '{"patient_zip":1.50}': "1.50",
    '{"patient_zip":1.5}': "1.5",
    '{"patient":"1.0 \\" -2","patient_zip":1e3}': "1e3",
    '{"patient_zip": -0}': "-0",
    '{"patient_zip":12345678901234567890.5}': "12345678901234567890.5",
    '{"patient_zip":[1.10,{"a":"2.0","b":1E999}]}': '[1.10,{"a":"2.0","b":1E999}]',
}

# A valid record whose keys all collide with current or former internal pass-through columns.
INTERNAL_COLUMN_COLLISIONS = {
    "_corrupt_record": "fine",
    "_file_path": "mine",
    "delivery": "express",
    "intake_delivery": "late",
    "intake_shape": "round",
    "shape": "box",
}


def envelope_lines() -> dict[str, list[str]]:
    records = [
        {
            "smc": encode_base64(FULL_MESSAGE),
            "patient_birth_year": 1970,
            "patient": "p1",
            "operation": "create",
        },
        {
            "patient": "p1",
            "patientInsurer": "1970",
            "smc": encode_base64(MINIMAL_MESSAGE),
        },
        {
            "patient": "",
            "patient_sex": None,
            "patient_zip": True,
            "smc": encode_base64(MINIMAL_MESSAGE),
        },
        {
            "outpatient": True,
            "Patient": "other",
            "trace": {"patientHint": "x"},
            "smc": "é\n",
        },
        {},
    ]
    lines = list(map(json.dumps, records))
    return {
        "landing/relay/202402/20240219/a b+c.json.gz": [
            *lines,
            *_MALFORMED_LINES,
            "plain text",
        ],
        "landing/relay/202403/20240301/b.json.gz": [*lines[:2], *NUMBER_LITERAL_CASES],
    }


def feed_lines() -> dict[str, list[str]]:
    claims = [
        '{"claimId":1,"dispensationGUID":"g-mix","amount":24,"status":"paid"}',
        '{"status":"paid","claimId":1,"dispensationGUID":"g-mix","amount":24.0}',
        '{"claimId":2,"dispensationGUID":"g-mix","amount":1.5,"status":"Paid"}',
        '{"claimId":null,"dispensationGUID":"unknown","status":"paid"}',
        '{"claimId":3,"dispensationGUID":null,"amount":-0.0,"insurer":{"plan":null}}',
        '{"claimId":4,"dispensationGUID":"in-words","amount":"12.5","status":"paid"}',
    ]
    schema_drift_lines = [
        '{"mixed":1,"blank":"","never":null,"lots":[],"big":1,"a.b":1,"twice":1,"twice":2}',
        '{"mixed":"1","blank":5,"lots":[{"lot":"x"},null,{"lot":null,"tags":[[1],[1,2]]}]}',
        '{"mixed":{"x":1},"big":99999999999999999999,"day":"2024-02-19","flag":true}',
        "{}",
    ]
    return {
        "landing/other/claims.20240219.00.json": claims,
        "landing/other/claims.20240220.00.json": [claims[0], *_MALFORMED_LINES],
        "landing/other/claims_old.20240219.00.json": claims[2:3],
        **{
            f"landing/other/shapes.2024022{n}.00.json": [line]
            for n, line in enumerate(schema_drift_lines)
        },
        "landing/other/shapes.20240229.00.json": [""],
        "landing/other/keys.20240219.00.json": [
            '{"id":1,"ID":2}',
            json.dumps(INTERNAL_COLUMN_COLLISIONS),
        ],
        "landing/other/keys.20240220.00.json": ['{"id":3,"in":{"x":1,"X":2}}', "cut"],
        "landing/other/junk.20240219.00.json": ["only text"],
    }


def write_data_folder(folder: Path, sample_dir: str, envelope_rows: list[dict]) -> str:
    """Write a data folder with the given envelopes, edge-case lines and remaining sample tables."""
    pq.write_table(
        envelope_table(reversed(envelope_rows)), folder / "envelopes.parquet"
    )
    for name, files in {
        "envelope_lines": envelope_lines(),
        "feed_lines": feed_lines(),
    }.items():
        paths, texts = zip(
            *[(path, line) for path, lines in files.items() for line in lines]
        )
        lines = pa.table(
            {"line_id": range(len(paths)), "file_path": paths, "line_text": texts}
        )
        pq.write_table(lines, folder / f"{name}.parquet")
    for name in ("staged_messages", "staged_rx", "staged_otc"):
        staged = pq.read_table(f"{sample_dir}/{name}.parquet")
        records = staged.to_pylist()
        nullified_records = [
            _nullify_below_depth(record, depth)
            for record in records[:6]
            for depth in range(1, 12)
        ]
        table = pa.Table.from_pylist(
            records + records[:3] + nullified_records, staged.schema
        )
        pq.write_table(table, folder / f"{name}.parquet")
    for name in ("xsd_files", "medicines"):
        shutil.copyfile(f"{sample_dir}/{name}.parquet", folder / f"{name}.parquet")
    return str(folder)


def _nullify_below_depth(value, depth: int):
    """Replace everything nested below ``depth`` with null, including list elements."""
    if depth == 0:
        return None
    if isinstance(value, list):
        return [
            _nullify_below_depth(item, depth - 1) for item in value[depth % 2 :]
        ] + [None] * (depth % 3)
    if isinstance(value, dict):
        return {
            key: _nullify_below_depth(item, depth - 1) for key, item in value.items()
        }
    return value
