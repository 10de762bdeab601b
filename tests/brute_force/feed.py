"""Decode and validate the envelopes in a data directory, one record at a time."""

from __future__ import annotations

import base64
import re
from collections import defaultdict
from datetime import date, datetime
from decimal import Decimal
from functools import cache, cached_property
from xml.etree import ElementTree

import pyarrow.parquet as pq

WHITESPACE = " \t\r\n"
XS = "{http://www.w3.org/2001/XMLSchema}"
PATIENT_COLUMNS = ("patient", "patient_birth_year", "patient_sex", "patient_zip")
BASE64_PATTERN = r"(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}(?:==)?|[A-Za-z0-9+/]{3}=?)?"
NUMBER_PATTERN = r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)"


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return dict(groups)


def deduplicate_by(items, key):
    return [group[0] for group in group_by(items, key).values()]


def n_distinct(values):
    return len(set(values) - {None})


def values(element, path):
    matches = [] if element is None else element.findall(path)
    return [(item.text or "").strip(WHITESPACE) for item in matches]


def value(element, path, convert=str):
    return next(map(convert, values(element, path)), None)


def attribute(element, name):
    text = None if element is None else element.get(name)
    return None if text is None else text.strip(WHITESPACE)


class XsdValidator:
    """Minimal XSD validator supporting only the constructs used by the two message XSDs."""

    def __init__(self, text):
        schema = ElementTree.fromstring(text)
        self.root = schema.find(f"{XS}element")
        self.types = {
            node.get("name"): node for node in schema if node is not self.root
        }

    def accepts(self, tree):
        is_message = tree is not None and tree.tag == self.root.get("name")
        return is_message and self._element_fits(tree, self.root.get("type"))

    def paths(self, type_name=None, prefix=""):
        """Yield the dotted path of every element the schema allows below the root."""
        for name, child_type in self._content(type_name or self.root.get("type"))[
            1
        ].items():
            yield prefix + name
            yield from self.paths(child_type, f"{prefix}{name}.")

    @cache
    def _content(self, type_name):
        """Return a type's child regex, child types, attributes, anyAttribute flag and text type."""
        type_def = self.types.get(type_name)
        if type_def is None or type_def.tag == f"{XS}simpleType":
            return "", {}, {}, False, type_name
        pattern = ""
        for particle in type_def.findall(f"{XS}sequence/*"):
            names = "|".join(
                f"<{item.get('name')}>" for item in particle.iter(f"{XS}element")
            )
            max_occurs = particle.get("maxOccurs", "1").replace("unbounded", "")
            pattern += f"(?:{names}){{{particle.get('minOccurs', '1')},{max_occurs}}}"
        children, attributes = (
            {item.get("name"): item.get("type") for item in type_def.iter(f"{XS}{tag}")}
            for tag in ("element", "attribute")
        )
        allows_any_attribute = type_def.find(f".//{XS}anyAttribute") is not None
        text_type = next(
            (item.get("base") for item in type_def.iter(f"{XS}extension")), None
        )
        return pattern, children, attributes, allows_any_attribute, text_type

    def _element_fits(self, element, type_name):
        pattern, children, attributes, allows_any_attribute, text_type = self._content(
            type_name
        )
        for name, text in element.items():
            if name in attributes:
                if not self._text_fits(text, attributes[name]):
                    return False
            elif not (allows_any_attribute and name.startswith("{")):
                return False
        if not re.fullmatch(pattern, "".join(f"<{child.tag}>" for child in element)):
            return False
        if text_type:
            return self._text_fits(element.text or "", text_type)
        child_checks = (
            self._element_fits(child, children[child.tag]) for child in element
        )
        return not get_direct_text(element) and all(child_checks)

    def _text_fits(self, text, type_name):
        text = re.sub(f"[{WHITESPACE}]+", " ", text).strip(" ")
        if type_name not in self.types:
            return _matches_builtin_type(text, type_name.removeprefix("xsd:"))
        restriction = self.types[type_name][0]
        facets = [
            (facet.tag.removeprefix(XS), facet.get("value")) for facet in restriction
        ]
        facet_checks = (_FACETS[name](text, limit) for name, limit in facets)
        return self._text_fits(text, restriction.get("base")) and all(facet_checks)


_FACETS = {
    "whiteSpace": lambda text, limit: True,
    "pattern": lambda text, limit: re.fullmatch(limit, text),
    "minLength": lambda text, limit: len(text) >= int(limit),
    "maxLength": lambda text, limit: len(text) <= int(limit),
    "minInclusive": lambda text, limit: Decimal(text) >= Decimal(limit),
    "maxInclusive": lambda text, limit: Decimal(text) <= Decimal(limit),
    "fractionDigits": lambda text, limit: len(text.partition(".")[2].rstrip("0"))
    <= int(limit),
}


def _matches_builtin_type(text, name):
    patterns = {
        "string": ".*",
        "boolean": "true|false|1|0",
        "decimal": NUMBER_PATTERN,
        "positiveInteger": r"\+?0*[1-9][0-9]*",
        "date": r"\d{4}-\d\d-\d\d",
        "dateTime": r"\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?",
    }
    if not re.fullmatch(patterns[name], text, re.ASCII | re.DOTALL):
        return False
    try:
        {"date": date.fromisoformat, "dateTime": datetime.fromisoformat}.get(name, str)(
            text
        )
    except ValueError:
        return False
    return True


def get_direct_text(element):
    return "".join(
        [element.text or "", *(child.tail or "" for child in element)]
    ).strip(WHITESPACE)


def decode_payload(payload):
    """Return the decoded text and number of namespace prefixes removed, or (None, None)."""
    encoded = re.sub(f"[{WHITESPACE}]", "", payload or "")
    if not encoded or not re.fullmatch(BASE64_PATTERN, encoded):
        return None, None
    text = raw_text = base64.b64decode(encoded + "=" * (-len(encoded) % 4)).decode(
        errors="replace"
    )
    for prefix in ("ns2:", "ns3:", "ns4:"):
        text = text.replace(prefix, "")
    return text, (len(raw_text) - len(text)) // 4


class Envelope:
    def __init__(self, row, xsds):
        self.__dict__.update(row)
        self.attributes = tuple(
            row[name] for name in sorted(row) if name.startswith("patient")
        )
        self.patient_key = "||".join(
            part for part in self.attributes if part is not None
        )
        self.text, self.n_prefixes = decode_payload(self.smc)
        self.version = self.xsd_file = self.tree = None
        self.status = (
            "bad_base64" if (self.smc or "").strip(WHITESPACE) else "missing_payload"
        )
        if self.text is not None:
            self.version = self.tag("version") or ""
            is_legacy_version = re.fullmatch(r"2\.0\.[1-5]", self.version)
            self.xsd_file = "xsdv1.xsd" if is_legacy_version else "xsdv2.xsd"
            try:
                self.tree = ElementTree.fromstring(self.text)
            except ElementTree.ParseError:
                pass
            self.status = (
                "accepted" if xsds[self.xsd_file].accepts(self.tree) else "invalid_xml"
            )
        self.accepted = self.status == "accepted"
        self.event = (
            None if self.tree is None else self.tree.find("*/eventFolder/events/event")
        )
        self.message_id = value(self.tree, "unsigned/header/messageID")
        self.created = value(self.tree, "unsigned/header/messageCreateDate")
        self.session_id = value(self.event, "id")
        self.session_time = value(self.event, "sessionDateTime")
        self.pharmacy = value(self.event, "PharmacyID/nihiiPharmacyNumber")

    def tag(self, name):
        match = re.search(f"<{name}>([^<]*)</{name}>", self.text or "")
        return match and match[1].strip(WHITESPACE)

    @cached_property
    def dispensations(self):
        pairs = [
            (group, product)
            for group in self.event
            for product in group.findall("product")
        ]
        return [
            Dispensation(self, position, *pair)
            for position, pair in enumerate(pairs, 1)
        ]

    @property
    def problems(self):
        return self.event.findall("pharmaceuticalCareActivities/drugRelatedProblem")


class Dispensation:
    def __init__(self, envelope, position, group, product):
        self.envelope = envelope
        self.position = position
        self.product = product
        self.prescribed = group.tag == "dispensedForSamePrescription"
        self.party = group.find("hcparty")
        self.guid = value(product, "dispensationGUID")
        self.cnk = value(product, "cnk")
        self.units = value(product, "dispensation/numberOfUnits", int)
        self.compounds = product.findall("description/magistralPreparation/compound")
        self.key = (envelope.message_id, envelope.session_id, self.guid)

    def __getattr__(self, name):
        return getattr(self.envelope, name)


class Feed:
    """Envelopes in arrival order, plus derived views shared by the expected results."""

    def __init__(self, envelopes, xsds=None, data_dir=None):
        self.envelopes = envelopes
        self.xsds = xsds
        self.data_dir = data_dir
        self.accepted = [envelope for envelope in envelopes if envelope.accepted]
        self.rejected = [envelope for envelope in envelopes if not envelope.accepted]
        self.well_formed = [
            envelope for envelope in envelopes if envelope.tree is not None
        ]
        self.messages = deduplicate_by(
            self.accepted, lambda envelope: envelope.message_id
        )
        self.dispensations = [
            item for envelope in self.accepted for item in envelope.dispensations
        ]
        self.kept = deduplicate_by(self.dispensations, lambda item: item.key)
        self.products = [item for item in self.kept if item.guid is not None]
        self.patients = deduplicate_by(self.dispensations, lambda item: item.attributes)

    @cached_property
    def days(self):
        by_day = group_by(self.envelopes, lambda envelope: envelope.batch_day)
        return {day: Feed(by_day[day]) for day in sorted(by_day)}


@cache
def read_feed(data_dir):
    xsds = {
        row["file_name"]: XsdValidator(row["xsd_text"])
        for row in table(data_dir, "xsd_files")
    }
    rows = sorted(table(data_dir, "envelopes"), key=lambda row: row["envelope_id"])
    return Feed([Envelope(row, xsds) for row in rows], xsds, data_dir)
