"""Expected rows of the jobs on envelopes. Each function is named after its job."""

from __future__ import annotations

import re
from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import combinations, groupby, pairwise

from tests.brute_force import lines
from tests.brute_force.feed import (
    NUMBER_PATTERN,
    WHITESPACE,
    Envelope,
    Feed,
    attribute,
    deduplicate_by,
    group_by,
    n_distinct,
    get_direct_text,
    table,
    value,
    values,
)
from tests.builders import ENVELOPE_SCHEMA

DAY = timedelta(days=1)


def _join_with_pipes(items):
    return "|".join(items) if items else None


def _concat_ws(separator, *parts):
    return separator.join(part for part in parts if part is not None)


def _parse_date(text):
    return date.fromisoformat(text[:10])


def _truncate_to_hour(moment):
    return moment.replace(minute=0, second=0, microsecond=0)


def _sum_or_none(numbers):
    numbers = [number for number in numbers if number is not None]
    return float(sum(numbers)) if numbers else None


def _normalize_decimal(text):
    whole, _, fraction = f"{Decimal(text):f}".partition(".")
    return f"{whole}.{fraction.rstrip('0') or '0'}"


def _get_compound_code(compound):
    return value(compound, "*/substancecode") or value(compound, "*/intendedProduct")


def _compute_fingerprint(d):
    ordered = sorted(d.compounds, key=lambda c: value(c, "order", int) or float("inf"))
    segments = [
        _concat_ws(
            "|",
            _get_compound_code(c),
            value(c, "*/decimal", _normalize_decimal),
            value(c, "*/unit"),
        )
        for c in ordered
    ]
    return "||".join(segments) or None


def _get_leading_columns(d):
    return (*d.key, d.operation, d.session_time, d.created)


def _normalize_operation(d):
    return (d.operation or "").strip(WHITESPACE).lower()


def _get_latest_per_guid(feed):
    def rank(d):
        weight = {"delete": 2, "update": 1}.get(_normalize_operation(d), 0)
        return d.created, weight, d.envelope_id, -d.position

    copies = group_by(feed.dispensations, lambda d: d.guid)
    return [max(group, key=rank) for guid, group in copies.items() if guid is not None]


def _get_current_dispensations(feed):
    return [
        d for d in _get_latest_per_guid(feed) if _normalize_operation(d) != "delete"
    ]


def _walk(parent, prefix=""):
    """Each element below ``parent`` with its path and its number of equally named siblings."""
    counts = Counter(child.tag for child in parent)
    for child in parent:
        if not child.tag.startswith("{"):
            yield prefix + child.tag, child, counts[child.tag]
            yield from _walk(child, f"{prefix}{child.tag}.")


def _collect_path_usage(envelopes):
    uses = [(path, e, repeats) for e in envelopes for path, _, repeats in _walk(e.tree)]
    return {
        path: (
            deduplicate_by([e for _, e, _ in group], id),
            max(repeats for *_, repeats in group),
        )
        for path, group in group_by(uses, lambda use: use[0]).items()
    }


def output_counts(feed):
    """Each output's name, rows and messages when the feed is loaded as one batch."""
    children = ["messages", "hcparty", "metaDataList", "pharmaceuticalCareActivities"]
    keyed = dict.fromkeys(children, feed.kept) | {"product": feed.products}
    for name, rows in keyed.items():
        yield f"smc_{name}.parquet", len(rows), n_distinct(d.message_id for d in rows)
    yield "smc_patient.parquet", len(feed.patients), None
    yield "corruptedRecords.json", len(feed.rejected), None


def ingest_messages(feed):
    for name, n_rows, n_messages in output_counts(feed):
        yield name, n_rows, n_messages, (
            min(n_rows, 1) if name.endswith("parquet") else None
        )


def ingest_daily_batches(feed):
    return [
        (day, *row) for day, batch in feed.days.items() for row in output_counts(batch)
    ]


def stream_ingest(feed):
    return [row[:3] for row in ingest_daily_batches(feed)]


def compact_streamed_days(feed):
    for day, batch in feed.days.items():
        early = sorted({e.file_name for e in batch.envelopes})[:-2]
        before = output_counts(
            Feed([e for e in batch.envelopes if e.file_name in early])
        )
        for (name, n_before, _), (_, *final) in zip(before, output_counts(batch)):
            yield day, name, n_before, *final


def continue_legacy_tables(feed):
    def boxed(element, path):
        return _join_with_pipes(
            [f"{path.split('/')[-1]}={text}" for text in values(element, path)]
        )

    newer = dict.fromkeys(feed.xsds, feed.xsds["xsdv2.xsd"])
    for day, batch in feed.days.items():
        released, stored = Feed([_revalidate(e, newer) for e in batch.rejected]), set()
        for part, replayed in ((batch, False), (released, True)):
            fingerprints = {row[:2]: row[3] for row in compounds_id_columnwise(part)}
            for d in (d for d in part.products if d.key not in stored):
                lists = boxed(d.product, ".//site"), boxed(d.product, ".//dayperiod")
                party = boxed(d.party, "type"), boxed(d.party, "name")
                yield day, *d.key, fingerprints[
                    d.message_id, d.guid
                ], replayed, *lists, *party
            stored = {d.key for d in part.kept}


def _revalidate(envelope, xsds):
    return Envelope({key: vars(envelope)[key] for key in ENVELOPE_SCHEMA.names}, xsds)


def replay_with_xsd(feed, xsd):
    """The feed as it is stored once ``xsd`` has replaced the newer XSD: released rows come last."""
    xsds = feed.xsds | {"xsdv2.xsd": xsd}
    return Feed(feed.accepted + [_revalidate(e, xsds) for e in feed.rejected])


def load_manifest(feed):
    for day, batch in feed.days.items():
        batch = Feed(batch.envelopes, feed.xsds, feed.data_dir)
        versions = Counter(e.version for e in batch.accepted or batch.rejected)
        del versions[None]
        files = Counter(e.file_name for e in batch.envelopes)
        for kind, counts in {"file": files, "version": versions}.items():
            yield from ((day, kind, name, n, None, None) for name, n in counts.items())
        types = {path: final for path, *_, final in type_overrides(batch)}
        for path, is_array, *_ in schema_discovery(batch):
            yield day, "field", path, None, types.get(path, "struct"), is_array


def ingest_by_source(feed):
    records = [
        record for *_, record in lines.parse_lines(feed.data_dir, "envelope_lines")
    ]
    names = {
        key for record in records for key in record or () if key.startswith("patient")
    }
    rows = [
        {name: lines.as_text((record or {}).get(name)) for name in [*names, "smc"]}
        for record in records
    ]
    for name, n_rows, _ in output_counts(
        Feed([Envelope(row, feed.xsds) for row in rows])
    ):
        yield "single-message", name, n_rows
    for name, group in lines.datasets(feed.data_dir).items():
        yield name, name, len(group)


def rerun_after_stop(feed):
    for day, batch in feed.days.items():
        for d in batch.kept:
            yield day, *d.key, d.operation, d.patient_key, int(d.guid is not None)


def publish_catalog_tables(feed):
    def counts(name, rows, has_guids=True, has_keys=False):
        n_guids = n_distinct(d.guid for d in rows) if has_guids else None
        n_keys = n_distinct(d.patient_key for d in rows) if has_keys else None
        return f"bronze.{name}", len(rows), n_guids, n_keys

    yield counts("messages", feed.kept, has_keys=True)
    yield counts("product", feed.products, has_keys=True)
    yield counts("patient", feed.patients, has_guids=False, has_keys=True)
    for name in ("hcparty", "metadatalist", "pharmaceuticalcareactivities"):
        yield counts(name, feed.kept)


def audit_counts(feed):
    for day, batch in feed.days.items():
        n_texts = sum(e.text is not None for e in batch.envelopes)
        yield day, "decode", len(batch.envelopes), n_texts
        yield day, "validate", n_texts, len(batch.accepted)
        yield day, "explode", len(batch.accepted), len(batch.dispensations)
        yield day, "dedupe", len(batch.dispensations), len(batch.kept)
        yield day, "product", len(batch.kept), len(batch.products)
        yield day, "patient", len(batch.dispensations), len(batch.patients)


def validation_report(feed):
    for key, group in group_by(
        feed.envelopes, lambda e: (e.batch_day, e.version)
    ).items():
        ids = [e.tag("messageID") for e in group if not e.accepted]
        counts = len(group), len(group) - len(ids), len(ids)
        n_files = n_distinct(e.file_name for e in group)
        yield *key, *counts, n_files, n_distinct(ids), ids.count(None)


def quarantine_records(feed):
    for e in feed.rejected:
        yield e.envelope_id, e.batch_day, e.operation, e.patient, e.smc, e.text, e.version, e.status


def union_dispenses(feed):
    for d in feed.dispensations:
        session = d.message_id, d.created, d.session_id, d.session_time, d.pharmacy
        product = d.guid, d.cnk, d.units, d.prescribed, value(d.party, "name")
        yield d.envelope_id, d.position, d.operation, d.patient, *session, *product


def messages_table(feed):
    return [
        (*_get_leading_columns(d), d.pharmacy, d.prescribed, d.patient_key)
        for d in feed.kept
    ]


def patient_table(feed):
    return [(*d.attributes, d.patient_key) for d in feed.patients]


def product_table(feed):
    for d in feed.products:
        product = d.product
        instructions = product.find("dispensation/administrationInstructions")
        yield (
            *_get_leading_columns(d),
            *(d.patient, d.patient_key, d.prescribed, d.pharmacy, d.cnk),
            value(product, "description/productName"),
            value(product, "description/*/galenicForm"),
            d.units,
            value(product, "dispensation/price", float),
            attribute(product.find("dispensation/price"), "currency"),
            value(
                product, "dispensation/reimbursed", lambda text: text in ("true", "1")
            ),
            value(product, "lotNumber"),
            value(instructions, "text"),
            _join_with_pipes(values(instructions, "site")),
            _join_with_pipes(values(instructions, "dayperiod")),
            len(d.compounds),
            len(product.findall("pharmaceuticalCare")),
            _compute_fingerprint(d),
        )


def hcparty_table(feed):
    def parts(d, tag):
        return [] if d.party is None else d.party.findall(tag)

    def labelled(d, tag, label):
        return _join_with_pipes(
            [f"{attribute(x, label) or ''}={get_direct_text(x)}" for x in parts(d, tag)]
        )

    for d in feed.kept:
        yield (
            *_get_leading_columns(d),
            labelled(d, "id", "scheme"),
            _join_with_pipes(values(d.party, "type")),
            _join_with_pipes(values(d.party, "name")),
            _join_with_pipes(
                [",".join(values(address, "*")) for address in parts(d, "address")]
            ),
            labelled(d, "telecom", "kind"),
        )


def metadata_table(feed):
    for d in feed.kept:
        entries = [
            "=".join(values(entry, "*")) for entry in d.event.findall("*/metaData")
        ]
        yield *_get_leading_columns(d), len(entries), _join_with_pipes(entries)


def care_activities_table(feed):
    for d in feed.kept:
        lists = [
            _join_with_pipes(
                [text for problem in d.problems for text in values(problem, tag)]
            )
            for tag in ("code", "cause", "intervention", "result")
        ]
        yield *_get_leading_columns(d), value(d.event, "*/activityType"), len(
            d.problems
        ), *lists


def compounds_id(feed):
    return [
        (*d.key, len(d.compounds), _compute_fingerprint(d))
        for d in feed.products
        if d.compounds
    ]


def compounds_id_columnwise(feed):
    def segment(d):
        decimals = map(_normalize_decimal, values(d.product, ".//decimal"))
        codes = values(d.product, ".//substancecode")
        units = values(d.product, ".//unit")
        return "|".join([*codes, *decimals, *units])

    for key, copies in group_by(
        feed.dispensations, lambda d: (d.message_id, d.guid)
    ).items():
        if key[1] is not None:
            yield *key, len(copies), "||".join(map(segment, copies))


def decode_payload(feed):
    return [(e.envelope_id, e.text, e.n_prefixes, e.version) for e in feed.envelopes]


def validate_messages(feed):
    return [(e.envelope_id, e.version, e.xsd_file, e.status) for e in feed.envelopes]


def parsed_stage(feed):
    counted = [
        "dispensedForSamePrescription",
        "dispensedForSamePrescription/product",
        "dispensedWithoutPrescription/product",
        "pharmaceuticalCareActivities/drugRelatedProblem",
        "metaDataList/metaData",
    ]
    for e in feed.accepted:
        header = e.message_id, e.created, value(e.tree, "unsigned/header/version")
        counts = [len(e.event.findall(path)) for path in counted]
        yield e.envelope_id, *header, e.session_id, e.session_time, e.pharmacy, *counts


def xml_attributes(feed):
    attributes = {
        "hcparty/id": "scheme",
        "hcparty/telecom": "kind",
        "*/price": "currency",
    }
    for path, name in attributes.items():
        uses = [(x, e) for e in feed.accepted for x in e.event.findall(f".//{path}")]
        convert = Decimal if name == "currency" else str
        for label, group in group_by(uses, lambda use: attribute(use[0], name)).items():
            n_values = n_distinct(convert(get_direct_text(x)) for x, _ in group)
            yield path.split("/")[1], label, len(group), n_distinct(
                e for _, e in group
            ), n_values


def schema_discovery(feed):
    def leaf_type(texts):
        forms = {
            "bigint": "[+-]?[0-9]{1,18}",
            "double": NUMBER_PATTERN,
            "boolean": "true|false",
        }
        fitting = (
            k for k, form in forms.items() if all(re.fullmatch(form, t) for t in texts)
        )
        return next(fitting, "string") if texts else "string"

    found = []
    for e in feed.well_formed:
        for path, element, repeats in [("", e.tree, 1), *_walk(e.tree)]:
            if path:
                is_struct = bool(len(element) or element.attrib)
                found.append((path, repeats, is_struct, get_direct_text(element)))
            for name in (name for name in element.attrib if not name.startswith("{")):
                found.append(
                    (f"{path}._{name}".lstrip("."), 1, False, attribute(element, name))
                )
    for path, group in group_by(found, lambda use: use[0]).items():
        _, repeats, structs, texts = zip(*group)
        texts = set(texts) - {""}
        yield path, max(repeats) > 1, any(structs), (
            None if any(structs) else leaf_type(texts)
        )
        if any(structs) and texts:
            yield f"{path}._VALUE", False, False, leaf_type(texts)


def type_overrides(feed):
    xsd = next(
        r["xsd_text"]
        for r in table(feed.data_dir, "xsd_files")
        if "v1" in r["file_name"]
    )
    bases = dict(re.findall(r'simpleType name="(\w+)">\s*<\S+ base="(\S+)"', xsd))
    columns = {
        "string": "string",
        "boolean": "boolean",
        "positiveInteger": "int",
        "decimal": "double",
    }
    declared = {}
    for name, kind in re.findall(r'element name="(\S+)" type="([\w:]+)"', xsd):
        declared[name] = columns.get(
            bases.get(kind, kind).removeprefix("xsd:"), declared.get(name)
        )
    for path, _, is_struct, inferred in schema_discovery(feed):
        name = path.split(".")[-1]
        if not is_struct:
            fallback = "string" if name == "cnk" else inferred
            yield path, inferred, declared.get(name), declared.get(name) or fallback


def type_conformance(feed):
    fits = {
        "int": lambda text: re.fullmatch("[+-]?[0-9]+", text)
        and -(2**31) <= int(text) < 2**31,
        "double": lambda text: re.fullmatch(NUMBER_PATTERN, text),
        "boolean": lambda text: text in ("true", "false", "1", "0"),
    }
    leaves = {
        "order": "int",
        "numberOfUnits": "int",
        "decimal": "double",
        "reimbursed": "boolean",
    }
    for leaf, kind in leaves.items():
        uses = [
            (e, get_direct_text(x)) for e in feed.well_formed for x in e.tree.iter(leaf)
        ]
        for version, group in group_by(uses, lambda use: use[0].version).items():
            bad = [(e, text) for e, text in group if not fits[kind](text)]
            least = min((text for _, text in bad), default=None)
            yield version, leaf, kind, len(group), len(bad), n_distinct(
                e for e, _ in bad
            ), least


def version_compatibility(feed):
    texts = [e for e in feed.envelopes if e.text is not None]
    for key, group in group_by(texts, lambda e: (e.version, e.xsd_file)).items():
        trees = [e.tree for e in group if e.tree is not None]
        old, new = feed.xsds["xsdv1.xsd"], feed.xsds["xsdv2.xsd"]
        n = Counter(
            (bool(old.accepts(tree)), bool(new.accepts(tree))) for tree in trees
        )
        yield *key, n[1, 1], n[1, 0], n[0, 1], n[0, 0], len(group) - len(trees)


def schema_drift_daily(feed):
    shapes = {
        day: {
            path: ("array" if repeats > 1 else "single", len(holders))
            for path, (holders, repeats) in _collect_path_usage(
                batch.well_formed
            ).items()
        }
        for day, batch in feed.days.items()
    }
    for before, day in pairwise(shapes):
        for path in shapes[before] | shapes[day]:
            (old, n_old), (new, n_new) = (
                shapes[d].get(path, ("absent", 0)) for d in (before, day)
            )
            change = "same" if old == new else "reshaped"
            change = "added" if not n_old else "removed" if not n_new else change
            yield day, path, new, old, n_new, n_old, change


def stream_new_paths(feed):
    for path, (holders, repeats) in _collect_path_usage(feed.well_formed).items():
        yield path, holders[0].envelope_id, holders[0].version, len(holders), repeats


def xsd_usage(feed):
    for name, xsd in feed.xsds.items():
        declared = set(xsd.paths())
        uses = _collect_path_usage([e for e in feed.well_formed if e.xsd_file == name])
        for path, (holders, _) in uses.items():
            yield name, path, len(holders), "used" if path in declared else "undeclared"
        yield from ((name, path, 0, "unused") for path in declared - set(uses))


def orphan_amendments(feed):
    for guid, copies in group_by(feed.dispensations, lambda d: d.guid).items():
        n = Counter(map(_normalize_operation, copies))
        if guid is not None and set(n) <= {"update", "delete"}:
            first = copies[0]
            first_day = min(d.batch_day for d in copies)
            yield guid, first.pharmacy, first.message_id, first_day, n["update"], n[
                "delete"
            ]


def quarantine_replay(feed):
    known = {d.key for d in feed.kept}
    for e in feed.rejected:
        released = bool(feed.xsds["xsdv2.xsd"].accepts(e.tree))
        new = {d.key for d in e.dispensations} - known if released else set()
        known |= new
        yield e.envelope_id, e.status, released, len(new)


def quarantine_resends(feed):
    for message_id, group in group_by(
        feed.envelopes, lambda e: e.tag("messageID")
    ).items():
        failures = [e.received_at for e in group if not e.accepted]
        if message_id is not None and failures:
            first = min(failures)
            repairs = [
                e.received_at for e in group if e.accepted and e.received_at >= first
            ]
            state = "missing" if len(failures) == len(group) else "accepted_earlier"
            repaired_at = min(repairs, default=None)
            yield message_id, len(failures), first, repaired_at, (
                "repaired" if repairs else state
            )


def pharmacy_feed_quality(feed):
    for sender, group in group_by(
        feed.envelopes, lambda e: e.tag("nihiiPharmacyNumber")
    ).items():
        good = [e for e in group if e.accepted]
        yield (
            *(sender, len(group), len(group) - len(good), 1 - len(good) / len(group)),
            len(good) - n_distinct(e.message_id for e in good),
            sum(e.xsd_file == "xsdv1.xsd" for e in group),
            good[-1].version if good else None,
            max(e.received_at for e in group),
        )


def duplicate_report(feed):
    for key, copies in group_by(feed.dispensations, lambda d: d.key).items():
        if len(copies) > 1:
            days = {d.batch_day for d in copies}
            variants = {
                (d.operation, d.patient_key, d.prescribed, d.cnk, d.units)
                for d in copies
            }
            n_envelopes = n_distinct(d.envelope_id for d in copies)
            yield *key, len(copies), n_envelopes, len(days), min(days), max(days), len(
                variants
            )


def patient_key_collisions(feed):
    uses = Counter(d.patient_key for d in feed.kept)
    for key, n_rows in Counter(d.patient_key for d in feed.patients).items():
        if n_rows > 1:
            yield key, n_rows, uses[key], uses[key] * (n_rows - 1)


def file_reconciliation(feed):
    kept = Counter(d.envelope for d in feed.kept)
    products = Counter(d.envelope for d in feed.products)
    for key, group in group_by(
        feed.envelopes, lambda e: (e.batch_day, e.file_name)
    ).items():
        good = [e for e in group if e.accepted]
        yield (
            *(*key, len(group), len(group) - len(good)),
            sum(not e.dispensations for e in good),
            sum(e in kept for e in good),
            sum(bool(e.dispensations) and e not in kept for e in good),
            sum(kept[e] for e in good),
            sum(products[e] for e in good),
        )


def late_arrivals(feed):
    timed = [e for e in feed.messages if e.session_time]
    for day, group in group_by(timed, lambda e: _parse_date(e.session_time)).items():
        for landed, same in group_by(group, lambda e: e.batch_day).items():
            share = sum(e.batch_day <= landed for e in group) / len(group)
            yield day, (landed - day).days, len(same), n_distinct(
                e.pharmacy for e in same
            ), share


def merge_current_dispensations(feed):
    for d in _get_current_dispensations(feed):
        yield d.guid, d.envelope_id, d.message_id, d.created, d.pharmacy, d.patient, d.cnk, d.units


def stream_live_totals(feed):
    for pharmacy, group in group_by(
        _get_latest_per_guid(feed), lambda d: d.pharmacy
    ).items():
        live = [d.units for d in group if _normalize_operation(d) != "delete"]
        yield pharmacy, len(live), len(group) - len(live), sum(live)


def merge_patient_history(feed):
    identified = [e for e in feed.accepted if e.patient is not None]
    for patient, group in group_by(identified, lambda e: e.patient).items():
        states = {e.batch_day: e.attributes[1:] for e in group}
        starts = [next(days) for _, days in groupby(sorted(states), states.get)]
        for start, end in pairwise([*starts, None]):
            yield patient, start, end, *states[start]


def backfill_session_days(feed):
    rows = deduplicate_by(
        sorted(feed.dispensations, key=lambda d: d.batch_day), lambda d: d.key
    )
    for day, group in group_by(
        rows, lambda d: _parse_date(d.session_time or d.created)
    ).items():
        landed = [d.batch_day for d in group]
        yield day, len(group), sum(when > day for when in landed), len(
            set(landed)
        ), max(landed)


def care_extract(feed):
    for d in feed.products:
        activity = value(d.event, "*/activityType")
        if d.product.findall("pharmaceuticalCare") or activity or d.problems:
            topics = _join_with_pipes(
                sorted(set(values(d.product, "*/productInformation")))
            )
            counts = len(d.product.findall("*/drugRelatedProblem")), len(d.problems)
            yield *d.key, d.pharmacy, d.patient, d.cnk, activity, topics, *counts


def drug_related_problems(feed):
    for e in feed.messages:
        owners = {
            p: d for d in e.dispensations for p in d.product.iter("drugRelatedProblem")
        }
        for place, problem in enumerate(e.tree.iter("drugRelatedProblem"), 1):
            d = owners.get(problem)
            context = ("product", d.guid, d.cnk) if d else ("session", None, None)
            lists = [
                _join_with_pipes(values(problem, tag))
                for tag in ("cause", "intervention", "result")
            ]
            details = value(problem, "code"), *lists, value(problem, "comment")
            yield e.message_id, place, *context, e.pharmacy, *details


def patient_pathologies(feed):
    reports = [
        (e.patient, x.tag, get_direct_text(x), e)
        for e in feed.accepted
        if e.patient is not None
        for x in e.event.findall("max-Patient/physiology/chronicPathologies/*")
    ]
    for key, group in group_by(reports, lambda report: report[:3]).items():
        dates = [_parse_date(e.created) for *_, e in group]
        yield *key, n_distinct(e.message_id for *_, e in group), min(dates), max(dates)


def metadata_pivot(feed):
    for e in feed.messages:
        if entries := e.event.findall("metaDataList/metaData"):
            latest = {value(entry, "key"): value(entry, "value") for entry in entries}
            yield e.message_id, *map(latest.get, ("channel", "till", "note")), len(
                entries
            )


def compound_recipes(feed):
    recipes = group_by([d for d in feed.products if d.compounds], _compute_fingerprint)
    uses = {
        recipe: n_distinct(d.guid for d in group) for recipe, group in recipes.items()
    }
    ranking = sorted(uses.values(), reverse=True)
    for recipe, group in recipes.items():
        dates = [_parse_date(d.created) for d in group]
        reach = n_distinct(d.pharmacy for d in group), n_distinct(
            d.patient for d in group
        )
        yield recipe, uses[recipe], *reach, min(dates), max(dates), 1 + ranking.index(
            uses[recipe]
        )


def similar_recipes(feed):
    recipes = {
        _compute_fingerprint(d): set(map(_get_compound_code, d.compounds))
        for d in feed.products
        if d.compounds
    }
    for a, b in combinations(sorted(recipes), 2):
        shared = len(recipes[a] & recipes[b])
        either = len(recipes[a] | recipes[b])
        if 5 * shared >= 3 * either:
            yield a, b, shared, shared / either


def substance_usage(feed):
    def ingredient(use):
        kind = "substance" if use[0].findall("substance") else "medicinalproduct"
        return kind, _get_compound_code(use[0]), value(use[0], "quantity/unit")

    uses = [
        (compound, d)
        for d in _get_current_dispensations(feed)
        for compound in d.compounds
    ]
    for key, group in group_by(uses, ingredient).items():
        reach = n_distinct(d.guid for _, d in group), n_distinct(
            d.pharmacy for _, d in group
        )
        yield *key, len(group), *reach, _sum_or_none(
            value(c, "*/decimal", Decimal) for c, _ in group
        )


def prescriber_directory(feed):
    def national_id(d):
        ids = [] if d.party is None else d.party.findall("id")
        return next(
            (get_direct_text(x) for x in ids if attribute(x, "scheme") == "national"),
            None,
        )

    for prescriber, group in group_by(feed.kept, national_id).items():
        if prescriber is not None:
            details = [
                value(group[-1].party, path)
                for path in ("name", "type", "address/city")
            ]
            reach = n_distinct(d.patient for d in group), n_distinct(
                d.cnk for d in group
            )
            yield prescriber, *details, len(group), *reach


def product_register_volumes(feed):
    register = {row["cnk"]: row for row in table(feed.data_dir, "medicines")}

    def drug_class(d):
        if d.cnk not in register:
            return "(no code)" if d.cnk is None else "(unregistered)"
        listed = register[d.cnk]["drug_class"]
        return "(unclassified)" if listed is None else listed

    for key, group in group_by(
        _get_current_dispensations(feed), lambda d: (d.pharmacy, drug_class(d))
    ).items():
        price = _sum_or_none(
            value(d.product, "dispensation/price", Decimal) for d in group
        )
        restricted = [
            d for d in group if register.get(d.cnk, {}).get("prescription_only")
        ]
        n_unprescribed = sum(not d.prescribed for d in restricted)
        yield *key, len(group), sum(d.units for d in group), price, n_unprescribed


def claims_match(feed):
    records = [record for *_, record in lines.datasets(feed.data_dir).get("claims", [])]
    fields = ("dispensationGUID", "claimId", "status", "amount")
    distinct = {tuple(map(record.get, fields)) for record in records if record}
    claims = group_by(distinct, lambda claim: claim[0])
    products = Counter(d.guid for d in feed.products)
    for guid in {*claims, *products} - {None}:
        own = claims.get(guid, [])
        paid = [amount for *_, status, amount in own if status == "paid"]
        state = (
            "unclaimed"
            if not own
            else "matched" if products[guid] else "unknown_dispensation"
        )
        total = _sum_or_none(amount for amount in paid if type(amount) in (int, float))
        yield guid, products[guid], len(own), total, state


def stream_rejections_hourly(feed):
    for hour, group in group_by(
        feed.envelopes, lambda e: _truncate_to_hour(e.received_at)
    ).items():
        n = Counter(e.status for e in group)
        reasons = n["missing_payload"], n["bad_base64"], n["invalid_xml"]
        yield hour, len(group), *reasons, sum(reasons) / len(group)


def stream_pharmacy_hourly(feed):
    def began(e):
        return datetime.fromisoformat(e.session_time[:19])

    timed = [e for e in feed.accepted if e.session_time]
    for key, group in group_by(
        timed, lambda e: (e.pharmacy, _truncate_to_hour(began(e)))
    ).items():
        timely = [e.message_id for e in group if e.received_at - began(e) <= DAY]
        yield *key, n_distinct(timely), len(group) - len(timely)


def stream_resend_match(feed):
    resends = group_by(feed.accepted, lambda e: e.tag("messageID"))
    resends.pop(None, None)
    for failed in feed.rejected:
        for passed in resends.get(failed.tag("messageID"), []):
            wait = passed.received_at - failed.received_at
            if timedelta(0) <= wait <= DAY:
                seconds = wait // timedelta(seconds=1)
                yield failed.envelope_id, passed.envelope_id, failed.tag(
                    "messageID"
                ), seconds


def amendment_groups(feed):
    uses = {(d.message_id, d.guid) for d in feed.products}
    guids_of = group_by(uses, lambda use: use[0])
    holders_of = group_by(uses, lambda use: use[1])
    waiting = {e.message_id for e in feed.accepted}
    while waiting:
        family, guids = [waiting.pop()], set()
        for member in family:
            for guid in {guid for _, guid in guids_of.get(member, [])} - guids:
                guids.add(guid)
                reached = waiting & {holder for holder, _ in holders_of[guid]}
                waiting -= reached
                family.extend(reached)
        root = min(family)
        yield from ((member, root, len(family), len(guids)) for member in family)
