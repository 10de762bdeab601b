"""Tests that loads avoid unnecessary shuffles and lookups without changing their results."""

import pytest

from rxintake import LoadOptions
from rxintake.execution import session_settings
from rxintake.operators import dedupe
from rxintake.operators.profile import profile_leaves
from rxintake.plans import staging
from rxintake.plans.keys import build_key_digests, drop_known_files
from rxintake.plans.outputs import batch_from_day
from rxintake.plans.tables import MESSAGES, PRODUCTS
from rxintake.streaming import load
from tests.builders import compound, envelope, message, over_the_counter, product
from tests.comparison import (
    assert_rows,
    get_dictionary_encoded_columns,
    get_physical_plan,
)


def _build_otc_envelope(envelope_id, guids):
    compounds = [compound(f"c{envelope_id}", 1, "2")]
    products = [product(guid, units=envelope_id, compounds=compounds) for guid in guids]
    return envelope(envelope_id, message("m", over_the_counter(*products)))


@pytest.fixture
def batch_of(frame_of):
    return lambda *envelopes: frame_of(*envelopes).select("*", batch_from_day())


@pytest.fixture
def outputs_of(batch_of, xsds, tmp_path_factory):
    def build_outputs(*envelopes, known=None):
        scratch_dir = str(tmp_path_factory.mktemp("stages"))
        options = LoadOptions()
        validation_df = staging.stage_validation_results(
            batch_of(*envelopes), xsds, scratch_dir, options
        )
        return staging.stage_outputs(validation_df, scratch_dir, options, known=known)

    return build_outputs


@pytest.fixture
def rows_into(monkeypatch):
    """Return a helper that patches an operator to record the input row count of each call."""

    def spy_on(module, name):
        original_operator = getattr(module, name)
        row_counts = []

        def wrapper(df, *args):
            row_counts.append(df.count())
            return original_operator(df, *args)

        monkeypatch.setattr(module, name, wrapper)
        return row_counts

    return spy_on


def test_shuffles_only_rows_with_duplicate_or_known_keys(spark, outputs_of, rows_into):
    known_keys = build_key_digests(outputs_of(_build_otc_envelope(1, "a")))
    shuffled_counts = rows_into(dedupe, "first_per_key")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        products = outputs_of(
            _build_otc_envelope(3, "bcd"),
            _build_otc_envelope(2, "ab"),
            known=known_keys,
        )[PRODUCTS]
        plan = get_physical_plan(products)
    assert (
        shuffled_counts == [2] and "hashpartitioning" not in plan and "sha2" not in plan
    )
    assert_rows(
        products.select("dispensationGUID", "numberOfUnits"), zip("bcd", [2, 3, 3])
    )


def test_saturated_key_filter_does_not_drop_or_duplicate_rows(outputs_of, monkeypatch):
    monkeypatch.setattr(dedupe, "_FILTER_WORDS", 1)
    known_keys = build_key_digests(outputs_of(_build_otc_envelope(1, range(40))))
    outputs = outputs_of(
        _build_otc_envelope(3, range(60, 200)),
        _build_otc_envelope(2, range(100)),
        known=known_keys,
    )
    assert_rows(
        outputs[PRODUCTS].select("dispensationGUID", "numberOfUnits"),
        [(str(guid), 2 if guid < 100 else 3) for guid in range(40, 200)],
    )


def test_concatenates_fingerprints_only_for_duplicates(
    spark, batch_of, xsds, tmp_path, rows_into
):
    within_batch_counts, cross_batch_counts = (
        rows_into(module, "columnwise_fingerprints") for module in (staging, load)
    )
    legacy_options = LoadOptions(legacy_fingerprint=True)
    for envelopes in (
        [_build_otc_envelope(2, "abc"), _build_otc_envelope(3, "a")],
        [_build_otc_envelope(1, "bde")],
    ):
        load.load_micro_batch(batch_of(*envelopes), str(tmp_path), xsds, legacy_options)
    assert (within_batch_counts, cross_batch_counts) == ([2], [2, 2])
    products = spark.read.parquet(f"{tmp_path}/20240219/{PRODUCTS}")
    assert_rows(
        products.select("dispensationGUID", "compoundsID"),
        zip(
            "abcde", ["c2|2.0||c3|2.0", "c1|2.0||c2|2.0", "c2|2.0", "c1|2.0", "c1|2.0"]
        ),
    )


def test_skips_ingested_files_without_hashing_each_envelope(
    outputs_of, batch_of, tmp_path
):
    known_keys = build_key_digests(outputs_of(_build_otc_envelope(1, "a")))
    next_day = envelope(7, None, "2024-02-20T10:00:00")
    envelopes = batch_of(
        _build_otc_envelope(1, "a"),
        _build_otc_envelope(2, "b"),
        _build_otc_envelope(4, "c"),
        next_day,
    )
    new_envelopes = drop_known_files(envelopes, known_keys, str(tmp_path))
    assert "sha2" not in get_physical_plan(new_envelopes)
    assert_rows(new_envelopes.select("envelope_id"), [(2,), (7,)])
    assert drop_known_files(new_envelopes, known_keys, str(tmp_path)) is new_envelopes


def test_profiles_values_without_shuffling_by_path(spark):
    rows = [("ab", [0.0, -0.0], None), ("ab", [], None), (None, [None, 1.5], None)]
    df = spark.createDataFrame(
        rows, "text string, amounts array<double>, unused string"
    )
    profile = profile_leaves(df)
    assert "hashpartitioning(path" not in get_physical_plan(profile)
    assert_rows(
        profile,
        [
            ("text", "string", 3, 2, 1, 4),
            ("amounts", "double", 3, 3, 2, None),
            ("unused", "string", 3, 0, 0, None),
        ],
    )
    assert_rows(profile_leaves(df.limit(0)), [])


def test_stages_parsed_xml_and_dispensations_without_dictionary_encoding(
    batch_of, xsds, tmp_path
):
    scratch_dir = str(tmp_path)
    options = LoadOptions()
    validation_df = staging.stage_validation_results(
        batch_of(_build_otc_envelope(1, range(100))), xsds, scratch_dir, options
    )
    assert (
        staging.stage_outputs(validation_df, scratch_dir, options)[PRODUCTS].count()
        == 100
    )
    assert not any(
        get_dictionary_encoded_columns(tmp_path / name) for name in ("parsed", MESSAGES)
    )
