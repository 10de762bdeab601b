"""Tests for the CLI, run in the shared test Spark session."""

from datetime import date

import pytest

from rxintake.cli import main
from rxintake.plans.current import read_current
from rxintake.plans.tables import PRODUCTS
from rxintake.streaming.monitors import read_hourly_rejections
from tests.builders import (
    envelope,
    write_landing_files,
    message,
    over_the_counter,
    product,
    tag,
)
from tests.comparison import assert_matches_brute_force, assert_rows


@pytest.fixture
def run(xsds, tmp_path):
    """Return a CLI runner that expands ``~`` to a temp directory with ``landing`` and ``xsds``."""
    sales = [product("g"), product("h", after=tag("lotNumber", "L"))]
    messages = [message("m", over_the_counter(sale)) for sale in sales]
    write_landing_files(
        tmp_path / "landing",
        [envelope(number, text) for number, text in enumerate(messages)],
    )
    (tmp_path / "xsds").mkdir()
    for name, text in xsds.texts.items():
        (tmp_path / "xsds" / name).write_text(text)
    return lambda command: main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )


def test_load_days_replay_and_check(spark, run, tmp_path, capsys):
    assert run("load-days ~/landing ~/out 2024-02-19 --xsds ~/xsds") == 0
    assert run("replay ~/out/20240219 --xsds ~/xsds") == 0
    assert run("check ~/out/20240219") == 0

    products_path = str(tmp_path / "out" / "20240219" / PRODUCTS)
    spark.read.parquet(products_path).write.mode("append").parquet(products_path)
    assert run("check ~/out/20240219") == 1
    assert f"{PRODUCTS}: 2 of 2 keys repeated" in capsys.readouterr().out


def test_compare_two_loads(run, capsys):
    assert (
        run("load ~/landing/*/* ~/old --xsds ~/xsds --legacy-fingerprint --stamp then")
        == 0
    )
    assert run("load ~/landing/*/* ~/new --xsds ~/xsds") == 0
    assert run("compare ~/old ~/new") == 0
    assert "|compoundsID|string|string|1|1|0|0|" in capsys.readouterr().out.replace(
        " ", ""
    )


def test_merge_and_stream_landing_files(spark, run, tmp_path):
    assert run("merge ~/landing ~/current 2024-02-19 --kind current --xsds ~/xsds") == 0
    assert_rows(
        read_current(spark, f"{tmp_path}/current").select("dispensationGUID"), [("g",)]
    )
    assert run("stream ~/landing ~/hours --job rejections --xsds ~/xsds") == 0
    assert_rows(
        read_hourly_rejections(spark, f"{tmp_path}/hours").select("reject_rate"),
        [(0.5,)],
    )


def test_stream_upgrade_compact_and_publish_preserve_layout(spark, run):
    assert (
        run("stream ~/landing ~/out --xsds ~/xsds --legacy-fingerprint --boxed-values")
        == 0
    )
    assert run("upgrade ~/out/20240219 --xsds ~/xsds") == 0
    assert run("compact ~/out/20240219") == 0
    assert run("publish-days ~/out streamed 2024-02-19 --location ~/database") == 0
    products = spark.table("streamed.product").select(
        "batch_day", "compoundsID", "site.site"
    )
    assert_rows(products, [(date(2024, 2, 19), "", None)])


def test_query_writes_full_result(spark, run, awkward_dir, tmp_path):
    assert run(f"query decode_payload {awkward_dir} --output ~/texts") == 0
    decoded_df = spark.read.parquet(f"{tmp_path}/texts")
    assert_matches_brute_force(decoded_df, "decode_payload", awkward_dir)


def test_load_requires_xsds_option(run):
    with pytest.raises(SystemExit, match="--xsds"):
        run("load ~/landing/*/* ~/out")
