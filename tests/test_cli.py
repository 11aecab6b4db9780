"""Tests for the CLI commands as documented in the README."""

import json

import pytest

from starloom import cli
from tests.support import QUERIES


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Return a function that runs a CLI command and returns its stdout, or None on failure."""

    def run_command(
        command: str, input_dir: object = tmp_path / "landing"
    ) -> str | None:
        path_args = [
            "--input",
            str(input_dir),
            "--warehouse",
            str(tmp_path / "warehouse"),
        ]
        exit_code = cli.main([*command.split(), *path_args], spark)
        stdout = capsys.readouterr().out
        return None if exit_code else stdout

    return run_command


def test_end_to_end_from_seed_to_recommendations(run):
    assert run("seed --customers 30 --products 60 --orders 400") == ""
    assert run("extract NEO4J") is None
    assert run("rebuild") is None
    stages = json.loads(run("refresh"))
    assert (stages["star"]["outcome"], stages["extract-graph"]["outcome"]) == (
        "done",
        "skipped",
    )
    assert json.loads(run("show"))["fact_sales"]["rows"] == 1400
    assert " all|      1400|" in run("verify")
    assert "unit_price_crc" in run("dearest --top 2")
    for options in ("", "--product 1", "--cart 1,x", "--cart 1 --contained"):
        assert "Artículo 2|" in run(f"recommend {options}")
    assert run("recommend --product 999") is None
    assert "active_rules" in run("rule-stats")
    assert run("scenario-targets") is None
    assert json.loads(
        run("scenario-targets --scenario AGRESIVO --growth 2.5 --clear-first")
    )
    assert run("reset") == ""
    assert any("fact_sales" in path for path in json.loads(run("obsolete")))


def test_rate_load_stream_and_convert_commands(run, odd_folder):
    assert json.loads(run("load-rates", odd_folder))["skipped"]
    assert run("stream rates", odd_folder) == ""
    assert "0.923457" in run("rates --currency EUR")
    assert "|100.00|" in run("convert 90 --currency EUR --on 2024-06-01")
    assert "|90.00|" in run("convert 100 --currency USD --to EUR --on 2024-06-01")
    assert run("convert-orders --strict", odd_folder) is None
    assert sum(json.loads(run("convert-orders", odd_folder)).values()) == 120


def test_query_command_lists_queries_and_writes_output(
    spark, run, odd_folder, tmp_path
):
    assert json.loads(run("query")).keys() == QUERIES.keys()
    assert run("query nothing") is None
    run(f"query staging_readiness_gate --output {tmp_path / 'gate'}", odd_folder)
    assert spark.read.parquet(str(tmp_path / "gate")).count() == 6


def test_preview_accepts_only_allowed_tables(run, odd_folder):
    assert "MongoDB" in run("preview customers", odd_folder)
    with pytest.raises(SystemExit):
        run("preview api_requests", odd_folder)
