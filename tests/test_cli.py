"""Test CLI argument parsing, printed output and exit codes."""

import subprocess
import sys
from datetime import date
from pathlib import Path

import pytest

from tenderflow import cli
from tenderflow.commands import COMMANDS
from tenderflow.plans.catalog import named_queries
from tests.made_up import make_award, numbered, write_table


@pytest.fixture
def run(spark, capsys, monkeypatch):
    """Provide a CLI runner that uses the test SparkSession and returns (exit code, output)."""
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    monkeypatch.setattr(cli.scratch, "clear", lambda: None)

    def run_command(*args):
        return cli.main([str(arg) for arg in args]), "".join(capsys.readouterr())

    return run_command


@pytest.mark.parametrize("name", COMMANDS)
def test_every_command_prints_help(name, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.main([name, "--help"])
    assert COMMANDS[name].__doc__.split()[0] in capsys.readouterr().out


def test_arguments_are_parsed_to_expected_types():
    args = cli.build_parser().parse_args(
        "enrich in out 2026-09-14 --parallel-requests 3".split()
    )
    assert (args.day, args.parallel_requests, args.url) == (date(2026, 9, 14), 3, None)


def test_refresh_then_search_report_and_sql(run, data_root, tmp_path):
    snapshot = data_root / "sf0.001" / "awards_raw.parquet"
    table = tmp_path / "contracts.parquet"
    assert run("refresh", snapshot, tmp_path, "--now", "2026-09-14T06:30+02:00")[0] == 0

    _, output = run(
        "search", tmp_path, "--keyword", "e", "--departments", "Aubrelle", "Cérigne"
    )
    assert (
        "2026-09-14 04:30 UTC" in output
        and "Cérigne" in output
        and "Objet du marché" in output
    )
    assert "7. Departments with the most opportunities" in run("report", table)[1]
    assert (
        "|Marché|" in run("sql", table, "SELECT mode(nature) AS nature FROM marches")[1]
    )


def test_expiry_window_is_relative_to_as_of_date(run, tmp_path):
    records = numbered([make_award("A", dateNotification="2030-01-01", dureeMois=12.0)])
    snapshot = write_table(tmp_path / "awards_raw.parquet", "awards_raw", records)
    commands = [("overlooked", snapshot), ("as-of", snapshot, "2026-09-14")]
    for command in [*commands, ("query", "overlooked_opportunities", tmp_path)]:
        assert "2031-01-01" in run(*command, "--as-of", "2030-06-01")[1]
        assert "2031-01-01" not in run(*command, "--as-of", "2029-06-01")[1]
    assert run("query", "market_totals", tmp_path, "--as-of", "2030-06-01")[0] == 2


def test_invalid_input_prints_error_and_exits_with_code_two(run, tmp_path):
    missing_path = tmp_path / "absent.parquet"
    assert run("explore", missing_path) == (
        2,
        f"tenderflow: Snapshot not found: {missing_path}\n",
    )
    assert run("query", "unknown", tmp_path)[0] == 2
    assert "1 to 12 months" in run("search", tmp_path, "--max-months", 24)[1]


def test_every_named_query_is_listed_with_description(run):
    descriptions = dict(line.split(": ", 1) for line in run("queries")[1].splitlines())
    assert list(descriptions) == list(named_queries())


def test_process_removes_only_its_own_scratch_directory(data_root, tmp_path):
    (tmp_path / "tenderflow-of-another-run").mkdir()
    session_args = [
        "--master",
        "local[2]",
        "--conf",
        f"spark.checkpoint.dir={tmp_path}",
    ]
    command = ["query", "cleaning_audit", data_root / "sf0.001"]
    result = subprocess.run(
        [sys.executable, "-m", "tenderflow", *session_args, *command],
        cwd=Path(cli.__file__).parents[1],
        capture_output=True,
        text=True,
        timeout=300,
    )
    assert result.returncode == 0 and "percent_kept" in result.stdout
    assert [path.name for path in tmp_path.glob("tenderflow-*")] == [
        "tenderflow-of-another-run"
    ]
