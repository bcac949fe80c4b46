"""Tests for the CLI and the pipeline config file."""

from __future__ import annotations

from pathlib import Path

import pytest

from roadtally import cli
from roadtally.config import Pipeline
from roadtally.plans.registry import JOBS
from roadtally.study import AUTUMN_2025
from tests.rows import deliver, make_full_day, values

EXAMPLE_CONFIG_PATH = Path(__file__).parents[1] / "examples" / "pipeline.toml"


@pytest.fixture(autouse=True)
def in_the_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_example_config_matches_default_study():
    assert Pipeline.from_file(EXAMPLE_CONFIG_PATH).study == AUTUMN_2025


@pytest.mark.parametrize(
    "text", ['root = "a"\nflow = "b"', "", 'root = "a"\n[study]\nlabel = "b"']
)
def test_exits_on_invalid_config(tmp_path, text):
    (tmp_path / "pipeline.toml").write_text(text)
    with pytest.raises(SystemExit):
        cli.main(["update", str(tmp_path / "pipeline.toml")])


def test_update_builds_and_registers_tables(spark, tmp_path, capsys):
    deliver(
        tmp_path / "raw",
        [*make_full_day("2025-09-06"), *make_full_day("2025-09-07")[1:]],
    )
    config = tmp_path / "pipeline.toml"
    config.write_text(f"""
        root = "{tmp_path}/tables"
        namespace = "weekends"
        flows.september = "{tmp_path}/raw"
        [study]
        label = "September weekends"
        first_date = 2025-09-01
        last_date = 2025-09-30
        days_of_week = ["Saturday", "Sunday"]
        """)
    cli.main(["status", str(config)])
    assert "gold      not built yet" in capsys.readouterr().out
    cli.main(["update", str(config)])
    stdout = capsys.readouterr().out
    assert "flow september: load 1" in stdout and "complete_ea" in stdout
    gold = spark.table("weekends.gold")
    assert values(gold, "analysis_period", "count_day") == [
        ("September weekends", 2880)
    ]


def test_run_preserves_whitespace_in_csv_export(awkward_data, tmp_path):
    output = tmp_path / "export"
    cli.main(
        [
            "run",
            "holiday_calendar",
            awkward_data,
            "--output",
            str(output),
            "--format",
            "csv",
        ]
    )
    (exported,) = output.glob("*.csv")
    assert (
        "2025-09-02, Día inventado ,Residual"
        in exported.read_text("utf-8").splitlines()
    )


def test_run_rejects_unsupported_job_option(awkward_data, tmp_path):
    with pytest.raises(SystemExit):
        cli.main(["run", "peak_hour", awkward_data, "--target", str(tmp_path)])


def test_jobs_lists_every_job_with_its_description(capsys):
    cli.main(["jobs"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(JOBS)
