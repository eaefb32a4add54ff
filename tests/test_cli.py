"""Tests for the CLI, run in-process with the shared test SparkSession."""

import json
import runpy
import sys
from datetime import date

import pytest

from riskscope import catalog, cli
from riskscope.errors import SettingsError
from riskscope.settings import Settings
from tests.support import column, score_log_row, snapshot, write_table


def test_options_override_settings_file(spark, odd_dir, tmp_path):
    (tmp_path / "run.json").write_text(
        json.dumps({"threshold_grid": [0.9], "bands": 5})
    )
    argv = [
        "threshold_sweep",
        "--data-dir",
        odd_dir,
        "--settings",
        str(tmp_path / "run.json"),
    ]
    argv += [
        "--threshold-grid",
        "0.1",
        "0.3",
        "--save-result",
        str(tmp_path / "result"),
    ]
    cli.dispatch_job(catalog.jobs(), argv)
    assert set(column(spark.read.parquet(str(tmp_path / "result")), "threshold")) == {
        0.1,
        0.3,
    }


def test_study_job_runs_as_main_module(spark, tmp_path, monkeypatch):
    data_dir = write_table(
        tmp_path, "employee_snapshots", [snapshot("A"), snapshot("A")]
    )
    monkeypatch.setattr(sys, "argv", ["inspect_dataset", "--data-dir", data_dir])
    monkeypatch.delitem(sys.modules, "riskscope.jobs.inspect_dataset", raising=False)
    with pytest.raises(SystemExit, match="inspect_dataset stopped: unique_id"):
        runpy.run_module("riskscope.jobs.inspect_dataset", run_name="__main__")


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.dispatch_job(catalog.jobs(), ["--help"])
    assert set(catalog.jobs()) <= set(capsys.readouterr().out.split())


def test_settings_are_parsed_and_validated():
    settings = cli.parse_settings(
        {"train_end": "2025-06-30", "seed": "7", "learning_rate": 0.2}
    )
    assert settings == Settings(train_end=date(2025, 6, 30), seed=7, learning_rate=0.2)
    for values in ({"sead": 7}, {"seed": 7.5}, {"train_end": "2026-02-01"}):
        with pytest.raises(SettingsError):
            cli.parse_settings(values)


@pytest.mark.parametrize(
    "job, rule",
    [
        ("data_contract", "unique_id"),
        ("score_contract", "null_labels"),
        ("split_summary", "empty_split"),
    ],
)
def test_failed_check_exits_only_when_enforced(spark, tmp_path, job, rule):
    write_table(tmp_path, "employee_snapshots", [snapshot("A"), snapshot("A")])
    write_table(tmp_path, "snapshot_updates", [])
    argv = [
        job,
        "--data-dir",
        write_table(tmp_path, "model_scores", [score_log_row(1, None, 0.5)]),
    ]
    cli.dispatch_job(catalog.jobs(), argv)
    with pytest.raises(SystemExit, match=rule):
        cli.dispatch_job(catalog.jobs(), [*argv, "--enforce"])
