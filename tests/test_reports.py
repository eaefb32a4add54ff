"""Tests for job side outputs and for reports on logged and saved models."""

import json
import re
import shutil
from dataclasses import replace

import pytest
from pytest import approx

from riskscope.errors import ChecksumError, LockError
from riskscope.jobs.core_chart_data import core_chart_data
from riskscope.jobs.diagnostic_chart_data import diagnostic_chart_data
from riskscope.jobs.fact_package import fact_package
from riskscope.jobs.model_report import model_report
from riskscope.jobs.persist_final_model import persist_final_model
from riskscope.operators.locks import valid_locks
from riskscope.plans import (
    decisions,
    evaluation,
    explanations,
    governance,
    snapshots,
    subgroups,
)
from riskscope.schema import FEATURES, SNAPSHOT_SCHEMA
from riskscope.settings import DEFAULTS
from tests.support import (
    SMALL_MODELS,
    column,
    lock,
    records,
    write_table,
    read_output_csv,
)

SETTINGS = replace(DEFAULTS, permutation_repeats=2, minimum_group_size=10)


@pytest.fixture(scope="module")
def holdout(spark, odd_dir, tmp_path_factory) -> tuple:
    """Run the holdout evaluation and return its output directory and the active model's row."""
    output_dir = tmp_path_factory.mktemp("holdout")
    results = governance.locked_holdout_evaluation(spark, odd_dir, str(output_dir))
    return output_dir, results.where("model_id = 1").first()


def test_holdout_outputs_exclude_invalid_locks(spark, holdout):
    output_dir, _ = holdout
    outputs = [
        spark.read.parquet(str(output_dir / "test_predictions")),
        spark.read.json(str(output_dir / "test_metrics")),
        read_output_csv(spark, output_dir, "test_confusion_matrix"),
        read_output_csv(spark, output_dir, "test_risk_deciles"),
        read_output_csv(spark, output_dir, "test_top_risk"),
    ]
    assert [set(column(output, "model_id")) for output in outputs] == [{1, 9}] * 5


def test_single_class_models_are_reported_as_rejected(spark, odd_dir, tmp_path):
    evaluated = column(
        evaluation.evaluate_classifier(spark, odd_dir, str(tmp_path)), "model_id"
    )
    rejected = column(read_output_csv(spark, tmp_path, "refused_models"), "model_id")
    assert 4 in rejected and sorted(evaluated + rejected) == [1, 2, 3, 4, 5, 9]


def test_select_model_writes_valid_lock_per_study(spark, odd_dir, tmp_path):
    selected = decisions.select_model(spark, odd_dir, str(tmp_path))
    locks = valid_locks(spark.read.json(str(tmp_path / "locks")))
    assert column(locks, "operating_threshold", "study") == column(
        selected, "threshold", "study"
    )
    assert column(locks, "threshold_selected_on") == ["validation"] * 2


def test_split_partition_can_be_read_independently(spark, odd_dir, tmp_path):
    for _ in range(2):
        assigned = snapshots.chronological_split(spark, odd_dir, str(tmp_path))
    test_df = spark.read.parquet(str(tmp_path / "splits" / "split=test"))
    assert test_df.columns == SNAPSHOT_SCHEMA.names
    assert test_df.count() == assigned.where("split = 'test'").count() == 62


def test_kept_and_dropped_columns_are_written_to_manifest(spark, odd_dir, tmp_path):
    snapshots.leakage_safe_features(spark, odd_dir, str(tmp_path))
    manifest = json.loads((tmp_path / "columns.json").read_text())
    assert manifest["kept"] == list(FEATURES)
    assert manifest["dropped"] == [
        name for name in SNAPSHOT_SCHEMA.names if name not in FEATURES
    ]


def test_fact_package_matches_queries_and_omits_employee_ids(
    spark, odd_dir, holdout, tmp_path
):
    facts = fact_package(spark, odd_dir, str(tmp_path), SETTINGS)
    text = (tmp_path / "fact_package.json").read_text()
    package = json.loads(text)

    assert "employee_id" not in text and not re.search(r"E\d{5}", text)
    assert (package["model"]["model_id"], package["model"]["family"]) == (1, "boosting")
    for name, value in package["test_metrics"].items():
        assert value == approx(holdout[1][name])
    summary = explanations.shap_summary(spark, odd_dir).where("model_id = 1")
    ranking = column(summary, "feature", "rank")
    assert [entry["feature"] for entry in package["shap_summary"]] == ranking[:8]
    sections = "test_top_risk", "permutation_importance", "subgroup_extremes"
    assert [len(package[name]) for name in sections] == [3, 8, 9]
    assert (
        facts.where("section = 'test_metrics' AND metric = 'f1'").first().value
        == holdout[1].f1
    )


def test_report_shows_holdout_metrics_and_edge_case_group_names(
    spark, odd_dir, holdout, tmp_path
):
    lines = records(model_report(spark, odd_dir, str(tmp_path), SETTINGS), "line_no")
    text = (tmp_path / "model_report.md").read_text()

    assert text.splitlines() == [line["line"] for line in lines]
    assert f"| {holdout[1].roc_auc:.3f} | {holdout[1].pr_auc:.3f} |" in text
    for group in ("(none)", "(empty)", 'Lab, "North"'):
        assert f"| {group} |" in text
    assert re.search(
        r"Miss rate \|\n.*\n\| \(none\) \| \d+ \| \d+\.\d% \| .* \d\.\d{3} \|\n", text
    )
    for section in ("Features by permutation importance", "Features by contribution"):
        table = [
            line
            for line in lines
            if line["section"] == section and line["line"][:1] == "|"
        ]
        assert len(table) == 2 + 10


@pytest.mark.parametrize("job", [fact_package, model_report])
def test_reports_require_valid_lock(spark, tmp_path, job):
    with pytest.raises(LockError):
        job(spark, write_table(tmp_path, "model_locks", [lock(1, status="DRAFT")]))


def test_diagnostic_charts_match_queries(spark, odd_dir, tmp_path):
    points = diagnostic_chart_data(spark, odd_dir, str(tmp_path), SETTINGS)
    assert len(list((tmp_path / "points").glob("chart=*"))) == 8

    trade_off = points.where("chart = 'threshold_tradeoff' AND series = 'f1'")
    sweep = decisions.threshold_sweep(spark, odd_dir)
    assert column(trade_off, "y", "model_id", "x") == column(
        sweep, "f1", "model_id", "threshold"
    )
    gains = column(
        points.where("chart = 'cumulative_gains' AND model_id = 1"), "y", "x"
    )
    assert len(gains) == 10 and gains == sorted(gains) and gains[-1] == 1
    recalls = points.where("chart = 'subgroup_recall' AND model_id = 1")
    labels = column(subgroups.subgroup_ranking(spark, odd_dir, SETTINGS), "group_label")
    assert column(recalls, "y", "x") == column(recalls, "y")
    assert set(column(recalls, "label")) <= set(labels) and not recalls.isEmpty()


@pytest.mark.parametrize("family", ["boosting", "logistic"])
def test_saved_study_reports_do_not_require_score_log(
    spark, study_dir, tmp_path, family
):
    output_dir = str(tmp_path)
    lock_path = tmp_path / "lock.json"
    lock_path.write_text(json.dumps(lock(None, family=family, locked_at=None)))
    persist_final_model(spark, study_dir, output_dir, SMALL_MODELS, str(lock_path))
    metadata = json.loads((tmp_path / "model_metadata.json").read_text())
    metrics = metadata["test_metrics"]

    fact_package(spark, study_dir, output_dir, SMALL_MODELS, study_dir=output_dir)
    package = json.loads((tmp_path / "fact_package.json").read_text())
    assert package["test_metrics"] == approx(metrics)
    assert package["permutation_importance"][0]["feature"] == "engagement_score"
    assert len(package["shap_summary"]) == 8
    assert package["shap_summary"][0]["feature"] == "engagement_score"

    points = core_chart_data(
        spark, study_dir, output_dir, SMALL_MODELS, study_dir=output_dir
    )
    cells = "true_negative", "false_positive", "false_negative", "true_positive"
    assert column(points.where("chart = 'confusion'"), "y", "x") == [
        metrics[n] for n in cells
    ]

    (tmp_path / "other").mkdir()
    shutil.copytree(tmp_path / "model", tmp_path / "other" / "model")
    (tmp_path / "other" / "model_metadata.json").write_text(
        json.dumps({"model_sha256": "0" * 64})
    )
    with pytest.raises(ChecksumError, match="another model"):
        model_report(spark, study_dir, study_dir=str(tmp_path / "other"))
