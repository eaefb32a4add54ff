"""Upserts and streams produce the same rows regardless of batching, replays or restarts."""

import shutil
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from riskscope.operators import joins
from riskscope.plans import governance, maintenance
from riskscope.schema import TARGET
from riskscope.settings import DEFAULTS
from riskscope.sources.stored_table import StoredTable
from riskscope.streaming import label_join, score_log, update_feed
from tests.support import (
    assert_matches_sql,
    column,
    lock,
    score_log_row,
    records,
    read_stored_rows,
    update,
    write_table,
)

FEEDS = ("model_scores", "snapshot_updates")
STREAMS = [
    label_join.stream_label_join,
    score_log.stream_current_scores,
    score_log.stream_error_summary,
    update_feed.stream_contract_monitor,
    update_feed.stream_score_updates,
]


def copy_tables_with_feed_parts(source_dir: str, target_dir: Path, *parts: int) -> str:
    """Copy all tables, limiting the feed tables to the part files at the given indices."""
    for table in Path(source_dir).iterdir():
        (target_dir / table.name).mkdir(parents=True, exist_ok=True)
        for index, file in enumerate(sorted(table.iterdir())):
            if index in parts or table.stem not in FEEDS:
                shutil.copy(file, target_dir / table.name)
    return str(target_dir)


@pytest.mark.parametrize(
    "job", [*STREAMS, maintenance.snapshot_upsert, maintenance.label_backfill]
)
def test_incremental_runs_match_full_run(spark, odd_dir, tmp_path, job):
    output_dir = str(tmp_path / "out")
    for parts in ([2], [0, 1], []):
        data_dir = copy_tables_with_feed_parts(odd_dir, tmp_path / "data", *parts)
        commits = set(tmp_path.rglob("_commits/*"))
        result = job(spark, data_dir, output_dir)
    assert set(tmp_path.rglob("_commits/*")) == commits
    assert_matches_sql(job, result, odd_dir)


@pytest.mark.parametrize("job", STREAMS)
def test_restart_after_commit_writes_no_duplicates(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    settings = replace(DEFAULTS, files_per_batch=1)
    original_commit = StoredTable.commit

    def commit_then_fail(table, rows, number=None):
        written = original_commit(table, rows, number)
        if number == 1:
            raise OSError("stopped")
        return written

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StoredTable, "commit", commit_then_fail)
        job(spark, odd_dir, str(tmp_path), settings)
    assert_matches_sql(job, job(spark, odd_dir, str(tmp_path), settings), odd_dir)


def test_rejected_updates_are_quarantined_once_with_violated_rule(
    spark, odd_dir, tmp_path
):
    rows = [
        update(1, "A"),
        update(2, None),
        update(3, "A", day=9, **{TARGET: 9}),
        update(4, "A", day=9, engagement_score=None),
    ]
    data_dir = copy_tables_with_feed_parts(odd_dir, tmp_path / "data")
    write_table(tmp_path / "data", "snapshot_updates", rows + rows)
    for job in (maintenance.snapshot_upsert, update_feed.stream_score_updates):
        output_dir = tmp_path / job.__name__
        accepted_df = job(spark, data_dir, str(output_dir)).where("employee_id = 'A'")
        assert column(accepted_df, "update_id") == [1]
        quarantine_df = spark.read.parquet(
            str(output_dir / "quarantine" / "0*" / "*=*")
        )
        violated_rules = column(quarantine_df, "broken_rule", "update_id")
        assert violated_rules == ["id_present", "binary_target", "engagement_range"]


def test_label_join_salts_new_hot_key_and_respects_exact_window_bounds(
    spark, tmp_path, monkeypatch
):
    start = datetime(2026, 7, 1)
    epsilon = timedelta(microseconds=1)
    window = timedelta(days=120)
    scores = [
        score_log_row(n, None, 0.5, employee_id="hot", scored_at=start)
        for n in range(40)
    ]
    times = [start - epsilon, start, start + window, start + window + epsilon] * 6
    outcomes = [
        update(n, "hot", updated_at=time, **{TARGET: 1}) for n, time in enumerate(times)
    ]

    original_hot_keys = joins.hot_keys
    hot_key_detections = []

    def spy_hot_keys(*args):
        hot_keys_df = original_hot_keys(*args)
        hot_key_detections[-1] += hot_keys_df is not None
        return hot_keys_df

    monkeypatch.setattr(joins, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    monkeypatch.setattr(joins, "hot_keys", spy_hot_keys)
    for batch in (slice(4), slice(4, None)):
        hot_key_detections.append(0)
        write_table(tmp_path, "model_scores", scores[batch])
        data_dir = write_table(tmp_path, "snapshot_updates", outcomes[batch])
        joined_df = label_join.stream_label_join(spark, data_dir, str(tmp_path / "out"))

    expected = [(n, m) for n in range(40) for m in range(24) if m % 4 in (1, 2)]
    assert (
        sorted(map(tuple, joined_df.select("score_id", "update_id").collect()))
        == expected
    )
    assert hot_key_detections == [0, 3]


def test_model_card_upsert_preserves_other_models(spark, odd_dir, tmp_path):
    output_dir = tmp_path / "out"
    governance.model_card(spark, odd_dir, str(output_dir))
    updated_dir = tmp_path / "later"
    for name in ("model_scores", "model_registry", "feature_policy"):
        write_table(updated_dir, name, read_stored_rows(odd_dir, name))
    write_table(updated_dir, "model_locks", [lock(1, operating_threshold=0.3)])
    assert column(
        governance.model_card(spark, str(updated_dir), str(output_dir)), "model_id"
    ) == [1]

    schema = (
        spark.read.parquet(str(output_dir / "model_cards" / "0*" / "*=*"))
        .drop("_commit")
        .schema
    )
    table = StoredTable(spark, str(output_dir / "model_cards"), schema, ["model_id"])
    cards = records(table.read(), "model_id")
    thresholds = {card["model_id"]: card["operating_threshold"] for card in cards}
    assert len(cards) == 4 and thresholds == {1: 0.3, 4: 0.2, 6: 0.0, 9: 0.5}
    assert all(card["created_at"] and card["versions"]["spark"] for card in cards)
