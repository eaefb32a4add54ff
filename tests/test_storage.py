"""Outputs round-trip unchanged, and stored tables tolerate failed writes and replayed batches."""

import csv
import random
import sys
from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskscope.errors import SizeError
from riskscope.sources import outputs, storage
from riskscope.sources.local import collect_bounded, local_frame
from riskscope.sources.outputs import Outputs
from riskscope.sources.stored_table import StoredTable
from tests.support import INF, NAN, assert_same_table, column

SCHEMA = StructType().add("key", "string").add("version", "long").add("value", "long")


@pytest.mark.parametrize("form", ["csv", "json", "table"])
def test_edge_case_values_round_trip(spark, tmp_path, form):
    texts = [
        None,
        "",
        " x ",
        'a,"b"',
        "\\",
        '\\"',
        "a\r\nb\n",
        "#c",
        "null",
        "NaN",
        "é\U0001f600",
    ]
    numbers = [
        None,
        NAN,
        INF,
        -INF,
        0.1 + 0.2,
        5e-324,
        sys.float_info.max,
        -1e-7,
        0.0,
        1.0,
        2.0,
    ]
    temporal_values = date(2026, 3, 8), datetime(2026, 3, 8, 2, 30, 0, 1)
    rows = [(text, n, numbers[n], *temporal_values) for n, text in enumerate(texts)]
    schema = "text string, id long, number double, day date, time timestamp_ntz"
    df = local_frame(spark, rows, schema)

    write = getattr(Outputs(spark, str(tmp_path), "test"), form)
    write("result", df.union(df))
    written = write("result", df)
    assert_same_table(written.toArrow(), df.toArrow())
    assert list(map(repr, column(written, "number", "id"))) == list(map(repr, numbers))


def test_special_characters_are_written_as_standard_csv(spark, tmp_path):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('"",\\\r\n \t\0#a', k=rng.randrange(5)))
        for _ in range(2000)
    ]
    df = local_frame(spark, enumerate(texts), "id long, text string")
    assert (
        column(Outputs(spark, str(tmp_path), "test").csv("result", df), "text", "id")
        == texts
    )

    actual = {}
    for part_file in (tmp_path / "result").glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as file:
            actual |= {int(row["id"]): row["text"] for row in csv.DictReader(file)}
    assert actual == dict(enumerate(texts))


def test_csv_output_limits_rows_per_file(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(outputs, "CSV_FILE_ROWS", 40)
    written = Outputs(spark, str(tmp_path), "test").csv(
        "result", spark.range(0, 100, 1, 1)
    )
    assert (written.count(), len(written.inputFiles())) == (100, 3)


def test_scratch_folder_is_deleted_on_context_exit(spark):
    with storage.scratch_folder(spark, "test") as scratch_dir:
        assert storage.materialise(spark.range(3).distinct(), scratch_dir).count() == 3
    assert not storage.exists(spark, scratch_dir)


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert Outputs(spark, None, "test").folder.startswith(checkpoint_dir)
    storage.checkpoint(spark.range(3))
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_checkpoint_restores_configured_dir_after_external_override(spark, tmp_path):
    spark.sparkContext.setCheckpointDir(str(tmp_path))
    checkpointed = storage.checkpoint(spark.range(3))
    assert checkpointed.count() == 3 and not list(tmp_path.rglob("part-*"))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_publish_text_does_not_overwrite(spark, tmp_path):
    path = str(tmp_path / "lock.json")
    storage.publish_text(spark, path, "first é")
    storage.publish_text(spark, path, "second")
    assert storage.read_text(spark, path) == "first é"


def test_collect_bounded_raises_instead_of_truncating(spark):
    assert len(collect_bounded(spark.range(5), 5, "rows")) == 5
    with pytest.raises(SizeError, match="more than 4 rows"):
        collect_bounded(spark.range(5), 4, "rows")


def read_sorted_rows(table: StoredTable) -> list[tuple]:
    return sorted(map(tuple, table.read().collect()))


@pytest.mark.parametrize("version", [(), ("version",)])
def test_upserts_across_compactions(spark, tmp_path, version):
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, ["key"], version, buckets=1, compact_after=2
    )
    expected = {}
    for value, row_version in enumerate([5, 3, 5, 9, 1, 2]):
        rows = [
            ("always", row_version, value),
            (f"some {value % 4}", row_version, value),
        ]
        table.commit(local_frame(spark, rows, SCHEMA))
        for row in rows:
            if not version or row_version >= expected.get(row[0], row)[1]:
                expected[row[0]] = row
        assert read_sorted_rows(table) == sorted(expected.values())
        assert len(table.live_folders()) <= 3


def test_small_upserts_do_not_rewrite_base_or_other_buckets(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after=2)
    table.commit(
        spark.range(20_000)
        .selectExpr("md5(string(id))", "id", "id")
        .toDF(*SCHEMA.names)
    )
    base_dirs = set(table.live_folders())
    for value in range(4):
        table.commit(local_frame(spark, [("changing", 0, value)], SCHEMA))
    assert (
        base_dirs < set(table.live_folders())
        and len(table.live_folders()) == len(base_dirs) + 1
    )
    assert column(table.read().where("key = 'changing'"), "value") == [3]
    assert table.read().count() == 20_001


def test_appends_are_compacted_and_empty_commit_is_noop(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, compact_after=2)
    for _ in range(4):
        table.commit(local_frame(spark, [("a", 1, 1)], SCHEMA))
    files = set(tmp_path.rglob("*"))
    table.commit(local_frame(spark, [], SCHEMA))
    assert set(tmp_path.rglob("*")) == files
    assert len(table.live_folders()) <= 2 and len(read_sorted_rows(table)) == 4


def test_batch_replay_is_idempotent(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    df = local_frame(spark, [("a", 1, 1)], SCHEMA)
    assert table.read().isEmpty()
    assert [table.commit(df, batch_id) for batch_id in (0, 0, 1, 0)] == [
        True,
        False,
        True,
        False,
    ]
    assert len(read_sorted_rows(table)) == 2


def test_new_commits_are_discovered_without_directory_listing(
    spark, tmp_path, monkeypatch
):
    first, second = (StoredTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    df = local_frame(spark, [("a", 1, 1)], SCHEMA)
    first.commit(df, 3)
    assert len(read_sorted_rows(first)) == len(read_sorted_rows(second)) == 1

    monkeypatch.delattr(storage, "list_names")
    assert first.commit(df, 7) and not second.commit(df, 7) and second.commit(df)
    assert len(read_sorted_rows(first)) == len(read_sorted_rows(second)) == 3


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.commit(local_frame(spark, [("0", 1, 1)], SCHEMA))
    failing_expr = (
        F.when(F.col("id") == 7, F.raise_error("stopped")).otherwise(2).cast("long")
    )
    df = spark.range(8).selectExpr("string(id) AS key", "id AS version", "id")
    with pytest.raises(PySparkException, match="stopped"):
        table.commit(df.withColumn("value", failing_expr))
    assert read_sorted_rows(table) == [("0", 1, 1)]
