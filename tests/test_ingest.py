"""Tests for CSV export ingestion. All input lines, including malformed ones, are synthetic."""

from pathlib import Path

import pytest

from riskscope.errors import ContractError
from riskscope.jobs.inspect_dataset import inspect_dataset
from riskscope.jobs.snapshot_csv_ingest import snapshot_csv_ingest
from riskscope.operators import ingest
from riskscope.schema import SNAPSHOT_SCHEMA, TARGET
from riskscope.sources.exports import read_export_lines
from riskscope.sources.tables import read_snapshots
from tests.support import column, csv_line, records, table_frame, write_table

HEADER = ",".join(SNAPSHOT_SCHEMA.names)

REJECTION_REASON_BY_LINE = {
    csv_line(
        "A", department='"a ""b"", c"', age="-3", overtime_hours_90d=".5e-1"
    ): None,
    csv_line("A", termination_reason="x" * 200_000): None,
    "": "field_count",
    csv_line("A") + ",": "field_count",
    csv_line("A", department='"open'): "quoting",
    csv_line("A", department='in"side'): "quoting",
    csv_line("A", department='"closed" late'): "quoting",
    csv_line("A", snapshot_date="2025-02-29"): "unreadable_snapshot_date",
    csv_line("A", snapshot_date="2025-2-1"): "unreadable_snapshot_date",
    csv_line("A", age=" 3"): "unreadable_age",
    csv_line("A", age="3.0"): "unreadable_age",
    csv_line("A", age="9" * 20): "unreadable_age",
    csv_line("A", performance_score="1e999"): "unreadable_performance_score",
    csv_line("A", performance_score="1d"): "unreadable_performance_score",
    csv_line('""'): "id_present",
    csv_line("A", **{TARGET: "2"}): "binary_target",
    csv_line("A", engagement_score=""): "engagement_range",
}


def write_exports(export_dir: Path, **files: list[str]) -> str:
    export_dir.mkdir()
    for name, lines in files.items():
        (export_dir / f"{name}.csv").write_text(
            "".join(f"{line}\r\n" for line in lines), "utf-8"
        )
    return str(export_dir)


def test_invalid_lines_get_expected_rejection_reason(spark):
    lines = [
        {"line_no": n, "line_text": text}
        for n, text in enumerate(REJECTION_REASON_BY_LINE, start=2)
    ]
    parsed = records(
        ingest.parse_records(table_frame(spark, "snapshot_lines", lines)), "line_no"
    )
    assert [row["reason"] for row in parsed] == list(REJECTION_REASON_BY_LINE.values())
    typed_values = [
        parsed[0][name] for name in ("department", "age", "overtime_hours_90d")
    ]
    assert typed_values == ['a "b", c', -3, 0.05]


def test_ingest_loads_or_quarantines_every_record_and_is_idempotent(spark, tmp_path):
    export_dir = write_exports(
        tmp_path / "exports",
        january=[
            "\N{BYTE ORDER MARK}" + HEADER,
            csv_line("A", age="1"),
            "broken",
            csv_line("B"),
        ],
        march=[HEADER, csv_line("A", age="2"), csv_line("B", engagement_score="-1")],
    )
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        loaded_df = snapshot_csv_ingest(spark, "unused", output_dir, export_dir)

    assert column(loaded_df, "line_id", "employee_id") == [6, 4]
    assert column(read_snapshots(spark, output_dir), "age", "employee_id") == [2, None]
    rejected = records(spark.read.parquet(f"{output_dir}/quarantine"), "line_id")
    assert [
        (Path(row["file_name"]).stem, row["line_no"], row["reason"]) for row in rejected
    ] == [
        ("january", 2, "superseded"),
        ("january", 3, "field_count"),
        ("march", 3, "engagement_range"),
    ]


def test_reordered_columns_are_resolved_by_header_name(spark, tmp_path):
    line = csv_line("A", department="Sales", location="Paris", age="41")
    reordered = [
        ",".join(reversed(text.split(","))) for text in (HEADER, line.replace("A", "B"))
    ]
    export_dir = write_exports(
        tmp_path / "exports", usual=[HEADER, line], other=[*reordered, "1,2"]
    )
    loaded_df = snapshot_csv_ingest(spark, "unused", str(tmp_path / "out"), export_dir)
    actual_df = loaded_df.orderBy("employee_id").select(
        "employee_id", "department", "location", "age"
    )
    assert list(map(tuple, actual_df.collect())) == [
        (emp_id, "Sales", "Paris", 41) for emp_id in "AB"
    ]


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines = [f"line {line_no}" for line_no in range(1, 2001)]
    export_dir = write_exports(tmp_path / "exports", a=lines, b=lines[:700])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "3000")
    try:
        actual = records(read_export_lines(spark, export_dir), "line_id")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [row["line_text"] for row in actual] == [*lines, *lines[:700]]
    assert [row["line_id"] for row in actual] == list(range(1, 2701))
    assert all(row["line_text"] == f"line {row['line_no']}" for row in actual)


@pytest.mark.parametrize(
    "rule, lines",
    [
        ("required_columns", [HEADER.replace("location", "site"), csv_line("A")]),
        ("non_empty", [HEADER]),
    ],
)
def test_invalid_exports_raise_contract_error(spark, tmp_path, rule, lines):
    export_dir = write_exports(tmp_path / "exports", only=lines)
    with pytest.raises(ContractError, match=rule):
        snapshot_csv_ingest(spark, "unused", str(tmp_path / "out"), export_dir)


def test_jobs_accept_plain_csv_with_extra_columns(spark, tmp_path):
    lines = [
        f"{HEADER},badge",
        csv_line("A", **{TARGET: "1"}) + ",7",
        csv_line("B") + ",8",
    ]
    data_dir = write_exports(tmp_path / "data", employee_snapshots=lines)
    write_table(Path(data_dir), "feature_policy", [])

    assert read_snapshots(spark, data_dir).dtypes[-2:] == [
        ("final_pay_indicator", "bigint"),
        ("badge", "int"),
    ]
    summary_df = inspect_dataset(spark, data_dir).where("section = 'summary'")
    stats = dict(summary_df.select("item", "amount").collect())
    assert (stats["rows"], stats["columns"], stats["target_rate"]) == (2, 27, 1)
