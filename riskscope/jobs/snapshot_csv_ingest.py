"""Ingest raw CSV exports into a typed snapshot table that meets the data contract."""

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.operators import ingest
from riskscope.session import run_concurrently, ensure_min_partitions
from riskscope.sources.exports import read_export_lines
from riskscope.sources.outputs import Outputs
from riskscope.sources.storage import checkpoint
from riskscope.sources.tables import read_table


def snapshot_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports: str | None = None,
) -> DataFrame:
    """Load the latest valid record for each employee, and return it with its source line ID.

    Writes ``employee_snapshots.parquet``, so other jobs can use the output as their ``data_dir``.
    Rejected and superseded lines go to ``quarantine`` with their file, line number and reason.
    """
    if exports:
        lines_df = read_export_lines(spark, exports)
    else:
        lines_df = read_table(spark, data_dir, "snapshot_lines")
    ingest.validate_exports(lines_df)
    parsed_df = checkpoint(ingest.parse_records(ensure_min_partitions(lines_df)))
    latest_df = checkpoint(ingest.latest_records(parsed_df))

    outputs = Outputs(spark, output_dir, "snapshot_csv_ingest")
    run_concurrently(
        spark,
        lambda: outputs.table("employee_snapshots.parquet", latest_df.drop("line_id")),
        lambda: outputs.table(
            "quarantine", ingest.rejected_records(parsed_df, latest_df)
        ),
    )
    return latest_df


if __name__ == "__main__":
    cli.run(snapshot_csv_ingest)
