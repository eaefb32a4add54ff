"""Readers for snapshot CSV exports: trusted files as a table, unvalidated files as raw lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from riskscope.operators.joins import broadcast_if_small
from riskscope.operators.ordering import OrderedGroups
from riskscope.schema import SNAPSHOT_SCHEMA
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.storage import checkpoint


def read_snapshot_csv(
    spark: SparkSession, path: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read a CSV file or directory with a header row, failing on malformed fields.

    Columns may be in any order, and known columns use their declared types. The extra schema
    inference pass runs only if there are unknown columns. Empty fields are read as null.
    """
    options = {
        "header": True,
        "escape": '"',
        "charToEscapeQuoteEscaping": '"',
        "multiLine": True,
    }
    known_types = {field.name: field.dataType for field in SNAPSHOT_SCHEMA}
    known_types |= {
        name: known_types[standard] for name, standard in settings.roles.items()
    }
    file_schema = spark.read.csv(path, **options).schema
    if set(file_schema.names) - set(known_types):
        file_schema = spark.read.csv(path, inferSchema=True, **options).schema
    fields = [
        StructField(field.name, known_types.get(field.name, field.dataType))
        for field in file_schema
    ]
    return spark.read.csv(
        path, StructType(fields), enforceSchema=False, mode="FAILFAST", **options
    )


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into the ``snapshot_lines`` schema, treating path order as delivery order.

    A task reads each file block sequentially, so line numbers can be derived from the line counts
    of the preceding blocks without shuffling the text itself.
    """
    lines = checkpoint(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_name",
            "_metadata.file_block_start AS block",
            "monotonically_increasing_id() AS read_no",
            "value AS line_text",
        )
    )
    block_keys = ["file_name", "block"]
    block_stats = checkpoint(
        lines.groupBy(*block_keys).agg(
            F.count("*").alias("lines"), F.max("read_no").alias("last_read")
        )
    )
    ordered_blocks = OrderedGroups.of(
        block_stats, [], [F.col("file_name"), F.col("block")]
    )
    global_totals = ordered_blocks.with_running_totals(
        {"overall": F.col("lines")}
    ).to_frame()
    blocks_by_file = OrderedGroups.of(
        global_totals, ["file_name"], [F.col("block")], sample_from=block_stats
    )
    end_offsets = checkpoint(
        blocks_by_file.with_running_totals({"in_file": F.col("lines")}).to_frame()
    )
    return lines.join(broadcast_if_small(end_offsets), block_keys).selectExpr(
        "running_overall - (last_read - read_no) AS line_id",
        "file_name",
        "running_in_file - (last_read - read_no) AS line_no",
        "line_text",
    )
