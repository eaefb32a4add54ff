"""Parse CSV export lines into typed snapshot rows, with a reason for each rejected record."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from riskscope.errors import ContractError
from riskscope.functions import csv_fields
from riskscope.functions.values import constant_array, first_failed_rule
from riskscope.operators.contracts import row_rules
from riskscope.operators.joins import join_summary
from riskscope.operators.picking import best_per_group
from riskscope.schema import EMPLOYEE_ID, REQUIRED_COLUMNS, SNAPSHOT_SCHEMA


def validate_exports(lines: DataFrame) -> None:
    """Raise ``ContractError`` if a header lacks a required column or no file has any records."""
    missing = F.array_except(F.lit(list(REQUIRED_COLUMNS)), _header_names())
    incomplete = (F.col("line_no") == 1) & (F.size(missing) > 0)
    summary = lines.agg(
        F.count_if(F.col("line_no") > 1).alias("records"),
        F.min(F.when(incomplete, F.struct("file_name", missing.alias("absent")))).alias(
            "header"
        ),
    ).first()
    if summary.header:
        missing_names = ", ".join(summary.header.absent)
        raise ContractError(
            "required_columns", f"{summary.header.file_name} lacks {missing_names}"
        )
    if summary.records == 0:
        raise ContractError("non_empty", "the exports hold no record")


def parse_records(lines: DataFrame) -> DataFrame:
    """Parse each data line into typed snapshot columns and a rejection ``reason``, null if valid.

    Lines are parsed independently, so an unclosed quote invalidates one line, not the whole file.
    Fields are mapped by name if the header reorders the expected columns, otherwise by position.
    """
    line = F.col("line_text")
    split = lines.where("line_no > 1").withColumn(
        "raw", csv_fields.extract_raw_fields(line)
    )
    unquoted = split.withColumn("texts", F.transform("raw", csv_fields.unquoted))
    unquoted = _align_column_order(unquoted, lines.where("line_no = 1"))
    typed = unquoted.withColumns(
        {
            field.name: csv_fields.try_cast_strict(
                F.get("texts", index), field.dataType
            )
            for index, field in enumerate(SNAPSHOT_SCHEMA)
        }
    )
    cast_checks = {
        f"unreadable_{field.name}": F.isnotnull(field.name)
        | F.get("texts", index).isNull()
        for index, field in enumerate(SNAPSHOT_SCHEMA)
        if field.dataType != StringType()
    }
    checks = {
        "quoting": csv_fields.is_well_quoted(line, F.col("raw")),
        "field_count": F.size("raw") == len(SNAPSHOT_SCHEMA),
        **cast_checks,
        **row_rules(),
    }
    return typed.withColumn("reason", first_failed_rule(checks)).drop("raw", "texts")


def latest_records(parsed: DataFrame) -> DataFrame:
    """Return the valid record with the highest ``line_id`` for each employee."""
    accepted = parsed.where("reason IS NULL").select("line_id", *SNAPSHOT_SCHEMA.names)
    return best_per_group(accepted, [EMPLOYEE_ID], ["line_id"]).select(
        *accepted.columns
    )


def rejected_records(parsed: DataFrame, loaded: DataFrame) -> DataFrame:
    """Return the records that were not loaded, with ``reason`` defaulting to ``superseded``."""
    records = parsed.select("line_id", "file_name", "line_no", "reason", "line_text")
    rejected = records.join(loaded.select("line_id"), "line_id", "left_anti")
    return rejected.fillna({"reason": "superseded"})


def _header_names() -> Column:
    header = F.regexp_replace("line_text", "^\N{BYTE ORDER MARK}", "")
    return F.transform(csv_fields.extract_raw_fields(header), csv_fields.unquoted)


def _align_column_order(records: DataFrame, headers: DataFrame) -> DataFrame:
    """Put ``texts`` in schema order for files whose header reorders the expected columns."""
    expected = constant_array(SNAPSHOT_SCHEMA.names, "string")
    names = F.col("names")
    is_reordered = (names != expected) & (F.array_sort(names) == F.array_sort(expected))
    indices = F.transform(
        expected, lambda name: F.array_position(names, name).cast("int") - 1
    )
    reordered = headers.select("file_name", _header_names().alias("names")).where(
        is_reordered
    )
    file_indices = reordered.groupBy("file_name").agg(F.min(indices).alias("places"))
    if not (file_count := file_indices.count()):
        return records
    joined = join_summary(records, file_indices, ["file_name"], "line_id", file_count)
    aligned_fields = F.transform("places", lambda index: F.get("texts", index))
    return joined.withColumn("texts", F.coalesce(aligned_fields, "texts")).drop(
        "places"
    )
