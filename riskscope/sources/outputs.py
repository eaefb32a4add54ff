"""Job output management, and CSV and JSON readers and writers that round-trip losslessly."""

import json
import logging
import uuid
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskscope.session import run_concurrently
from riskscope.sources import storage

log = logging.getLogger(__name__)

# RFC 4180: embedded quotes are doubled, backslashes are literal, and whitespace is preserved.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    # Defaults to the NUL character, which the reader would then drop from strings.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_MAX_LOGGED_ROWS = 50

# Cap rows per file: multiline CSV is not splittable, so each file is read by a single task.
CSV_FILE_ROWS = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV with a header row. Nulls become empty fields, and empty strings are quoted."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", CSV_FILE_ROWS)
    writer.options(**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read the output of :func:`write_csv`, failing on a header mismatch or malformed field."""
    # Spark reads any string equal to ``nullValue`` as null. A random sentinel ensures that only
    # unquoted empty fields become null, which keeps them distinct from empty strings.
    return spark.read.options(**_CSV_OPTIONS, **_TIMESTAMP_OPTIONS).csv(
        path,
        schema=schema,
        multiLine=True,
        nullValue=uuid.uuid4().hex,
        enforceSchema=False,
        mode="FAILFAST",
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write UTF-8 JSON Lines, including null fields."""
    df.write.mode("overwrite").options(**_TIMESTAMP_OPTIONS).json(
        path, ignoreNullFields=False
    )


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of :func:`write_json`, failing on malformed records."""
    return spark.read.options(**_TIMESTAMP_OPTIONS).json(
        path, schema=schema, mode="FAILFAST"
    )


def json_text(document: dict) -> str:
    """Serialise a small document as indented JSON, with dates and times in ISO 8601 format."""
    return json.dumps(
        document, indent=2, ensure_ascii=False, default=lambda dt: dt.isoformat()
    )


class Outputs:
    """Writer for a job's named outputs, each at its own path under the job's output directory.

    Each write overwrites only the output with that name. The table, CSV and JSON Lines writers
    return the data read back from storage, so downstream steps do not recompute it.
    If no ``folder`` is given, a unique path under the shared directory is used.
    """

    def __init__(self, spark: SparkSession, folder: str | None, job: str):
        self.spark = spark
        self.folder = str(folder) if folder else storage.unique_folder_path(spark, job)
        log.info("%s writes to %s", job, self.folder)

    def path(self, name: str) -> str:
        """Return the path of the named output."""
        return storage.join(self.folder, name)

    def table(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Write a Parquet table partitioned by ``partition_by`` and read it back."""
        df.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(
            self.path(name), partitionBy=list(partition_by)
        )
        return (
            self.spark.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def csv(self, name: str, df: DataFrame) -> DataFrame:
        """Write CSV with a header row and read it back."""
        write_csv(df, self.path(name))
        return read_csv(self.spark, self.path(name), df.schema)

    def csv_files(self, **dfs: DataFrame) -> dict[str, DataFrame]:
        """Write several CSV outputs concurrently and read them back."""
        writes = [partial(self.csv, name, df) for name, df in dfs.items()]
        return dict(zip(dfs, run_concurrently(self.spark, *writes), strict=True))

    def json(self, name: str, df: DataFrame) -> DataFrame:
        """Write a JSON Lines output and read it back."""
        write_json(df, self.path(name))
        return read_json(self.spark, self.path(name), df.schema)

    def document(self, name: str, text: str) -> None:
        """Write a single text file."""
        storage.write_text(self.spark, self.path(name), text)

    def json_document(self, name: str, document: dict) -> None:
        """Write a single JSON file and log its contents."""
        text = json_text(document)
        self.document(name, text)
        log.info("%s\n%s", name, text)

    def report(self, name: str, df: DataFrame) -> None:
        """Write a secondary output as CSV and log its first rows."""
        written_df = self.csv(name, df)
        if log.isEnabledFor(logging.INFO):
            log.info(
                "%s\n%s",
                name,
                written_df.limit(_MAX_LOGGED_ROWS).toPandas().to_string(index=False),
            )
