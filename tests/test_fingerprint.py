"""A table fingerprint depends on row contents, not on row order or partitioning."""

from riskscope.operators.fingerprint import fingerprint
from riskscope.sources.local import local_frame
from tests.support import NAN

SCHEMA = "first string, second string, number double"
ROWS = [("a", None, 1.0), ("", "b", NAN), (None, None, None)]


def test_fingerprint_ignores_row_order_and_partitioning(spark):
    reordered_df = local_frame(spark, reversed(ROWS), SCHEMA).repartition(3)
    assert fingerprint(reordered_df) == fingerprint(local_frame(spark, ROWS, SCHEMA))


def test_fingerprint_detects_moved_nulls_and_duplicate_rows(spark):
    tables = [
        ROWS,
        [],
        [(None, "a", 1.0), *ROWS[1:]],
        ROWS + ROWS[:1] * 2,
        ROWS + ROWS[1:2] * 2,
    ]
    assert len(
        {fingerprint(local_frame(spark, rows, SCHEMA)) for rows in tables}
    ) == len(tables)
