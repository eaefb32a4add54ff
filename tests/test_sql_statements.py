"""Every job with an equivalent SQL query returns the same rows as that query in DuckDB."""

import pytest

from riskscope import catalog
from riskscope.schema import TABLE_SCHEMAS
from tests.support import assert_matches_sql, generated_data_dir, write_table

JOBS_WITH_SQL = {
    name: job for name, job in catalog.jobs().items() if catalog.get_job_sql(job)
}


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_generated_tables(spark, name):
    data_dir = generated_data_dir("sf0.001")
    assert_matches_sql(
        JOBS_WITH_SQL[name], JOBS_WITH_SQL[name](spark, data_dir), data_dir
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_edge_case_tables(spark, odd_dir, name):
    assert_matches_sql(
        JOBS_WITH_SQL[name], JOBS_WITH_SQL[name](spark, odd_dir), odd_dir
    )


@pytest.mark.parametrize(
    "name",
    ["data_contract", "feature_kinds", "leakage_screen", "risk_bands", "split_summary"],
)
def test_matches_sql_on_empty_tables(spark, tmp_path, name):
    for table in TABLE_SCHEMAS:
        data_dir = write_table(tmp_path, table, [])
    assert_matches_sql(
        JOBS_WITH_SQL[name], JOBS_WITH_SQL[name](spark, data_dir), data_dir
    )
