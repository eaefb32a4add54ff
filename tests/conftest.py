"""Shared fixtures: a Spark session and small test datasets."""

import pytest

from riskscope.session import start_session
from tests import odd_tables
from tests.support import lock, make_snapshots, write_table


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Start a non-UTC session, since results must not depend on the session time zone."""
    options = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.driver.memory": "4g",
        "spark.log.level": "ERROR",
        "spark.sql.session.timeZone": "America/Los_Angeles",
        "spark.sql.shuffle.partitions": "4",
    }
    session = start_session("tests", "local[4]", options)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Write all ten tables with nulls, duplicates, ties, skewed keys and invalid values."""
    return odd_tables.write_all(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def study_dir(tmp_path_factory) -> str:
    """Write a valid model lock and enough employee snapshots to train a model."""
    data_dir = tmp_path_factory.mktemp("study")
    write_table(data_dir, "model_locks", [lock(7)])
    return write_table(data_dir, "employee_snapshots", make_snapshots(1800))
