"""Tests that boosting computes bin edges without shuffling the feature columns."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskscope.models import binning
from riskscope.models.training import Trainer
from riskscope.schema import EMPLOYEE_ID
from riskscope.sources.tables import read_snapshots
from tests.test_binned_trees import make_trainer, force_large_data_path


def test_boosting_shuffles_only_ids_when_unique(spark, study_dir, monkeypatch):
    force_large_data_path(monkeypatch)
    monkeypatch.setattr(binning, "EDGE_ROWS", 200)
    monkeypatch.setattr(Trainer, "_filled", None)
    trainer = make_trainer(
        read_snapshots(spark, study_dir), boosting_trees=1, tree_bins=8
    )
    assert trainer.boosting().trees[0].cover == trainer.rows


@pytest.mark.parametrize(
    "ids", ["employee_id", "left(employee_id, 5)", "if(age > 40, employee_id, NULL)"]
)
def test_bin_edges_by_id_match_edges_from_full_rows(spark, study_dir, monkeypatch, ids):
    monkeypatch.setattr(binning, "EDGE_ROWS", 200)
    df = read_snapshots(spark, study_dir).withColumn(EMPLOYEE_ID, F.expr(ids))
    trainer = make_trainer(df, tree_bins=8)
    assert all(
        map(np.array_equal, trainer._cuts_by_id(2), trainer._cuts(trainer._filled(2)))
    )
