"""Ranking results for the test period are computed concurrently."""

from functools import partial
from threading import Barrier

from riskscope.jobs.study import Study, read_lock, write_test_results
from riskscope.models.linear import PrevalenceModel
from riskscope.operators import lift, metrics
from riskscope.sources.outputs import Outputs
from tests.support import SMALL_MODELS, column, read_output_csv


def test_metrics_deciles_and_top_groups_run_concurrently(
    spark, study_dir, tmp_path, monkeypatch
):
    barrier = Barrier(3, timeout=30)

    def run_after_barrier(operator, *args, **kwargs):
        barrier.wait()
        return operator(*args, **kwargs)

    for module, name in (
        (metrics, "evaluate"),
        (lift, "risk_bands"),
        (lift, "top_risk_groups"),
    ):
        monkeypatch.setattr(
            module, name, partial(run_after_barrier, getattr(module, name))
        )
    study = Study.open(spark, study_dir, SMALL_MODELS, SMALL_MODELS.test)
    lock = read_lock(spark, study_dir)
    outputs = Outputs(spark, tmp_path, "final_evaluation")
    record = write_test_results(study, PrevalenceModel(0.1), lock, outputs).first()
    assert (record.row_count, record.roc_auc) == (300, 0.5)
    assert (
        column(read_output_csv(spark, tmp_path, "test_risk_deciles"), "record_count")
        == [30] * 10
    )
    assert column(
        read_output_csv(spark, tmp_path, "test_top_risk"), "record_count"
    ) == [15, 30, 60]
