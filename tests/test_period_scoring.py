"""Period scoring uses all cores and JIT-compilable code, even for single-partition input."""

import re
from dataclasses import replace

from pyspark.sql import functions as F

from riskscope import session
from riskscope.jobs.study import Study
from riskscope.models.boosting import BoostedTrees, Node
from riskscope.models.encoder import Encoder, Slot
from riskscope.models.linear import LogisticModel, PrevalenceModel
from riskscope.schema import EMPLOYEE_ID, ENGAGEMENT, SCORE
from riskscope.sources.storage import materialise
from tests.support import SMALL_MODELS, column


def partition_sizes(df) -> list[int]:
    return column(df.groupBy(F.spark_partition_id()).count(), "count")


def test_study_scores_large_period_in_balanced_partitions(
    spark, study_dir, monkeypatch
):
    period = SMALL_MODELS.validation
    model = PrevalenceModel(0.1)
    study = Study.open(spark, study_dir, SMALL_MODELS, period)
    monkeypatch.setattr(session, "FEW_ROWS", 100)
    for scored in study.score(model, period), study.score_each(
        {"prevalence": model}, period
    ):
        sizes = partition_sizes(scored)
        assert len(sizes) == session.core_count(spark) and max(sizes) < 1.2 * min(sizes)
        assert sum(sizes) == study.splits[period.name].row_count


def test_repartition_evenly_uses_hash_partitioning_to_avoid_sort(spark, capsys):
    df = spark.range(0, 60_000, 1, 1).selectExpr("concat('E', id) AS employee_id")
    repartitioned = session.repartition_evenly(df, "employee_id")
    repartitioned.explain()
    assert "hashpartitioning(employee_id" in capsys.readouterr().out
    sizes = partition_sizes(repartitioned)
    assert len(sizes) == session.core_count(spark) and max(sizes) < 1.05 * min(sizes)
    assert sum(sizes) == 60_000


def test_wide_tree_model_codegen_stays_under_jit_limit(spark, tmp_path, capsys):
    slots = tuple(Slot(f"input_{n}", None, 0.0) for n in range(80))
    trees = tuple(
        Node(2, 0.0, n % 80, n, Node(1, 0.0), Node(1, 0.5)) for n in range(160)
    )
    df = spark.range(3).selectExpr(
        *(f"nullif(id * 100, 0) AS input_{n}" for n in range(80))
    )
    stored = materialise(df, str(tmp_path))
    scored = (
        BoostedTrees(Encoder(slots), trees).with_log_odds(stored).select("log_odds")
    )
    scored.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < 8000
    assert sorted(column(scored, "log_odds")) == [0, 50, 80]


def test_score_each_reads_period_once_for_all_models(spark, study_dir):
    period = SMALL_MODELS.validation
    rows_read = spark.sparkContext.accumulator(0)

    @F.udf("double")
    def count_reads(value):
        rows_read.add(1)
        return value

    encoder = Encoder((Slot(ENGAGEMENT, None, 50.0),))
    models = {
        "logistic": LogisticModel(encoder, (1.0, -0.05)),
        "boosting": BoostedTrees(
            encoder, (Node(2, 0.0, 0, 40.0, Node(1, 1.0), Node(1, -2.0)),)
        ),
    }
    study = Study.open(spark, study_dir, SMALL_MODELS, period)
    instrumented = study.snapshots.withColumn(ENGAGEMENT, count_reads(ENGAGEMENT))
    all_scores = replace(study, snapshots=instrumented).score_each(models, period)
    assert rows_read.value == study.splits[period.name].row_count
    for name, model in models.items():
        actual = all_scores.where(F.col("model") == name)
        expected = study.score(model, period)
        assert column(actual, SCORE, EMPLOYEE_ID) == column(
            expected, SCORE, EMPLOYEE_ID
        )


def test_wide_logistic_model_codegen_stays_under_jit_limit(spark, tmp_path, capsys):
    slots = tuple(Slot(f"input_{n}", None, 0.0) for n in range(80))
    df = spark.range(2).selectExpr(*(f"nullif(id, 0) AS input_{n}" for n in range(80)))
    model = LogisticModel(Encoder(slots), (0.0, *[1.0] * 80))
    scored = model.score(materialise(df, str(tmp_path))).select(SCORE)
    scored.explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert method_sizes and max(map(int, method_sizes)) < 8000
    assert column(scored, SCORE) == [0.5, 1.0]
