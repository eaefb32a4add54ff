"""Final evaluation on the held-out test period. Requires a valid model lock."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope import cli
from riskscope.jobs.study import Study, read_lock, write_test_results
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs


def final_evaluation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    lock_path: str | None = None,
) -> DataFrame:
    """Refit on the training rows only and evaluate the test period at the locked threshold.

    Validation rows are excluded from the refit so that the model matches the one that was locked.
    Writes the test metrics, predictions, confusion matrix, risk deciles and top-risk groups.
    """
    lock = read_lock(spark, data_dir, lock_path)
    study = Study.open(spark, data_dir, settings, settings.test)
    study.require_both_classes(settings.test)
    model = study.fit(lock.family)[lock.family]
    outputs = Outputs(spark, output_dir, "final_evaluation")
    return write_test_results(study, model, lock, outputs).select(
        F.lit(lock.model_id).cast("long").alias("lock_model_id"),
        F.lit(study.train_rows).cast("long").alias("train_rows"),
        "*",
    )


if __name__ == "__main__":
    cli.run(final_evaluation)
