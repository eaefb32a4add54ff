"""Select a model and operating threshold on the validation period, and write the lock."""

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.functions.outcomes import CONFUSION_COUNTS
from riskscope.jobs.study import Study, build_lock_record
from riskscope.operators.thresholds import LOCKABLE_FAMILIES
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs


def threshold_selection(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Tune thresholds for the logistic and boosting models, and select the one with the higher F1.

    Ties go to the simpler model. The selection is written to ``lock``, which ``final_evaluation``
    and ``persist_final_model`` accept as their ``lock_path``.
    """
    study = Study.open(spark, data_dir, settings, settings.validation)
    results_df = study.choose(
        study.score_each(study.fit(*LOCKABLE_FAMILIES), settings.validation)
    )
    Outputs(spark, output_dir, "threshold_selection").json(
        "lock", build_lock_record(results_df)
    )
    return results_df.select(
        "model",
        "row_count",
        "positive_cases",
        "threshold",
        "precision",
        "recall",
        "f1",
        *CONFUSION_COUNTS,
        "selected",
    )


if __name__ == "__main__":
    cli.run(threshold_selection)
