"""Save the locked model with the metadata needed to verify, reproduce and serve it."""

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.jobs.study import Study, read_lock
from riskscope.models.store import save_model
from riskscope.operators import metrics
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs

# Schema of the metadata fields that the job returns.
_SUMMARY_SCHEMA = """
    lock_model_id long, model_label string, operating_threshold double,
    feature_list array<string>, excluded_feature_list array<string>,
    splits map<string, struct<start: date, end: date, rows: long>>,
    model_sha256 string, test_metrics struct<roc_auc: double>
"""


def persist_final_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    lock_path: str | None = None,
) -> DataFrame:
    """Refit the locked model on the training rows, and write ``model`` and ``model_metadata.json``.

    Later jobs take the saved folder as their ``model_dir``, and flag at the locked threshold.
    """
    lock = read_lock(spark, data_dir, lock_path)
    study = Study.open(spark, data_dir, settings)
    model = study.fit(lock.family)[lock.family]
    metrics_df = metrics.evaluate(
        study.score(model, settings.test), lock.operating_threshold
    )

    outputs = Outputs(spark, output_dir, "persist_final_model")
    checksum = save_model(spark, model, outputs.path("model"), study.terms(lock))
    metadata = study.metadata(
        lock, checksum, metrics_df.select(*metrics.METRIC_COLUMNS).first()
    )
    outputs.json_document("model_metadata.json", metadata)

    saved_df = spark.read.json(
        outputs.path("model_metadata.json"), _SUMMARY_SCHEMA, multiLine=True
    )
    return saved_df.selectExpr(
        "lock_model_id",
        "model_label",
        "operating_threshold",
        "feature_list",
        "excluded_feature_list",
        *(
            f"splits.{period.name}.{field} AS {period.name}_{field}"
            for period in settings.periods
            for field in ("start", "end", "rows")
        ),
        "model_sha256",
        "test_metrics.roc_auc AS test_roc_auc",
    )


if __name__ == "__main__":
    cli.run(persist_final_model)
