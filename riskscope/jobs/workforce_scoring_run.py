"""Batch scoring with the locked model: monthly risk lists, with reasons for flagged employees."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope import cli
from riskscope.errors import ContractError, LockError
from riskscope.functions.outcomes import is_flagged, predicted_class
from riskscope.jobs.study import Study, read_lock
from riskscope.models import shapley, store
from riskscope.models.training import Model
from riskscope.operators import attribution, bands
from riskscope.operators.contracts import enforce_data_contract
from riskscope.operators.ordering import with_positions
from riskscope.schema import EMPLOYEE_ID, LABEL, SCORE, SNAPSHOT_DATE, TARGET
from riskscope.session import repartition_evenly
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.storage import checkpoint
from riskscope.sources.tables import read_snapshots


def workforce_scoring_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    lock_path: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Score snapshots after the validation period, rank them per month and write ``risk_lists``.

    The locked model is fitted and saved as ``model`` with its features and threshold, then
    reloaded and verified before scoring. If ``model_dir`` points to a previously saved model,
    training is skipped.
    """
    outputs = Outputs(spark, output_dir, "workforce_scoring_run")
    if model_dir:
        snapshots = enforce_data_contract(read_snapshots(spark, data_dir, settings))
    else:
        lock = read_lock(spark, data_dir, lock_path)
        study = Study.open(spark, data_dir, settings)
        snapshots, model_dir = study.snapshots, outputs.path("model")
        store.save_model(
            spark, study.fit(lock.family)[lock.family], model_dir, study.terms(lock)
        )

    model, config = store.load_with_serving_config(spark, model_dir)
    if config is None:
        raise LockError(
            f"the model in {model_dir} was saved without a locked threshold"
        )
    if missing_columns := [
        name for name in config.features if name not in snapshots.columns
    ]:
        raise ContractError(
            "required_columns", f"the table lacks {', '.join(missing_columns)}"
        )

    input_df = snapshots.where(
        F.col(SNAPSHOT_DATE) >= settings.validation_end + timedelta(days=1)
    )
    features_df = input_df.select(
        EMPLOYEE_ID,
        F.trunc(SNAPSHOT_DATE, "month").alias("month_start"),
        F.col(TARGET).cast("long").alias(LABEL),
        *config.features,
    )
    threshold = config.operating_threshold
    # Checkpoint to stop the flag filter from being pushed down with all the trees inlined in it.
    scored_df = checkpoint(model.score(repartition_evenly(features_df)))
    scored_df = checkpoint(_with_reasons(scored_df, model, config, settings))
    ranked_df = with_positions(
        scored_df, ["month_start"], bands.descending_risk_order(EMPLOYEE_ID)
    )
    band = bands.equal_count_band_rule(settings.bands)(
        F.col("position"), F.col("group_size")
    )
    risk_lists_df = ranked_df.select(
        *(EMPLOYEE_ID, "month_start", LABEL),
        F.lit(config.lock_model_id).cast("long").alias("lock_model_id"),
        F.lit(threshold).alias("operating_threshold"),
        SCORE,
        predicted_class(threshold).alias("predicted_class"),
        F.col("position").alias("risk_rank"),
        band.alias("risk_band"),
        "reasons",
    )
    return outputs.table("risk_lists", risk_lists_df, partition_by=["month_start"])


def _with_reasons(
    df: DataFrame, model: Model, config: store.ServingConfig, settings: Settings
) -> DataFrame:
    """Replace the feature columns with ``reasons``, computed only for flagged rows to save work."""
    features = config.features
    has_flag = is_flagged(config.operating_threshold)
    shap_df = shapley.with_contributions(df.where(has_flag), model, features, settings)
    columns = df.drop(*features).columns
    flagged_df = shap_df.select(
        *columns, attribution.top_feature_names(features).alias("reasons")
    )
    return flagged_df.union(
        df.where(~has_flag).select(*columns, F.array().cast("array<string>"))
    )


if __name__ == "__main__":
    cli.run(workforce_scoring_run)
