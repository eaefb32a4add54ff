"""Explain the boosting model's validation scores with SHAP values."""

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.jobs.study import Study
from riskscope.models import shapley
from riskscope.operators import attribution, predictions
from riskscope.schema import EMPLOYEE_ID, LABEL, SCORE
from riskscope.session import run_concurrently
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.storage import checkpoint


def shap_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    model_dir: str | None = None,
) -> DataFrame:
    """Write exact SHAP values for every validation row to ``validation_shap_values``.

    ``validation_shap_summary`` ranks the features, and ``validation_shap_examples`` explains the
    highest-risk rows and the most confident misclassifications.
    """
    study = Study.open(spark, data_dir, settings, settings.validation)
    features = study.features.names
    model = study.reported_model(model_dir)
    scored_df = study.score(model, settings.validation, features)
    predictions_df = predictions.with_errors(scored_df, study.best_threshold(scored_df))
    shap_df = checkpoint(
        shapley.with_contributions(predictions_df, model, features, settings).select(
            EMPLOYEE_ID,
            LABEL,
            SCORE,
            "predicted_class",
            "error_category",
            "base_value",
            *features
        )
    )

    importance_df = attribution.summarise_importance(shap_df, features)
    selected_df = predictions.select_examples(shap_df, EMPLOYEE_ID)
    examples_df = attribution.explode_top_reasons(selected_df, features)
    outputs = Outputs(spark, output_dir, "shap_report")
    output_df, _, _ = run_concurrently(
        spark,
        lambda: outputs.csv("validation_shap_values", shap_df),
        lambda: outputs.report("validation_shap_summary", importance_df),
        lambda: outputs.report("validation_shap_examples", examples_df),
    )
    return output_df


if __name__ == "__main__":
    cli.run(shap_report)
