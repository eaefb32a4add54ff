"""Summarise a locked model for downstream systems, using only aggregates so it can be shared."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession

from riskscope import cli
from riskscope.jobs.evidence import LIMITATIONS, Evidence
from riskscope.operators import subgroups
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.local import local_frame
from riskscope.sources.outputs import Outputs

TOP_FEATURES = 8

_SUBGROUP_FACTS = (
    "list_name",
    "rank",
    *subgroups.SUBGROUP_KEYS,
    "record_count",
    "positive_prevalence",
    "predicted_positive_rate",
    "roc_auc",
    "precision",
    "recall",
    "false_positive_rate",
    "false_negative_rate",
)


def fact_package(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    study_dir: str | None = None,
) -> DataFrame:
    """Write ``fact_package.json`` for a locked model, and list its facts.

    The model is the one that a study saved in ``study_dir``, or else the logged one with the
    newest valid lock. Each fact is one row: a number in ``value``, anything else in ``text``.
    ``item`` numbers the entries of a section.
    """
    evidence = Evidence.of(spark, data_dir, settings, study_dir)

    def get_subgroup_extremes() -> DataFrame:
        extremes_df = subgroups.best_and_worst_subgroups(
            evidence.validation_subgroups()
        )
        return extremes_df.select(*_SUBGROUP_FACTS).orderBy("list_name", "rank")

    tables = evidence.gather(
        test_metrics=evidence.test_metrics,
        test_top_risk=evidence.test_top_risk,
        permutation_importance=lambda: evidence.permutation_ranking(TOP_FEATURES),
        shap_summary=lambda: evidence.contribution_ranking(TOP_FEATURES),
        subgroup_extremes=get_subgroup_extremes,
    )
    package = {
        "model": evidence.specification(),
        **tables,
        "test_metrics": tables["test_metrics"][0],
        "origins": evidence.source.origins,
        "limits": LIMITATIONS,
    }
    Outputs(spark, output_dir, "fact_package").json_document(
        "fact_package.json", package
    )
    schema = "section string, item long, metric string, value double, text string"
    return local_frame(spark, _flatten_facts(package), schema)


def _flatten_facts(package: dict) -> Iterator[tuple]:
    for section, content in package.items():
        for index, entry in enumerate(
            content if isinstance(content, list) else [content], start=1
        ):
            for metric, value in entry.items():
                if type(value) in (int, float):
                    yield section, index, metric, float(value), None
                else:
                    yield section, index, metric, None, (
                        None if value is None else str(value)
                    )


if __name__ == "__main__":
    cli.run(fact_package)
