"""Generate a Markdown report for a locked model."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope import cli
from riskscope.jobs.evidence import LIMITATIONS, Evidence
from riskscope.models.store import software_versions
from riskscope.operators.ordering import with_positions
from riskscope.session import run_concurrently
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources import storage
from riskscope.sources.local import local_frame
from riskscope.sources.outputs import Outputs

# Maps each column name to its table header and format spec.
_COLUMN_FORMATS = {
    "split": ("Period", ""),
    "first_date": ("From", ""),
    "last_date": ("To", ""),
    "row_count": ("Rows", ","),
    "record_count": ("Rows", ","),
    "prevalence": ("Leavers", ".1%"),
    "target_prevalence": ("Leavers", ".1%"),
    "positive_prevalence": ("Leavers", ".1%"),
    "observed_positive_rate": ("Leavers", ".1%"),
    "predicted_positive_rate": ("Flagged", ".1%"),
    "roc_auc": ("ROC-AUC", ".3f"),
    "pr_auc": ("Average precision", ".3f"),
    "brier_score": ("Brier score", ".4f"),
    "precision": ("Precision", ".3f"),
    "recall": ("Recall", ".3f"),
    "f1": ("F1", ".3f"),
    "false_positive_rate": ("False alarm rate", ".3f"),
    "false_negative_rate": ("Miss rate", ".3f"),
    "true_positive": ("Leavers flagged", ","),
    "false_positive": ("Stayers flagged", ","),
    "true_negative": ("Stayers passed", ","),
    "false_negative": ("Leavers missed", ","),
    "error_count": ("Errors", ","),
    "requested_top_percentage": ("Riskiest", ".0%"),
    "positive_capture_rate": ("Share of all leavers", ".1%"),
    "lift": ("Lift", ".2f"),
    "rank": ("Rank", "d"),
    "feature": ("Feature", ""),
    "importance_mean": ("Average precision lost", ".4f"),
    "importance_std": ("Deviation", ".4f"),
    "mean_abs_shap": ("Mean absolute log-odds", ".4f"),
    "importance_share": ("Share", ".1%"),
    "group_value": ("Group", ""),
    "fact": ("Fact", ""),
    "value": ("Value", ""),
}
_CONFUSION_COLUMNS = "true_positive false_positive true_negative false_negative"
_GROUP_COLUMNS = (
    "group_value record_count positive_prevalence predicted_positive_rate "
    "roc_auc recall false_positive_rate false_negative_rate"
)
_MARKDOWN_ESCAPE_PATTERN = r"([\\|<\[`*])"


def model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    study_dir: str | None = None,
) -> DataFrame:
    """Write ``model_report.md`` for a locked model, and return its lines.

    The model is the one that a study saved in ``study_dir``, or else the logged one with the
    newest valid lock.
    """
    evidence = Evidence.of(spark, data_dir, settings, study_dir)
    tables, subgroups_df = run_concurrently(
        spark,
        lambda: evidence.gather(
            splits=evidence.splits,
            test=evidence.test_metrics,
            top_risk=evidence.test_top_risk,
            errors=evidence.validation_errors,
            permutation=lambda: evidence.permutation_ranking(settings.top_features),
            contributions=lambda: evidence.contribution_ranking(settings.top_features),
        ),
        lambda: storage.checkpoint(evidence.validation_subgroups()),
    )
    lines = [
        ("Title", f"# Model report: {_cell(evidence.decision['model_label'], '')}")
    ]
    for heading, body in _render_sections(
        evidence, tables, software_versions(spark)
    ).items():
        lines += [(heading, line) for line in ["", f"## {heading}", "", *body]]

    report_df = storage.checkpoint(
        _with_group_lines(lines, subgroups_df, evidence.groupings)
    )
    path = Outputs(spark, output_dir, "model_report").path("model_report.md")
    storage.write_lines(report_df.orderBy("line_no").select("line"), path)
    return report_df.orderBy("line_no")


def _with_group_lines(
    lines: Sequence[tuple[str, str]], subgroups_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Insert subgroup rows under their table headers and number all lines, without collecting."""
    spark = subgroups_df.sparkSession
    line_texts = [line for _, line in lines]
    indexed_lines = [(index, 0, "", *line) for index, line in enumerate(lines)]
    schema = "place int, kind int, name string, section string, line string"
    static_df = local_frame(spark, indexed_lines, schema)
    offsets = [(name, line_texts.index(f"### {name}") + 3) for name in group_cols]
    offsets = F.broadcast(local_frame(spark, offsets, "group_column string, place int"))
    cells = F.concat_ws(" | ", *map(_format_cell_column, _GROUP_COLUMNS.split()))
    rows_df = subgroups_df.join(offsets, "group_column").select(
        "place",
        F.when(F.isnull("group_value"), 1).otherwise(2),
        F.coalesce("group_value", F.lit("")),
        F.lit("Workforce groups"),
        F.concat(F.lit("| "), cells, F.lit(" |")),
    )
    df = with_positions(
        static_df.union(rows_df), [], list(map(F.col, ["place", "kind", "name"]))
    )
    return df.selectExpr("position AS line_no", "section", "line")


def _render_sections(
    evidence: Evidence, tables: Mapping[str, list[dict]], versions: Mapping[str, str]
) -> dict[str, list[str]]:
    min_group_size = evidence.source.settings.minimum_group_size
    subgroup_lines = [f"Validation groups with at least {min_group_size} scored rows."]
    for feature in evidence.groupings:
        subgroup_lines += ["", f"### {feature}", "", *_head(_GROUP_COLUMNS)]
    return {
        "Specification": _render_facts(evidence.specification()),
        "Periods": _render_table(
            tables["splits"], "split first_date last_date row_count prevalence"
        ),
        "Quality in the test period": _render_table(
            tables["test"],
            "row_count target_prevalence predicted_positive_rate "
            "roc_auc pr_auc brier_score precision recall f1",
        ),
        "Hits and errors in the test period": _render_table(
            tables["test"], _CONFUSION_COLUMNS
        ),
        "Lift in the test period": _render_table(
            tables["top_risk"],
            "requested_top_percentage record_count observed_positive_rate "
            "positive_capture_rate lift",
        ),
        "Hits and errors in validation": _render_table(
            tables["errors"], f"{_CONFUSION_COLUMNS} error_count"
        ),
        "Features by permutation importance": _render_table(
            tables["permutation"], "rank feature importance_mean importance_std"
        ),
        "Features by contribution": _render_table(
            tables["contributions"], "rank feature mean_abs_shap importance_share"
        ),
        "Workforce groups": subgroup_lines,
        "Where the figures come from": _render_facts(evidence.source.origins),
        "Software": _render_facts(versions),
        "Limits": [f"- {limitation}" for limitation in LIMITATIONS.values()],
    }


def _render_facts(facts: Mapping) -> list[str]:
    rows = [
        {"fact": name.replace("_", " "), "value": value}
        for name, value in facts.items()
    ]
    return _render_table(rows, "fact value")


def _render_table(rows: Sequence[Mapping], columns: str) -> list[str]:
    """Render the space-separated ``columns`` as a Markdown table with right-aligned numbers."""
    if not rows:
        return ["There is nothing to show."]
    cells = (
        [_cell(row[name], _COLUMN_FORMATS[name][1]) for name in columns.split()]
        for row in rows
    )
    return _head(columns) + [f"| {' | '.join(line)} |" for line in cells]


def _head(columns: str) -> list[str]:
    headers, format_specs = zip(
        *(_COLUMN_FORMATS[name] for name in columns.split()), strict=True
    )
    separators = ["---:" if format_spec else "---" for format_spec in format_specs]
    return [f"| {' | '.join(line)} |" for line in (headers, separators)]


def _cell(value: object, format_spec: str) -> str:
    """Format a cell value, escaping it so that it cannot break the table or render as markup."""
    if value is None:
        return "(none)"
    escaped = re.sub(_MARKDOWN_ESCAPE_PATTERN, r"\\\1", format(value, format_spec))
    return "<br>".join(escaped.splitlines()) or "(empty)"


def _format_cell_column(name: str) -> Column:
    """Build the Spark column expression equivalent of :func:`_cell`."""
    value = F.col(name)
    format_spec = _COLUMN_FORMATS[name][1]
    if format_spec.endswith("%"):
        formatted = F.format_string(f"%{format_spec[:-1]}f%%", value * 100)
    elif format_spec:
        formatted = F.format_string(
            "%,d" if format_spec == "," else f"%{format_spec}", value
        )
    else:
        escaped = F.regexp_replace(
            F.regexp_replace(value, _MARKDOWN_ESCAPE_PATTERN, r"\\$1"), r"\R", "<br>"
        )
        formatted = F.when(value == "", "(empty)").otherwise(escaped)
    return F.when(value.isNull(), "(none)").otherwise(formatted)


if __name__ == "__main__":
    cli.run(model_report)
