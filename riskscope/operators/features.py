"""Feature selection and target leakage screening."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from riskscope.functions.values import observed
from riskscope.operators.metrics import ranking_metrics
from riskscope.schema import LABEL, NON_FEATURES, SCORE
from riskscope.sources.local import collect_bounded, local_frame


@dataclass(frozen=True)
class FeatureSet:
    """A table's columns split into model features and excluded columns, in schema order."""

    names: tuple[str, ...]
    text: tuple[str, ...]
    numbers: tuple[str, ...]
    excluded: tuple[str, ...]

    @classmethod
    def of(cls, schema: StructType, denied: Collection[str] = NON_FEATURES) -> Self:
        """Select every column not in ``denied``. Strings are categorical and all others numeric."""
        names = tuple(name for name in schema.names if name not in denied)
        categorical = tuple(
            name for name in names if isinstance(schema[name].dataType, StringType)
        )
        return cls(
            names=names,
            text=categorical,
            numbers=tuple(name for name in names if name not in categorical),
            excluded=tuple(name for name in schema.names if name in denied),
        )

    @classmethod
    def allowed_by(cls, schema: StructType, policy: DataFrame) -> Self:
        """Select only columns marked ALLOWED in ``policy``; new columns are excluded by default."""
        entries = policy.where("policy = 'ALLOWED'").where(
            F.col("column_name").isin(schema.names)
        )
        allowed = collect_bounded(
            entries, len(schema), "policy entries for the table's columns"
        )
        return cls.of(
            schema, set(schema.names) - {entry.column_name for entry in allowed}
        )

    def kind_of(self, column: str) -> str:
        """Classify a column as ``categorical``, ``numeric`` or ``excluded``."""
        if column in self.text:
            return "categorical"
        return "numeric" if column in self.numbers else "excluded"


def leakage_screen(
    labelled: DataFrame, value_columns: Sequence[str], presence_columns: Sequence[str]
) -> DataFrame:
    """Rank columns by univariate ROC-AUC to detect target leakage.

    ``value_columns`` are scored on their finite values, ``presence_columns`` as 1 if non-null and
    0 otherwise. A ``strength`` near 1 means that the column leaks the label, whether the
    association is positive or negative.
    """
    names = [*value_columns, *presence_columns]
    unpivoted = labelled.select(
        LABEL,
        *(observed(name).alias(name) for name in value_columns),
        *(F.isnotnull(name).cast("double").alias(name) for name in presence_columns),
    ).unpivot(LABEL, names, "column_name", SCORE)
    metrics = ranking_metrics(unpivoted.where(F.isnotnull(SCORE)), ["column_name"])
    columns = local_frame(
        labelled.sparkSession, [(name,) for name in names], "column_name string"
    )
    rank_window = Window.orderBy(
        F.round("strength", 10).desc_nulls_last(), "column_name"
    )
    return (
        columns.join(metrics, "column_name", "left")
        .selectExpr(
            "column_name",
            "coalesce(row_count, 0) AS row_count",
            "roc_auc",
            "greatest(roc_auc, 1 - roc_auc) AS strength",
        )
        .withColumn("rank", F.row_number().over(rank_window).cast("long"))
    )
