"""Aggregate per-slot contributions into per-feature explanations and rankings.

A *contributions DataFrame* has one double column per raw feature, named after it. In this wide
format, summing slots and selecting a row's top reasons need no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscope.errors import ContractError
from riskscope.functions import sql_text
from riskscope.functions.values import constant_array, first_failed_rule, divide_or_zero
from riskscope.settings import validate_count

SLOT_VALUES = "slot_values"


def invalid_reason(num_slots: int) -> Column:
    """Return why ``slot_values`` is invalid, or null if it has exactly one finite value per slot."""
    # When the value is not found, array_contains returns null if and only if the array has a null.
    no_null_or_nan = f"NOT array_contains({SLOT_VALUES}, double('NaN'))"
    max_abs = f"greatest(array_max({SLOT_VALUES}), -array_min({SLOT_VALUES}), 0D)"
    return first_failed_rule(
        {
            "null_array": F.isnotnull(SLOT_VALUES),
            "wrong_length": F.size(SLOT_VALUES) == num_slots,
            "non_finite_value": F.expr(
                f"{no_null_or_nan} AND {max_abs} < double('Infinity')"
            ),
        }
    )


def sum_slots_by_feature(
    explanations: DataFrame, slot_features: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Replace ``slot_values`` with a column per feature: the signed sum of its slots, or 0 if none.

    ``slot_features`` names the feature at each array index. Signs are preserved so that opposing
    contributions from a feature's indicators cancel, and the columns still sum to the array total.
    """
    if unknown := sorted(set(slot_features) - set(features)):
        raise ContractError("unknown_feature", f"slots map to {', '.join(unknown)}")
    terms_by_feature = {feature: [] for feature in features}
    for slot, feature in enumerate(slot_features):
        terms_by_feature[feature].append(f"get({SLOT_VALUES}, {slot})")
    sums = {
        feature: F.expr(sql_text.total(terms))
        for feature, terms in terms_by_feature.items()
    }
    return explanations.withColumns(sums).drop(SLOT_VALUES)


def to_long(contributions: DataFrame, features: Sequence[str]) -> DataFrame:
    """Unpivot to one row per input row and ``feature``, with the contribution as ``shap_value``."""
    id_columns = [name for name in contributions.columns if name not in features]
    return contributions.unpivot(id_columns, list(features), "feature", "shap_value")


def summarise_importance(
    contributions: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's features by mean absolute contribution, breaking ties by name.

    Also returns ``row_count``, ``mean_signed_shap`` and the ``importance_share`` of the total.
    """
    means_sql = ", ".join(
        f"struct(avg(abs({column})) AS mean_abs_shap, avg({column}) AS mean_signed_shap)"
        for column in map(sql_text.quoted, features)
    )
    per_feature = (
        contributions.groupBy(*by)
        .agg(F.count("*").alias("row_count"), F.expr(f"array({means_sql}) AS means"))
        .where("row_count > 0")
        .select(*by, "row_count", F.posexplode("means").alias("place", "mean"))
        .select(
            *by, "row_count", _name_at(features, "place").alias("feature"), "mean.*"
        )
    )

    # These window partitions are small: one row per feature.
    rank_window = Window.partitionBy(*by).orderBy(F.desc("mean_abs_shap"), "feature")
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total = F.sum("mean_abs_shap").over(group_window)
    return per_feature.select(
        *by,
        F.row_number().over(rank_window).cast("long").alias("rank"),
        "feature",
        "row_count",
        "mean_abs_shap",
        "mean_signed_shap",
        divide_or_zero("mean_abs_shap", total).alias("importance_share"),
    )


def explode_top_reasons(
    contributions: DataFrame, features: Sequence[str], top: int = 5
) -> DataFrame:
    """Explode each row into its ``top`` features by absolute contribution, breaking ties by name."""
    id_columns = [name for name in contributions.columns if name not in features]
    names = sorted(features)
    top_reasons = _top_contributions(names, top)
    return contributions.select(
        *id_columns, F.posexplode(top_reasons).alias("before", "reason")
    ).select(
        *id_columns,
        F.expr("before + 1L AS local_rank"),
        _name_at(names, "reason.place").alias("feature"),
        "reason.shap_value",
        F.expr("abs(reason.shap_value) AS absolute_shap_value"),
        F.expr("if(reason.shap_value > 0, 'higher', 'lower') AS direction"),
    )


def top_feature_names(features: Sequence[str], top: int = 5) -> Column:
    """Return the feature names from :func:`explode_top_reasons` as an array in rank order."""
    names = sorted(features)
    return F.transform(
        _top_contributions(names, top), lambda reason: _name_at(names, reason["place"])
    )


def _top_contributions(names: Sequence[str], top: int) -> Column:
    validate_count("top", top)
    structs_sql = ", ".join(
        f"struct(-abs({column}) AS weakness, {index} AS place, {column} AS shap_value)"
        for index, column in enumerate(map(sql_text.quoted, names))
    )
    return F.expr(f"slice(sort_array(array({structs_sql})), 1, {top})")


def _name_at(names: Sequence[str], index: Column | str) -> Column:
    return F.get(constant_array(names, "string"), index)
