"""Imputation, scaling and one-hot encoding, with all statistics fitted on training data only."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskscope.functions import sql_text
from riskscope.functions.values import observed
from riskscope.operators.joins import join_summary
from riskscope.operators.ordering import with_positions
from riskscope.operators.quantiles import SKETCH_ACCURACY, percentiles_from_counts
from riskscope.session import run_concurrently
from riskscope.sources.local import collect_bounded
from riskscope.sources.storage import checkpoint

# Spark's built-in exact percentile holds a group's distinct values in a single task.
# Above this limit, use distributed ranking instead.
MAX_VALUES_PER_TASK = 250_000


def number_counts(
    train: DataFrame, numbers: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per numeric ``feature`` and ``value``, grouping missing values under null.

    This is the only scan of the training data needed to compute the numeric statistics.
    """
    values = train.select(*by, *(observed(name).alias(name) for name in numbers))
    unpivoted = values.unpivot(list(by), list(numbers), "feature", "value")
    return checkpoint(
        unpivoted.groupBy(*by, "feature", "value").agg(F.count("*").alias("rows"))
    )


def medians(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each feature's exact ``median`` from :func:`number_counts`.

    Features with only missing values are omitted.
    """
    non_null_counts = counts.where("value IS NOT NULL")
    keys = [*by, "feature"]
    if non_null_counts.count() <= MAX_VALUES_PER_TASK:
        return non_null_counts.groupBy(*keys).agg(
            F.expr("percentile(value, 0.5, rows) AS median")
        )
    median_df = percentiles_from_counts(non_null_counts, "value", [50], keys)
    return median_df.select(*keys, F.col("value").alias("median"))


def number_statistics(
    train: DataFrame, numbers: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute each feature's ``median``, and its ``mean`` and ``deviation`` after imputation.

    ``deviation`` is the population standard deviation. Moments are computed around the median for
    numerical stability with large values. This also makes the variance of a constant feature
    exactly 0, in which case its deviation is set to 1.
    """
    return statistics_from_counts(number_counts(train, numbers, by), by)


def statistics_from_counts(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute :func:`number_statistics` from the output of :func:`number_counts`."""
    return (
        counts.join(F.broadcast(medians(counts, by)), [*by, "feature"])
        .withColumn("offset", F.expr("coalesce(value - median, 0D)"))
        .groupBy(*by, "feature", "median")
        .agg(
            F.expr("sum(rows * offset) / sum(rows) AS shift"),
            F.expr("sum(rows * offset * offset) / sum(rows) AS spread"),
        )
        .select(
            *by,
            "feature",
            "median",
            F.expr("median + shift AS mean"),
            F.expr("if(spread > 0, sqrt(spread - shift * shift), 1D) AS deviation"),
        )
    )


def approximate_medians(train: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Return each feature's sketch-based ``median_estimate`` and observed and missing counts."""
    values = train.select(*(observed(name).alias(name) for name in numbers))
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.expr(f"count({column}) AS observed_rows"),
            F.expr(f"count(*) - count({column}) AS missing_rows"),
            F.expr(
                f"percentile_approx({column}, 0.5, {SKETCH_ACCURACY}) AS median_estimate"
            ),
        )
        for name, column in zip(numbers, map(sql_text.quoted, numbers), strict=True)
    ]
    return values.agg(F.array(*summaries).alias("features")).select(
        F.inline("features")
    )


def all_text_counts(
    train: DataFrame, text: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count ``rows`` per ``feature`` and ``category``, including nulls."""
    unpivoted = train.unpivot(list(by), list(text), "feature", "category")
    return unpivoted.groupBy(*by, "feature", "category").agg(F.count("*").alias("rows"))


def text_counts(train: DataFrame, text: Sequence[str]) -> DataFrame:
    """Count ``rows`` per ``feature`` and non-null ``category``."""
    return all_text_counts(train, text).where("category IS NOT NULL")


def modes(counts: DataFrame) -> DataFrame:
    """Compute each feature's ``mode`` and cardinality (``width``) from :func:`text_counts`.

    Ties for the mode go to the category that sorts first.
    """
    mode = F.expr("min_by(category, struct(-rows, category)) AS mode")
    return counts.groupBy("feature").agg(mode, F.count("*").alias("width"))


def impute_numeric(
    rows: DataFrame, train: DataFrame, numbers: Sequence[str]
) -> DataFrame:
    """Cast features to double and impute null, NaN and infinite values with the training median."""
    fill_values = _collect_medians(train, numbers)
    imputed = {
        name: F.expr(sql_text.impute_sql(name, fill_values.get(name)))
        for name in numbers
    }
    return rows.withColumns(imputed)


def impute_categorical(
    rows: DataFrame, train: DataFrame, text: Sequence[str]
) -> DataFrame:
    """Impute nulls in categorical features with the training mode."""
    feature_stats = _collect_feature_statistics(modes(text_counts(train, text)), text)
    imputed = {
        row.feature: F.coalesce(row.feature, F.lit(row.mode)) for row in feature_stats
    }
    return rows.withColumns(imputed)


def standardise(rows: DataFrame, train: DataFrame, numbers: Sequence[str]) -> DataFrame:
    """Impute, centre and scale numeric features. Features with no training values become null."""
    scaling_sql = dict.fromkeys(numbers, sql_text.number(None))
    for name, *statistics in _collect_feature_statistics(
        number_statistics(train, numbers), numbers
    ):
        scaling_sql[name] = sql_text.standardise_sql(name, *statistics)
    return rows.withColumns({name: F.expr(sql) for name, sql in scaling_sql.items()})


def encode_one_hot(
    rows: DataFrame, train: DataFrame, text: Sequence[str], id_column: str
) -> DataFrame:
    """Return the imputed ``category`` and its one-hot index per id and categorical feature.

    ``hot_index`` is the index into the feature's sorted training vocabulary of size ``width``, or
    null for an unseen category. The vocabulary stays in a DataFrame, so it can be of any size.
    """
    stats, vocabulary = _fit_vocabulary(train, text)

    def build_feature_struct(name: str) -> Column:
        mode, width = (
            (stats[name].mode, stats[name].width) if name in stats else (None, 0)
        )
        return F.struct(
            F.lit(name).alias("feature"),
            F.coalesce(name, F.lit(mode)).alias("category"),
            F.lit(width).cast("long").alias("width"),
        )

    unpivoted = rows.select(
        id_column, F.inline(F.array(*map(build_feature_struct, text)))
    )
    vocab_size = sum(row.width for row in stats.values())
    encoded = join_summary(
        unpivoted, vocabulary, ["feature", "category"], id_column, vocab_size
    )
    return encoded.select(*unpivoted.columns, "hot_index")


def assemble(
    rows: DataFrame,
    train: DataFrame,
    numbers: Sequence[str],
    text: Sequence[str],
    id_column: str,
) -> DataFrame:
    """Build each id's ``features`` array: imputed numeric values, then one-hot encoded categories.

    Features with no training values are omitted. The vocabulary stays in a DataFrame, so it can be
    of any size.
    """
    fill_values, (stats, vocabulary) = run_concurrently(
        rows.sparkSession,
        lambda: _collect_medians(train, numbers) if numbers else {},
        lambda: _fit_vocabulary(train, text) if text else ({}, None),
    )
    imputed = [
        sql_text.impute_sql(name, fill_values[name])
        for name in numbers
        if name in fill_values
    ]
    feature_arrays = [F.expr(f"array({', '.join(imputed)})").cast("array<double>")]
    vocab_size = sum(row.width for row in stats.values())
    for index, row in enumerate(stats[name] for name in text if name in stats):
        join_keys = ["_feature", "_category"]
        index_column = f"_hot_{index}"
        key_values = F.lit(row.feature), F.coalesce(row.feature, F.lit(row.mode))
        keyed = rows.withColumns(dict(zip(join_keys, key_values, strict=True)))
        rows = join_summary(
            keyed,
            vocabulary.toDF(*join_keys, index_column),
            join_keys,
            id_column,
            vocab_size,
        )
        feature_arrays.append(_one_hot_array(F.col(index_column), row.width))
    return rows.select(id_column, F.concat(*feature_arrays).alias("features"))


def slot_lineage(
    train: DataFrame, numbers: Sequence[str], text: Sequence[str]
) -> DataFrame:
    """Return the ``slot``, ``slot_name``, ``feature`` and ``category`` of each model input.

    Numeric features with training values get one slot each, followed by one slot per sorted
    training category of each categorical feature. This matches the layout of ``Encoder.fit`` but
    is computed entirely in Spark.
    """
    feature_names = [*numbers, *text]
    has_value = [F.when(observed(name).isNotNull(), "").alias(name) for name in numbers]
    inputs = checkpoint(text_counts(train.select(*has_value, *text), feature_names))
    order = [
        F.array_position(F.lit(feature_names), F.col("feature")),
        F.col("category"),
    ]
    category = F.when(F.col("feature").isin(list(text)), F.col("category"))
    prefix = F.when(category.isNull(), "num_").otherwise("cat_")
    return with_positions(inputs, [], order).select(
        F.expr("position - 1 AS slot"),
        F.concat_ws("_", prefix, "feature", category).alias("slot_name"),
        "feature",
        category.alias("category"),
    )


def _collect_medians(train: DataFrame, numbers: Sequence[str]) -> dict[str, float]:
    return dict(
        _collect_feature_statistics(medians(number_counts(train, numbers)), numbers)
    )


def _fit_vocabulary(
    train: DataFrame, text: Sequence[str]
) -> tuple[dict[str, Row], DataFrame]:
    """Return :func:`modes` by feature, and the ``hot_index`` per ``feature`` and ``category``."""
    counts = checkpoint(text_counts(train, text))
    stats = {
        row.feature: row for row in _collect_feature_statistics(modes(counts), text)
    }
    ranked = with_positions(counts, ["feature"], [F.col("category")])
    return stats, checkpoint(
        ranked.selectExpr("feature", "category", "position - 1 AS hot_index")
    )


def _one_hot_array(hot_index: Column, width: int) -> Column:
    """Build a one-hot array of length ``width``, or all zeros if ``hot_index`` is null."""
    zero, index = F.lit(0.0), hot_index.cast("int")
    parts = (
        F.array_repeat(zero, index),
        F.lit([1.0]),
        F.array_repeat(zero, width - 1 - index),
    )
    return F.coalesce(F.concat(*parts), F.array_repeat(zero, width))


def _collect_feature_statistics(
    statistics: DataFrame, features: Sequence[str]
) -> list[Row]:
    return collect_bounded(statistics, len(features), "rows of per-feature statistics")
