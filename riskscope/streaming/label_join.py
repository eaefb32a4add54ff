"""Join unlabelled scores with their late-arriving outcomes.

Lateness is unbounded, so both sides are retained indefinitely. They are stored in tables rather
than in stream-stream join state, whose keys cannot be salted retroactively. Each micro-batch is
joined with the stored rows near its time range, salting the keys that are currently skewed.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskscope.functions.outcomes import error_category, is_binary, is_probability
from riskscope.operators.joins import join_many_to_many
from riskscope.schema import (
    EMPLOYEE_ID,
    LABEL,
    MODEL_ID,
    SCORE,
    SCORE_ID,
    TARGET,
    UPDATE_ID,
)
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.outputs import Outputs
from riskscope.sources.storage import cached, checkpoint
from riskscope.sources.stored_table import StoredTable
from riskscope.streaming import runtime


def stream_label_join(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Join each unlabelled score to its employee's outcomes within 120 days, into ``matches``."""
    outputs = Outputs(spark, output_dir, "stream_label_join")
    days = settings.outcome_window_days
    scores = _unlabelled_scores(
        runtime.stream_table(spark, data_dir, "model_scores", settings)
    )
    outcomes = _known_outcomes(
        runtime.stream_table(spark, data_dir, "snapshot_updates", settings)
    )
    events = scores.unionByName(outcomes, allowMissingColumns=True)
    category = error_category(settings.operating_threshold).alias("error_category")
    output_columns = SCORE_ID, UPDATE_ID, MODEL_ID, EMPLOYEE_ID, SCORE, LABEL, category

    matches_table = StoredTable(
        spark, outputs.path("matches"), events.select(*output_columns).schema
    )
    scores_table = StoredTable(spark, outputs.path("waiting_scores"), scores.schema)
    outcomes_table = StoredTable(spark, outputs.path("outcomes"), outcomes.schema)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(batch) as df:
            new_scores = checkpoint(runtime.filter_new_rows(df, scores_table, SCORE_ID))
            new_outcomes = checkpoint(
                runtime.filter_new_rows(df, outcomes_table, UPDATE_ID)
            )
        old_scores = _read_within_time_range(
            scores_table, "scored_at", new_outcomes, "updated_at", days
        )
        old_outcomes = _read_within_time_range(
            outcomes_table, "updated_at", new_scores, "scored_at", days
        )
        matches = match_outcomes(new_scores, old_outcomes.union(new_outcomes), days)
        matches = matches.unionByName(match_outcomes(old_scores, new_outcomes, days))

        # Commit matches first: once the inputs are stored, a replay would skip them as duplicates.
        matches_table.commit(matches.select(*output_columns), batch_id)
        scores_table.commit(new_scores, batch_id)
        outcomes_table.commit(new_outcomes, batch_id)

    runtime.run(events.writeStream.foreachBatch(process_batch), outputs, settings)
    return matches_table.read()


def match_outcomes(
    scores: DataFrame, outcomes: DataFrame, window_days: int
) -> DataFrame:
    """Join on employee id, where the outcome occurs at most ``window_days`` after the score.

    The range join uses time bins as wide as the window, so a score is compared only with outcomes
    in its own bin and the next.
    """

    def time_bin(time_column: str) -> Column:
        return F.floor(_epoch_day(time_column) / max(window_days, 1))

    left = scores.withColumn("stretch", time_bin("scored_at"))
    right = outcomes.withColumn(
        "stretch",
        F.explode(F.array(time_bin("updated_at") - 1, time_bin("updated_at"))),
    )
    in_window = (
        f"updated_at BETWEEN scored_at AND scored_at + INTERVAL {window_days} DAYS"
    )
    return join_many_to_many(
        left, right, [EMPLOYEE_ID, "stretch"], SCORE_ID, UPDATE_ID
    ).where(in_window)


def _read_within_time_range(
    table: StoredTable,
    time_column: str,
    batch: DataFrame,
    batch_time_column: str,
    days: int,
) -> DataFrame:
    """Read stored rows within ``days`` of the batch's time range, using predicate pushdown."""
    min_day, max_day = batch.agg(
        F.min(_epoch_day(batch_time_column)), F.max(_epoch_day(batch_time_column))
    ).first()
    if min_day is None:
        return table.read().limit(0)
    bounds = (
        F.date_from_unix_date(F.lit(day))
        for day in (min_day - days, max_day + days + 1)
    )
    return table.read().where(
        F.col(time_column).between(*(bound.cast("timestamp_ntz") for bound in bounds))
    )


def _epoch_day(time_column: str) -> Column:
    return F.unix_date(F.to_date(time_column))


def _unlabelled_scores(score_log: DataFrame) -> DataFrame:
    unlabelled = score_log.where(F.isnull(LABEL) & is_probability())
    return unlabelled.select(SCORE_ID, MODEL_ID, EMPLOYEE_ID, SCORE, "scored_at")


def _known_outcomes(feed: DataFrame) -> DataFrame:
    labelled = feed.where(is_binary(TARGET))
    return labelled.select(
        UPDATE_ID, EMPLOYEE_ID, F.col(TARGET).alias(LABEL), "updated_at"
    )
