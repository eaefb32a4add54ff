"""Run settings: split periods, thresholds and model hyperparameters."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskscope.errors import SettingsError
from riskscope.schema import EMPLOYEE_ID, SNAPSHOT_DATE, TARGET

_NON_NEGATIVE_FIELDS = ("horizon_days", "outcome_window_days", "poll_seconds")
_POSITIVE_FIELDS = (
    "backtest_months",
    "minimum_group_size",
    "permutation_repeats",
    "logistic_iterations",
    "forest_trees",
    "forest_depth",
    "boosting_trees",
    "boosting_depth",
    "files_per_batch",
    "table_buckets",
    "top_features",
    "max_model_inputs",
    "max_tree_nodes",
    "max_model_entries",
)
_CHOICES = {
    "threshold_source": ("model", "settings"),
    "permutation_metric": ("average_precision", "roc_auc", "negative_brier_score"),
}


@dataclass(frozen=True)
class Period:
    """A named, inclusive date range. A ``start`` of ``None`` means no lower bound."""

    name: str
    start: date | None
    end: date

    def holds(self) -> Column:
        """Return a predicate for rows whose ``snapshot_date`` (date or timestamp) is in the period.

        The column is compared without a cast to allow predicate pushdown and file pruning.
        """
        date_col = F.col(SNAPSHOT_DATE)
        on_or_before_end = date_col < self.end + timedelta(days=1)
        return (
            on_or_before_end
            if self.start is None
            else (date_col >= self.start) & on_or_before_end
        )


def validate_thresholds(thresholds: Iterable[float]) -> None:
    """Raise ``SettingsError`` if ``thresholds`` is empty or has a value outside [0, 1]."""
    thresholds = list(thresholds)
    if not thresholds or not all(0 <= threshold <= 1 for threshold in thresholds):
        raise SettingsError(f"thresholds must lie between 0 and 1, got {thresholds}")


def validate_fractions(fractions: Iterable[float]) -> None:
    """Raise ``SettingsError`` if ``fractions`` is empty or has a value outside (0, 1]."""
    fractions = list(fractions)
    if not fractions or not all(0 < fraction <= 1 for fraction in fractions):
        raise SettingsError(f"fractions must be above 0 and at most 1, got {fractions}")


def validate_count(name: str, value: int, minimum: int = 1) -> None:
    """Raise ``SettingsError`` unless ``value`` is an integer of at least ``minimum``."""
    if not isinstance(value, int) or value < minimum:
        raise SettingsError(
            f"{name} must be a whole number of at least {minimum}, got {value!r}"
        )


@dataclass(frozen=True)
class Settings:
    """Configuration for a run. Each field is also a command-line option."""

    # Source names of the id, date and label columns. Outputs always use the standard names.
    id_column: str = EMPLOYEE_ID
    date_column: str = SNAPSHOT_DATE
    label_column: str = TARGET

    train_end: date = date(2025, 12, 31)
    validation_start: date = date(2026, 1, 1)
    validation_end: date = date(2026, 3, 31)
    test_start: date = date(2026, 4, 1)
    test_end: date = date(2026, 6, 30)
    horizon_days: int = 90
    backtest_months: int = 6

    # A locked threshold saved with the model takes precedence, unless the source is "settings".
    threshold_source: str = "model"
    operating_threshold: float = 0.125
    baseline_threshold: float = 0.5
    threshold_grid: tuple[float, ...] = (
        0.05,
        0.075,
        0.1,
        0.125,
        0.15,
        0.175,
        0.2,
        0.225,
        0.25,
        0.3,
        0.4,
        0.5,
    )
    miss_cost: float = 5.0
    capacity: float = 0.2
    bands: int = 10
    top_fractions: tuple[float, ...] = (0.05, 0.1, 0.2)
    minimum_group_size: int = 50
    permutation_repeats: int = 20
    permutation_metric: str = "average_precision"
    top_features: int = 10

    seed: int = 42
    logistic_iterations: int = 1000
    forest_trees: int = 300
    forest_depth: int = 12
    boosting_trees: int = 100
    boosting_depth: int = 3
    learning_rate: float = 0.1
    tree_bins: int = 32

    # A model must fit in one process. Exceeding a limit raises SizeError; nothing is truncated.
    # "Entries" are explanation table entries or pairs of co-occurring model inputs.
    max_model_inputs: int = 250_000
    max_tree_nodes: int = 200_000
    max_model_entries: int = 20_000_000

    table_buckets: int = 4
    outcome_window_days: int = 120
    files_per_batch: int = 1000
    poll_seconds: int = 0

    def __post_init__(self) -> None:
        validation_after_train = (
            self.train_end < self.validation_start <= self.validation_end
        )
        test_after_validation = self.validation_end < self.test_start <= self.test_end
        if not (validation_after_train and test_after_validation):
            raise SettingsError(
                "train, validation and test must follow each other without overlap"
            )
        validate_thresholds([self.operating_threshold, self.baseline_threshold])
        validate_thresholds(self.threshold_grid)
        validate_fractions(self.top_fractions)
        validate_fractions([self.capacity])
        validate_count("bands", self.bands, minimum=2)
        validate_count("tree_bins", self.tree_bins, minimum=2)
        if len(self.roles) < 3:
            raise SettingsError(
                "the id, the date and the label must be three different columns"
            )
        for name, choices in _CHOICES.items():
            if getattr(self, name) not in choices:
                raise SettingsError(f"{name} must be one of {', '.join(choices)}")
        if not 0 < self.miss_cost < math.inf:
            raise SettingsError("miss_cost must be a positive number")
        if not 0 < self.learning_rate <= 1:
            raise SettingsError("learning_rate must be above 0 and at most 1")
        for name in _NON_NEGATIVE_FIELDS:
            validate_count(name, getattr(self, name), minimum=0)
        for name in _POSITIVE_FIELDS:
            validate_count(name, getattr(self, name))

    @property
    def roles(self) -> dict[str, str]:
        """The mapping from the source id, date and label column names to their standard names."""
        source_names = self.id_column, self.date_column, self.label_column
        return dict(
            zip(source_names, (EMPLOYEE_ID, SNAPSHOT_DATE, TARGET), strict=True)
        )

    @property
    def train(self) -> Period:
        """The period used to fit preprocessing and models."""
        return Period("train", None, self.train_end)

    @property
    def validation(self) -> Period:
        """The period used for model and threshold selection."""
        return Period("validation", self.validation_start, self.validation_end)

    @property
    def test(self) -> Period:
        """The period held out until the model and threshold are locked."""
        return Period("test", self.test_start, self.test_end)

    @property
    def periods(self) -> tuple[Period, Period, Period]:
        """All three periods in chronological order."""
        return self.train, self.validation, self.test


DEFAULTS = Settings()
