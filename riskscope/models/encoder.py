"""Fitted preprocessing that encodes raw features as indexed model inputs, or *slots*."""

from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskscope.errors import ContractError
from riskscope.functions import sql_text
from riskscope.functions.values import constant_lookup
from riskscope.operators import preparation
from riskscope.operators.features import FeatureSet
from riskscope.session import run_concurrently
from riskscope.settings import DEFAULTS, Settings
from riskscope.sources.local import collect_bounded

VECTOR_COLUMN = "_vector"
_INPUT_LIMIT_MESSAGE = "model inputs; see max_model_inputs"


@dataclass(frozen=True)
class Slot:
    """A single model input: a numeric feature, or a one-hot indicator if ``category`` is set.

    Missing values are imputed with ``fill_value``. For a numeric feature this is the training
    median; for an indicator it is 1 if the category is the training mode and 0 otherwise. ``mean``
    is the training mean after imputation.
    """

    feature: str
    category: str | None
    fill_value: float
    mean: float = 0.0
    deviation: float = 1.0


@dataclass(frozen=True)
class Encoder:
    """A model's input slots. Fitting puts numeric slots first, then each feature's indicators."""

    slots: tuple[Slot, ...]

    @classmethod
    def fit(
        cls, train_df: DataFrame, features: FeatureSet, settings: Settings = DEFAULTS
    ) -> Self:
        """Learn medians, scales and sorted vocabularies. Entirely missing features get no slot."""
        return cls.fit_each([train_df], features, settings)[0]

    @classmethod
    def fit_each(
        cls,
        training_sets: Sequence[DataFrame],
        features: FeatureSet,
        settings: Settings,
    ) -> list[Self]:
        """Fit one encoder per training set, sharing the same Spark jobs. See :meth:`fit`."""
        tagged_dfs = [
            train_df.select(F.lit(index).alias("_set"), *features.names)
            for index, train_df in enumerate(training_sets)
        ]
        union_df = reduce(DataFrame.unionByName, tagged_dfs)

        def collect_stats(stats_fn, names: Sequence[str]) -> list[Row]:
            if not names:
                return []
            max_rows = settings.max_model_inputs * len(training_sets)
            return collect_bounded(
                stats_fn(union_df, names, ["_set"]), max_rows, _INPUT_LIMIT_MESSAGE
            )

        numeric_stats, category_counts = run_concurrently(
            union_df.sparkSession,
            lambda: collect_stats(preparation.number_statistics, features.numbers),
            lambda: collect_stats(preparation.all_text_counts, features.text),
        )
        stats_by_set = [[] for _ in training_sets]
        for row in numeric_stats + category_counts:
            stats_by_set[row["_set"]].append(row)
        return [
            cls._from_statistics(statistics, features) for statistics in stats_by_set
        ]

    @classmethod
    def from_counts(
        cls,
        numeric_counts_df: DataFrame,
        category_counts_df: DataFrame,
        features: FeatureSet,
        settings: Settings,
    ) -> Self:
        """Fit an encoder from the training set's ``number_counts`` and ``all_text_counts``."""
        max_rows = settings.max_model_inputs
        numeric_stats, category_counts = run_concurrently(
            numeric_counts_df.sparkSession,
            lambda: collect_bounded(
                preparation.statistics_from_counts(numeric_counts_df),
                max_rows,
                _INPUT_LIMIT_MESSAGE,
            ),
            lambda: collect_bounded(category_counts_df, max_rows, _INPUT_LIMIT_MESSAGE),
        )
        return cls._from_statistics(numeric_stats + category_counts, features)

    @classmethod
    def _from_statistics(cls, statistics: Iterable[Row], features: FeatureSet) -> Self:
        stats_by_feature = defaultdict(list)
        for row in statistics:
            stats_by_feature[row.feature].append(row)

        def build_slots() -> Iterable[Slot]:
            for name in features.numbers:
                for stats in stats_by_feature[name]:
                    yield Slot(name, None, stats.median, stats.mean, stats.deviation)
            for name in features.text:
                counts = {row.category: row.rows for row in stats_by_feature[name]}
                total = sum(counts.values())
                null_count = counts.pop(None, 0)
                mode = max(sorted(counts), key=counts.get, default=None)
                for category, count in sorted(counts.items()):
                    is_mode = float(category == mode)
                    yield Slot(
                        name, category, is_mode, (count + is_mode * null_count) / total
                    )

        return cls(tuple(build_slots()))

    @classmethod
    def from_table(
        cls,
        slots_df: DataFrame,
        categorical_features: Sequence[str],
        settings: Settings = DEFAULTS,
    ) -> Self:
        """Load a ``feature_slots`` table."""
        rows = collect_bounded(
            slots_df, settings.max_model_inputs, _INPUT_LIMIT_MESSAGE
        )
        rows.sort(key=lambda row: row.slot)
        if [row.slot for row in rows] != list(range(len(rows))):
            raise ContractError(
                "slot_numbers", "slots must be numbered from 0 without gaps"
            )

        def parse_slot(row: Row) -> Slot:
            category = row.category if row.feature in categorical_features else None
            return Slot(row.feature, category, row.fill_value)

        return cls(tuple(map(parse_slot, rows)))

    @classmethod
    def from_document(cls, document: list[dict]) -> Self:
        """Load an encoder serialised by :meth:`to_document`."""
        return cls(tuple(Slot(**slot) for slot in document))

    def to_document(self) -> list[dict]:
        """Serialise the slots to JSON-compatible dicts."""
        return [asdict(slot) for slot in self.slots]

    @cached_property
    def vocabularies(self) -> dict[str, dict[str, int]]:
        """Mapping from category to 1-based index for each categorical feature."""
        indices = defaultdict(dict)
        for slot in self.slots:
            if slot.category is not None:
                indices[slot.feature].setdefault(
                    slot.category, len(indices[slot.feature]) + 1
                )
        return dict(indices)

    @property
    def slot_features(self) -> list[str]:
        """The source feature name of each slot."""
        return [slot.feature for slot in self.slots]

    def numbers(self, standardised: bool = False) -> list[str]:
        """Return SQL expressions that impute and optionally standardise each numeric slot."""
        return [
            (
                sql_text.standardise_sql(
                    slot.feature, slot.fill_value, slot.mean, slot.deviation
                )
                if standardised
                else sql_text.impute_sql(slot.feature, slot.fill_value)
            )
            for slot in self.slots
            if slot.category is None
        ]

    def place(self, feature: str) -> Column:
        """Return a feature's 1-based category index. Unseen values map to 0; nulls stay null."""
        index = constant_lookup(self.vocabularies[feature], F.col(feature))
        return F.coalesce(index, F.when(F.isnotnull(feature), 0))

    def filled_place(self, feature: str) -> Column:
        """Return the category index from :meth:`place`, imputing nulls with the mode's index."""
        mode = next(
            slot
            for slot in self.slots
            if slot.feature == feature and slot.fill_value == 1
        )
        mode_index = F.lit(self.vocabularies[feature][mode.category])
        return F.coalesce(self.place(feature), mode_index).cast("int")

    def with_slot_values(self, df: DataFrame, slot_indices: Iterable[int]) -> DataFrame:
        """Add a ``_slot_<n>`` column per requested slot, looking up each categorical only once."""
        index_columns, slot_exprs = {}, []
        for slot_index in slot_indices:
            slot = self.slots[slot_index]
            if slot.category is None:
                expr = sql_text.impute_sql(slot.feature, slot.fill_value)
            else:
                column = index_columns.setdefault(
                    slot.feature, f"_place_{len(index_columns)}"
                )
                is_match = (
                    f"{column} = {self.vocabularies[slot.feature][slot.category]}"
                )
                expr = (
                    f"coalesce(double({is_match}), {sql_text.number(slot.fill_value)})"
                )
            slot_exprs.append(f"{expr} AS _slot_{slot_index}")
        indexed_df = df.withColumns(
            {column: self.place(name) for name, column in index_columns.items()}
        )
        return indexed_df.selectExpr("*", *slot_exprs).drop(*index_columns.values())

    def code(self, feature: str) -> Column:
        """Encode a feature as a double: its numeric value or its category index (:meth:`place`)."""
        encoded = (
            self.place(feature) if feature in self.vocabularies else F.col(feature)
        )
        encoded_or_null = encoded if feature in self.slot_features else F.lit(None)
        return encoded_or_null.cast("double").alias(feature)

    def slot_reader(
        self, slot_indices: Iterable[int]
    ) -> Callable[[pa.StructArray], dict[int, np.ndarray]]:
        """Build a function mapping an Arrow struct of :meth:`code` columns to the requested slots.

        The closure captures only built-in values, so executors don't need the package installed.
        """
        slot_specs = {}
        for slot_index in slot_indices:
            slot = self.slots[slot_index]
            category_index = self.vocabularies.get(slot.feature, {}).get(slot.category)
            slot_specs[slot_index] = slot.feature, category_index, slot.fill_value

        def read_slot(
            codes: pa.StructArray,
            feature: str,
            category_index: int | None,
            fill_value: float,
        ):
            code = codes.field(feature).to_numpy(zero_copy_only=False)
            return np.where(
                np.isfinite(code),
                code if category_index is None else code == category_index,
                fill_value,
            )

        return lambda codes: {
            slot_index: read_slot(codes, *spec)
            for slot_index, spec in slot_specs.items()
        }

    def with_sparse_vector(self, df: DataFrame) -> DataFrame:
        """Add a fitted encoder's slot values as a sparse MLlib vector of continuous features."""
        numeric_columns = {
            f"_number_{i}": F.expr(sql) for i, sql in enumerate(self.numbers())
        }
        index_columns = {}
        for feature, vocabulary in self.vocabularies.items():
            # Unseen values get the last index, which OneHotEncoder drops.
            num_levels, name = len(vocabulary) + 1, f"_index_{len(index_columns)}"
            index = F.pmod(self.filled_place(feature) - 1, num_levels).cast("double")
            index_columns[name] = index.alias(name, metadata=nominal(num_levels))
        encoded_df = df.withColumns(numeric_columns).select(
            "*", *index_columns.values()
        )
        indicators = [f"{name}_hot" for name in index_columns]
        if index_columns:
            one_hot = OneHotEncoder(
                inputCols=list(index_columns), outputCols=indicators, dropLast=True
            )
            encoded_df = one_hot.fit(encoded_df).transform(encoded_df)
        assembler = VectorAssembler(
            inputCols=[*numeric_columns, *indicators], outputCol=VECTOR_COLUMN
        )
        # Strip the assembler's categorical metadata so trees split every slot on a threshold.
        vector = F.col(VECTOR_COLUMN).alias(
            VECTOR_COLUMN, metadata={"ml_attr": {"num_attrs": len(self.slots)}}
        )
        return assembler.transform(encoded_df).select(*df.columns, vector)


def nominal(num_levels: int) -> dict:
    """Build column metadata declaring the cardinality, so MLlib skips a pass to compute it."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_levels}}
