"""Pack a large training set once into compact blocks shared by preprocessing and model fitting.

Transferring rows to Python costs more than any of the processing that follows. Each block stores
its features dictionary-encoded, as the block's distinct values and a small integer code per row.
Counting, imputation, scaling and binning then operate on the dictionaries. The encoding is lossless.
"""

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.functions.values import observed
from riskscope.models.encoder import Encoder
from riskscope.operators.features import FeatureSet
from riskscope.schema import LABEL
from riskscope.sources.storage import checkpoint

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# A dictionary-encoded feature: its distinct values in a block, and each row's index into them.
type Coded = tuple[np.ndarray, np.ndarray]


@dataclass(frozen=True)
class PackedRows:
    """Checkpointed ``blocks`` of hashed IDs, dictionary-encoded features and labels."""

    blocks: DataFrame
    features: FeatureSet

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        features: FeatureSet,
        block_rows: int,
        num_partitions: int,
    ) -> Self:
        """Pack labelled rows into blocks within each partition, then repartition the blocks."""
        names = [*features.numbers, *features.text]

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table in _rebatch(batches, block_rows):
                ids, *values, labels = (
                    column.combine_chunks() for column in table.columns
                )
                encoded = dict(zip(names, map(_dictionary_encode, values), strict=True))
                block = ids.to_numpy(), encoded, labels.to_numpy()
                yield pa.record_batch([[pickle.dumps(block)]], ["block"])

        label = F.col(LABEL).cast("byte")
        selected_df = df.select(
            F.xxhash64(id_column),
            *map(observed, features.numbers),
            *features.text,
            label,
        )
        renamed_df = selected_df.toDF(
            *(f"_{n}" for n in range(len(selected_df.columns)))
        )
        packed_df = renamed_df.mapInArrow(pack_partition, "block binary")
        return cls(checkpoint(packed_df.repartition(num_partitions)), features)

    def number_counts(self) -> DataFrame:
        """Return numeric value counts, matching ``preparation.number_counts``."""
        return checkpoint(self._counts(self.features.numbers, "value", "double"))

    def text_counts(self) -> DataFrame:
        """Return category counts, matching ``preparation.all_text_counts``."""
        return self._counts(self.features.text, "category", "string")

    def filled_rows(self, encoder: Encoder, id_hashes: pa.Array) -> DataFrame:
        """Return ``binning.imputed_features`` for rows whose ID's ``xxhash64`` is in ``id_hashes``."""
        impute = _make_imputer(encoder)
        names = [f"_feature_{n}" for n in range(len(set(encoder.slot_features)))]

        def filter_block(
            ids: np.ndarray, encoded: dict, _: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            rows = pc.indices_nonzero(pc.is_in(ids, id_hashes)).to_numpy()
            yield pa.record_batch(
                [values[codes[rows]] for values, codes in impute(encoded)], names
            )

        return self._mapped(filter_block, ", ".join(f"{name} double" for name in names))

    def converted(
        self, encoder: Encoder, convert: Callable[[list[Coded], np.ndarray], tuple]
    ) -> DataFrame:
        """Apply ``convert`` to each block's features and labels, and pickle the result as ``block``.

        Features are imputed first, as in ``binning.imputed_features``.
        """
        impute = _make_imputer(encoder)

        def repack(
            _: np.ndarray, encoded: dict, labels: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            yield pa.record_batch(
                [[pickle.dumps(convert(impute(encoded), labels))]], ["block"]
            )

        return self._mapped(repack, "block binary")

    def _counts(self, names: Sequence[str], column: str, data_type: str) -> DataFrame:
        def count_values(
            _ids: np.ndarray, encoded: dict, _labels: np.ndarray
        ) -> Iterator[pa.RecordBatch]:
            for name in names:
                dictionary, codes = encoded[name]
                arrays = [
                    pa.repeat(name, len(dictionary)),
                    dictionary,
                    np.bincount(codes),
                ]
                yield pa.record_batch(arrays, ["feature", column, "rows"])

        partials_df = self._mapped(
            count_values, f"feature string, {column} {data_type}, rows long"
        )
        return partials_df.groupBy("feature", column).agg(F.sum("rows").alias("rows"))

    def _mapped(
        self, block_fn: Callable[..., Iterable[pa.RecordBatch]], schema: str
    ) -> DataFrame:
        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block in batch["block"]:
                    yield from block_fn(*pickle.loads(block.as_buffer()))

        return self.blocks.mapInArrow(map_partition, schema)


def _rebatch(batches: Iterator[pa.RecordBatch], batch_size: int) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``batch_size`` rows. The last table may be smaller."""
    buffer = None
    for batch in batches:
        buffer = pa.Table.from_batches(
            [*(buffer.to_batches() if buffer else []), batch]
        )
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer:
        yield buffer


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    encoded = values.dictionary_encode(null_encoding="encode")
    dictionary = encoded.dictionary
    return dictionary, encoded.indices.to_numpy().astype(
        np.min_scalar_type(len(dictionary) - 1)
    )


def _make_imputer(encoder: Encoder) -> Callable[[dict], list[Coded]]:
    """Build an executor-side function that imputes nulls in a block's feature dictionaries.

    It returns the numeric features first, then the categorical features as vocabulary indices.
    """
    medians = {
        slot.feature: slot.fill_value for slot in encoder.slots if slot.category is None
    }
    modes = {
        slot.feature: slot.category for slot in encoder.slots if slot.fill_value == 1
    }
    categories = {
        name: pa.array(list(vocab)) for name, vocab in encoder.vocabularies.items()
    }

    def impute(name: str, dictionary: pa.Array, codes: np.ndarray) -> Coded:
        if name in medians:
            return dictionary.fill_null(medians[name]).to_numpy(), codes
        indices = pc.index_in(dictionary.fill_null(modes[name]), categories[name])
        return indices.fill_null(-1).to_numpy() + 1.0, codes

    return lambda encoded: [
        impute(name, *encoded[name]) for name in (*medians, *categories)
    ]
