"""Convert training rows to compact blocks of bin indices for fitting large tree models.

MLlib stores a value for every slot of a row and scans them all on each pass. A block stores one bin
index per raw feature, usually a byte, so one histogram covers all of a categorical's one-hot slots.
"""

import pickle
import sys
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.models.encoder import Encoder
from riskscope.models.packed_rows import PackedRows
from riskscope.settings import Settings

# Pickle this module by value with task closures, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate sample size for estimating bin edges, as in MLlib. All rows are then binned.
EDGE_ROWS = 10_000


class CandidateSplits(NamedTuple):
    """All candidate splits, sorted by ``slot`` and split ``value``.

    A split routes ``span`` bins of its ``feature`` to the right, starting at ``first_bin``. These
    are the first bins of this split and the following ones, so sums are stored per split rather
    than per bin. ``widths`` holds the number of bins for each feature.
    """

    slot: np.ndarray
    value: np.ndarray
    feature: np.ndarray
    first_bin: np.ndarray
    span: np.ndarray
    widths: list[int]


def imputed_features(encoder: Encoder) -> list[Column]:
    """Return a fitted encoder's imputed features as doubles: numerics, then category indices."""
    imputed = [
        *map(F.expr, encoder.numbers()),
        *map(encoder.filled_place, encoder.vocabularies),
    ]
    return [
        column.cast("double").alias(f"_feature_{i}") for i, column in enumerate(imputed)
    ]


def slot_sources(encoder: Encoder) -> list[tuple[int, int]]:
    """Return each slot's index in :func:`imputed_features` and category index (0 if numeric)."""
    feature_indices = {
        name: index for index, name in enumerate(dict.fromkeys(encoder.slot_features))
    }
    return [
        (
            feature_indices[slot.feature],
            encoder.vocabularies.get(slot.feature, {}).get(slot.category, 0),
        )
        for slot in encoder.slots
    ]


def sample_for_bin_edges(df: DataFrame, rows: int, settings: Settings) -> pa.Table:
    """Sample the rows MLlib would use to estimate bin edges.

    The selection depends on partitioning and row order, not on the values.
    """
    return _sample(df, _edge_sample_fraction(rows, settings), settings.seed).toArrow()


def find_candidate_splits(
    sample: pa.Table, rows: int, encoder: Encoder, settings: Settings
) -> CandidateSplits:
    """Find the candidate splits MLlib would evaluate.

    ``sample`` holds the :func:`imputed_features` of the rows from :func:`sample_for_bin_edges`.
    """
    fraction = _edge_sample_fraction(rows, settings)
    columns = [column.to_numpy() for column in sample]
    splits, widths = [], {}
    for slot, (feature, category_index) in enumerate(slot_sources(encoder)):
        values = (
            (columns[feature] == category_index).astype(float)
            if category_index
            else columns[feature]
        )
        edges = _compute_bin_edges(
            values, fraction * rows, min(settings.tree_bins, rows)
        )
        widths[feature] = 1 + (category_index or len(edges))
        for i, edge in enumerate(edges):
            splits.append(
                (slot, edge, feature, category_index or i + 1, len(edges) - i)
            )
    table = np.array(splits, "i8, f8, i8, i8, i8")
    return CandidateSplits(
        *(table[name].copy() for name in table.dtype.names), list(widths.values())
    )


def build_binned_blocks(
    train_df: DataFrame, encoder: Encoder, splits: CandidateSplits, block_size: int
) -> RDD:
    """Convert :func:`imputed_features` and a label column into ``(bins, labels)`` blocks.

    ``bins`` has shape (features, rows). The input partitioning is preserved.
    """
    edges, dtype = _bin_edges_and_dtype(encoder, splits)

    def bin_batch(batch: pa.RecordBatch) -> np.ndarray:
        columns = [column.to_numpy() for column in batch.columns]
        return np.array(
            [*map(np.searchsorted, edges, columns), *columns[len(edges) :]]
        ).astype(dtype)

    def bin_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if binned := list(map(bin_batch, batches)):
            matrix = np.hstack(binned)
            for block in np.hsplit(
                matrix, range(block_size, matrix.shape[1], block_size)
            ):
                yield pa.record_batch(
                    [[pickle.dumps((block[:-1], block[-1]))]], ["block"]
                )

    blocks_df = train_df.mapInArrow(bin_partition, "block binary")
    return blocks_df.rdd.map(lambda row: pickle.loads(row.block))


def bin_packed(packed: PackedRows, encoder: Encoder, splits: CandidateSplits) -> RDD:
    """Like :func:`build_binned_blocks`, for packed rows. Only distinct values need binning."""
    edges, dtype = _bin_edges_and_dtype(encoder, splits)

    def bin_block(features: Sequence[tuple], labels: np.ndarray) -> tuple:
        levels, codes = zip(*features, strict=True)
        bins = [*map(np.searchsorted, edges, levels), *levels[len(edges) :]]
        columns = [
            lookup.astype(dtype).take(indices)
            for lookup, indices in zip(bins, codes, strict=True)
        ]
        return np.array(columns), labels.astype(dtype)

    return packed.converted(encoder, bin_block).rdd.map(
        lambda row: pickle.loads(row.block)
    )


def goes_right(bins: np.ndarray, first_bin: int, span: int) -> np.ndarray:
    """Return a mask of the bins a split routes right. A span above 1 extends to the last bin."""
    return bins == int(first_bin) if span == 1 else bins >= int(first_bin)


def compute_split_gains(
    bin_stats: np.ndarray, spans: np.ndarray, node_stats: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each split's reduction in squared error and the stats of its right child.

    Stats are (row count, target sum) pairs: ``bin_stats`` for each split's first bin and
    ``node_stats`` for the parent node. For 0/1 targets, the gain is proportional to the reduction
    in Gini impurity.
    """
    cumulative = np.cumsum(np.vstack([[0.0, 0.0], bin_stats]), axis=0)
    right_stats = cumulative[np.arange(len(spans)) + spans] - cumulative[:-1]
    (left_count, left_sum), (right_count, right_sum) = (
        node_stats - right_stats
    ).T, right_stats.T
    mean_diff = left_sum / np.maximum(left_count, 1) - right_sum / np.maximum(
        right_count, 1
    )
    return (
        left_count * right_count / (left_count + right_count) * mean_diff**2,
        right_stats,
    )


def _bin_edges_and_dtype(
    encoder: Encoder, splits: CandidateSplits
) -> tuple[list[np.ndarray], np.dtype]:
    """Return the bin edges of each numeric feature and the dtype used for all bin indices."""
    edges = [
        splits.value[splits.feature == feature]
        for feature in range(len(encoder.numbers()))
    ]
    # Double the bin count so the dtype can hold a combined (bin, label) histogram key.
    return edges, np.min_scalar_type(2 * max(splits.widths))


def _edge_sample_fraction(rows: int, settings: Settings) -> float:
    return min(1.0, max(settings.tree_bins**2, EDGE_ROWS) / rows)


def _sample(rows: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Reproduce MLlib's sample for a seed. PySpark's samplers would select different rows."""
    if fraction == 1:
        return rows
    spark = rows.sparkSession
    sample_seed = spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed).nextInt()
    sampled_rdd = rows._jdf.javaRDD().sample(False, fraction, sample_seed)
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_rdd, rows._jdf.schema()), spark
    )


def _compute_bin_edges(
    values: np.ndarray, expected_rows: float, bins: int
) -> Sequence[float]:
    """Return the midpoints that divide a sample into equal-frequency bins.

    A sample smaller than ``expected_rows`` is treated as padded with zeros.
    """
    levels, counts = np.unique(values[values != 0], return_counts=True)
    if (zero_count := expected_rows - counts.sum()) > 100 * np.finfo(
        float
    ).eps * counts.sum():
        zero_index = np.searchsorted(levels, 0)
        levels = np.insert(levels, zero_index, 0)
        counts = np.insert(counts.astype(float), zero_index, zero_count)
    midpoints = (levels[:-1] + levels[1:]) / 2
    cumulative = counts.cumsum()
    if len(levels) <= bins:
        return midpoints
    edges, target = [], expected_rows / bins
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative, cumulative[1:], strict=False
    ):
        if abs(current_count - target) < abs(next_count - target):
            edges.append(midpoint)
            target += expected_rows / bins
    return edges
