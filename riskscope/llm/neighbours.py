"""Approximate nearest neighbour search by Euclidean distance, using learned partitions.

Each vector is assigned to the partition that the router ranks highest. A query probes its
top-ranked partitions, and the candidates are reranked by exact distance. The number of probes
needed depends on the data, so it is calibrated against a brute-force search.

Indexed and query vectors are ignored if they are null or zero, contain a null or non-finite value,
have no id, or differ from the most common dimension. Duplicate rows count once. Ids are integers.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscope.errors import SettingsError
from riskscope.llm.router import Router, fit_router
from riskscope.llm.support import tasks, vectors
from riskscope.llm.support.arrays import Ragged, concat_ranges, run_bounds
from riskscope.operators.joins import explode_salts, salt_from_id
from riskscope.sources.local import local_frame
from riskscope.sources.storage import unique_folder_path, materialise

# Approximate limit on the vector elements per side of a tile, and on distances held in memory.
TILE_ELEMENTS = 1 << 21

_MATCH_SCHEMA = "query_id long, id long, distance double, partition int"
_SAMPLE_ROWS_PER_PARTITION = 32


@dataclass(frozen=True)
class NeighbourIndex:
    """A table of ``id``, ``vector`` and ``partition``, with its router and partition sizes."""

    rows: DataFrame
    router: Router
    sizes: np.ndarray
    dimension: int


@dataclass(frozen=True)
class Calibration:
    """The number of partitions to probe and the recall measured at that setting."""

    probes: int
    recall: float


def build_index(
    embeddings: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_size: int = 8_192,
    partitions: int | None = None,
) -> NeighbourIndex:
    """Fit a router on up to ``sample_size`` vectors, then assign every vector to a partition.

    ``partitions`` defaults to half the square root of the row count, capped so that there are
    enough training samples per partition. Increase ``sample_size`` to raise the cap.
    """
    rows = _select_id_and_vector(embeddings, id_column, vector_column)
    dimension, count = vectors.most_common_dimension(rows)
    rows = rows.where(vectors.is_valid_vector(F.col("vector"), dimension))
    _, sample = vectors.sample_matrix(rows, count, sample_size, dimension)
    if partitions is None:
        partitions = max(
            min(math.isqrt(count) // 2, len(sample) // _SAMPLE_ROWS_PER_PARTITION), 1
        )
    router = fit_router(sample if len(sample) else np.ones((1, 1)), partitions)

    def assign_partitions(batch: pa.Array) -> list:
        return [
            router.logits(vectors.to_matrix(batch, dimension))
            .argmax(axis=1)
            .astype(np.int32)
        ]

    routed = tasks.with_computed_columns(
        rows, F.col("vector"), assign_partitions, "partition int"
    )
    stored = materialise(
        routed, unique_folder_path(embeddings.sparkSession, "neighbour-index")
    )
    return NeighbourIndex(stored, router, _counts(stored, partitions), dimension)


def calibrate(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int = 10,
    recall: float = 0.96,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    sample_size: int = 256,
) -> Calibration:
    """Find the minimum number of probes that reaches the target ``recall``.

    Ground truth comes from one brute-force scan of the index with up to ``sample_size`` queries.
    """
    if k < 1 or not 0 < recall <= 1:
        raise SettingsError(
            "need one neighbour or more, and a recall above 0 and up to 1"
        )
    dimension = index.dimension
    valid_queries = _select_valid_vectors(queries, id_column, vector_column, dimension)
    ids, sample = vectors.sample_matrix(
        valid_queries, valid_queries.count(), sample_size, dimension
    )
    ids, first_indices = np.unique(ids, return_index=True)
    sample = sample[first_indices]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_exact_neighbours(
                ids, sample, pa.table(batch), k
            ).to_batches()

    exact = _best(index.rows.mapInArrow(scan, _MATCH_SCHEMA).distinct(), k).toArrow()
    if len(exact) == 0:
        return Calibration(1, 1.0)
    ranks = np.argsort(index.router.preferences(sample), axis=1)
    min_probes = (
        1
        + ranks[np.searchsorted(ids, exact["query_id"]), exact["partition"].to_numpy()]
    )
    probes = int(np.quantile(min_probes, recall, method="inverted_cdf"))
    return Calibration(probes, float(np.mean(min_probes <= probes)))


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    probes: int,
    k: int = 10,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_numbers: int = TILE_ELEMENTS,
) -> DataFrame:
    """Find each query's ``k`` nearest neighbours in its top ``probes`` partitions.

    Returns ``query_id``, ``rank`` (1-based), ``neighbour_id`` and the exact double-precision
    ``distance``. Self-matches are excluded, and ties go to the smaller id. A query probes extra
    partitions until it has ``k`` candidates or none remain. Large or hot partitions are split into
    tiles and searched by multiple tasks.
    """
    if min(k, probes) < 1:
        raise SettingsError("need one neighbour and one probe or more")
    spark = queries.sparkSession
    router = index.router
    sizes = index.sizes
    dimension = index.dimension

    def select_partitions(batch: pa.Array) -> list:
        order = router.preferences(vectors.to_matrix(batch, dimension))
        needs_candidates = np.cumsum(sizes[order], axis=1) - sizes[order] <= k
        probed = (needs_candidates | (np.arange(len(sizes)) < probes)) & (
            sizes[order] > 0
        )
        return [
            Ragged.of_lengths(
                order[probed].astype(np.int32), probed.sum(axis=1)
            ).to_list()
        ]

    def rerank(query_rows: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, first_indices = np.unique(query_rows["id"], return_index=True)
        return _find_exact_neighbours(
            ids,
            vectors.to_matrix(query_rows["vector"], dimension)[first_indices],
            candidates,
            k,
        )

    valid_queries = _select_valid_vectors(queries, id_column, vector_column, dimension)
    routed = tasks.with_computed_columns(
        valid_queries, F.col("vector"), select_partitions, "partitions array<int>"
    )
    routed = materialise(routed, unique_folder_path(spark, "neighbour-queries"))
    query_probes = routed.select(
        "id", "vector", F.explode("partitions").alias("partition")
    )

    num_salts = (
        1
        + np.stack([_counts(query_probes, len(sizes)), sizes])
        * dimension
        // tile_numbers
    )
    grids = zip(range(len(sizes)), *num_salts.tolist())
    grids = F.broadcast(
        local_frame(spark, grids, "partition int, height int, width int")
    )

    def group_by_tile(rows: DataFrame, query_salt: Column, index_salt: Column):
        salted = (
            rows.join(grids, "partition")
            .withColumn("down", query_salt)
            .withColumn("across", index_salt)
        )
        return salted.drop("height", "width").groupBy("partition", "down", "across")

    height, width = F.col("height"), F.col("width")
    query_tiles = group_by_tile(
        query_probes, salt_from_id("id", height), explode_salts(width)
    )
    index_tiles = group_by_tile(
        index.rows, explode_salts(height), salt_from_id("id", width)
    )
    top_k = _best(
        query_tiles.cogroup(index_tiles).applyInArrow(rerank, _MATCH_SCHEMA), k
    )
    return top_k.select(
        "query_id", "rank", F.col("id").alias("neighbour_id"), "distance"
    )


def _find_exact_neighbours(
    query_ids: np.ndarray, queries: np.ndarray, rows: pa.Table, k: int
) -> pa.Table:
    """Return the exact ``k`` nearest rows for each query.

    A matrix product gives distances subject to rounding error. Distances are then recomputed
    directly for every row that could be in the top ``k`` within that error.
    """
    ids, first_indices = np.unique(rows["id"], return_index=True)
    points = vectors.to_matrix(rows["vector"], queries.shape[1])[first_indices]
    squared_norms = (points**2).sum(axis=1)
    match_query_ids = [np.empty(0, np.int64)]
    match_rows = [np.empty(0, np.int64)]
    distances = [np.empty(0)]
    step = max(TILE_ELEMENTS // max(len(ids), 1), 1)
    for start in range(0, len(queries) if len(ids) else 0, step):
        batch, batch_ids = (
            queries[start : start + step],
            query_ids[start : start + step],
        )
        not_self = batch_ids[:, None] != ids
        approx = np.where(not_self, squared_norms - 2 * batch @ points.T, np.inf)
        kth = min(k, len(ids)) - 1
        cutoff = np.partition(approx + 1e-12 * squared_norms, kth, axis=1)[:, kth]
        cutoff += 2e-12 * (batch**2).sum(axis=1)
        query, row = np.nonzero(
            ~(approx - 1e-12 * squared_norms > cutoff[:, None]) & not_self
        )

        chunks = np.array_split(
            np.arange(len(row)), 1 + points.shape[1] * len(row) // TILE_ELEMENTS
        )
        exact = np.concatenate(
            [
                np.linalg.norm(batch[query[chunk]] - points[row[chunk]], axis=1)
                for chunk in chunks
            ]
        )
        top_k = np.lexsort((row, exact, query))[
            concat_ranges(0, np.diff(run_bounds(query))) < k
        ]
        match_query_ids.append(batch_ids[query[top_k]])
        match_rows.append(row[top_k])
        distances.append(exact[top_k])
    match_rows = np.concatenate(match_rows)
    return pa.table(
        {
            "query_id": np.concatenate(match_query_ids),
            "id": ids[match_rows],
            "distance": np.concatenate(distances),
            "partition": rows["partition"].take(first_indices[match_rows]),
        }
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("distance", "id"))
    return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def _counts(rows: DataFrame, partitions: int) -> np.ndarray:
    counts = np.zeros(partitions, np.int64)
    for partition, count in rows.groupBy("partition").count().collect():
        counts[partition] = count
    return counts


def _select_id_and_vector(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    columns = F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias(
        "vector"
    )
    return rows.select(*columns).where(F.col("id").isNotNull())


def _select_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str, dimension: int
) -> DataFrame:
    renamed = _select_id_and_vector(rows, id_column, vector_column)
    return renamed.where(vectors.is_valid_vector(F.col("vector"), dimension))
