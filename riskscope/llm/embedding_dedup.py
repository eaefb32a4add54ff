"""Find near-duplicate embeddings by cosine similarity, using binary codes to generate candidates.

Identical vectors are deduplicated first. Each distinct vector is encoded by iterative quantisation
and assigned to one bucket in each of several Hamming tables. This step shuffles only the codes.
Candidates that share a bucket and lie within the Hamming radius are then verified on their original
vectors, so no pair below the threshold is ever linked.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.errors import SettingsError
from riskscope.llm.quantiser import Quantiser, fit_quantiser
from riskscope.llm.support import arrays, links, tasks, vectors
from riskscope.llm.support.arrays import Ragged
from riskscope.llm.support.components import union_edges
from riskscope.operators.joins import join_summary
from riskscope.sources.storage import materialise, scratch_folder

_ROWS_PER_BUCKET = 32
_ENTRIES_PER_TASK = 200_000

# Well above the floating-point rounding error of a cosine similarity.
_SAFETY_MARGIN = 1e-9


def find_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.98,
    within: str | None = None,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    recall: float = 0.9995,
    sample_size: int = 4_096,
    tile_items: int = links.TILE_ITEMS,
) -> DataFrame:
    """Link vectors with cosine similarity >= ``threshold`` and, if set, the same ``within`` value.

    Returns each row's id, ``n_links`` (number of other rows linked directly), ``component_id`` (the
    smallest id in its connected component) and ``kept`` (whether its id is the component id). The
    quantiser is fitted on at most ``sample_size`` vectors and targets the given ``recall`` for
    pairs exactly at the threshold; recall is higher for more similar pairs.

    A vector is never linked if it is null or zero, contains a null or non-finite value, does not
    have the most common dimension, or has a null ``within`` value. Each integer id must identify
    one vector: repeated rows count as extra copies, and rows with a null id are dropped. Empty
    input produces empty output.
    """
    if not (0 < threshold <= 1 and 0 < recall <= 1):
        raise SettingsError("the threshold and the recall must be above 0 and up to 1")
    vector = F.col("vector")
    df = embeddings.select(
        F.col(id_column).cast("long").alias("id"),
        (F.col(within) if within else F.lit(0)).alias("scope"),
        F.col(vector_column).alias("vector"),
    ).where(F.col("id").isNotNull())
    dimension, _ = vectors.most_common_dimension(df)
    is_eligible = (
        vectors.is_valid_vector(vector, dimension) & F.col("scope").isNotNull()
    )
    digest = F.struct(
        F.xxhash64("scope", vector), F.xxhash64(F.lit(1), vector, "scope")
    )
    df = df.withColumn("digest", F.when(is_eligible, digest))

    def serialise(batch: pa.Array) -> list:
        matrix = vectors.to_matrix(batch, dimension)
        return [
            Ragged.of_lengths(matrix.reshape(-1), np.full(*matrix.shape)).to_binary()
        ]

    with scratch_folder(embeddings.sparkSession, "embedding-dedup") as scratch_dir:
        digests_df = materialise(df.select("id", "digest"), scratch_dir)
        exact_groups_df = links.group_exact_duplicates(digests_df)
        distinct_df = df.join(exact_groups_df, ["id", "digest"]).dropDuplicates(
            ["id", "digest"]
        )
        distinct_df = materialise(distinct_df, scratch_dir)
        n_vectors = distinct_df.count()

        _, sample = vectors.sample_matrix(
            distinct_df, n_vectors, sample_size, dimension
        )
        sample = vectors.normalise_rows(sample if n_vectors else np.ones((1, 1)))
        key_bits = math.ceil(math.log2(max(n_vectors / _ROWS_PER_BUCKET, 2)))
        quantiser = fit_quantiser(sample, key_bits, threshold, recall)

        cells_df = _assign_candidate_cells(
            distinct_df, n_vectors, quantiser, scratch_dir, tile_items
        )
        candidates_df = tasks.with_computed_columns(
            distinct_df.join(cells_df, "id"), vector, serialise, "payload binary"
        )
        linked_df = links.link_items(
            digests_df,
            distinct_df.select("digest", "id", "copies"),
            candidates_df.select("id", "copies", "cells", "payload"),
            CosineMeasure(threshold, dimension),
            scratch_dir,
            tile_items,
        )
    is_canonical = (F.col("id") == F.col("component_id")).alias("kept")
    return linked_df.select(
        F.col("id").alias(id_column), "n_links", "component_id", is_canonical
    )


@dataclass(frozen=True)
class CosineMeasure:
    """Cosine similarity measure over the original vectors, serialised as float64 bytes."""

    threshold: float
    dimension: int

    def verify(
        self, payloads: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the vector pairs that meet the similarity threshold."""
        unit_vectors = self._units(payloads)
        return (unit_vectors @ unit_vectors.T)[left, right] >= self.threshold

    def central(self, payloads: pa.ChunkedArray, sample: pa.ChunkedArray) -> np.ndarray:
        """Return a mask of the vectors within half the maximum angle of the sample median.

        By the triangle inequality for angles, any two of these vectors meet the threshold.
        """
        centre = np.median(self._units(sample), axis=0)
        min_dot_product = math.cos(math.acos(self.threshold) / 2) * np.linalg.norm(
            centre
        )
        return self._units(payloads) @ centre > min_dot_product + _SAFETY_MARGIN

    def _units(self, payloads: pa.ChunkedArray) -> np.ndarray:
        matrix = Ragged.of_binary(payloads, np.float64).values.reshape(
            -1, self.dimension
        )
        return vectors.normalise_rows(matrix)


def _assign_candidate_cells(
    df: DataFrame,
    n_vectors: int,
    quantiser: Quantiser,
    scratch_dir: str,
    max_bucket_size: int,
) -> DataFrame:
    """Return the cells of each vector that has candidates, at most one per Hamming table.

    Within a bucket, a cell is a connected component of codes linked within the Hamming radius. A
    bucket with more than ``max_bucket_size`` codes becomes a single cell that is later compared in
    tiles, so no bucket is truncated.
    """

    def encode(batch: pa.Array) -> list:
        bits = quantiser.bits(
            vectors.normalise_rows(vectors.to_matrix(batch, len(quantiser.mean)))
        )
        codes = np.packbits(
            np.pad(bits, [(0, 0), (0, 64 - bits.shape[1] % 64)]), axis=1
        )
        keys = quantiser.keys(bits).view(np.int64)
        return [
            Ragged.of_lengths(codes.reshape(-1), np.full(*codes.shape)).to_binary(),
            Ragged.of_lengths(keys.reshape(-1), np.full(*keys.shape)).to_list(),
        ]

    codes_df = tasks.with_computed_columns(
        df, F.col("vector"), encode, "code binary, keys array<long>"
    )
    codes_df = materialise(codes_df.select("id", "scope", "code", "keys"), scratch_dir)
    entries_df = codes_df.select(
        "*", F.posexplode("keys").alias("table", "key")
    ).select("id", "code", F.xxhash64("scope", "table", "key").alias("bucket"))
    buckets_df = entries_df.groupBy("bucket").agg(
        F.count("*").alias("size"), F.min("id").alias("cell")
    )
    oversized_df = materialise(
        buckets_df.where(F.col("size") > max_bucket_size).drop("size"), scratch_dir
    )
    entries_df = join_summary(
        entries_df, oversized_df, ["bucket"], "id", oversized_df.count()
    )

    n_groups = tasks.choose_group_count(
        df.sparkSession, n_vectors * quantiser.tables, _ENTRIES_PER_TASK
    )
    unassigned_df = entries_df.where("cell IS NULL").withColumn(
        "bundle", tasks.hash_bucket(n_groups, "bucket")
    )
    neighbours_df = unassigned_df.groupBy("bundle").applyInArrow(
        lambda group: _hamming_cells(group, quantiser.radius), "id long, cell long"
    )
    members_df = neighbours_df.union(
        entries_df.where("cell IS NOT NULL").select("id", "cell")
    )
    return members_df.groupBy("id").agg(F.collect_set("cell").alias("cells"))


def _hamming_cells(entries: pa.Table, radius: int) -> pa.Table:
    entries = entries.sort_by([("bucket", "ascending"), ("id", "ascending")])
    ids = entries["id"].to_numpy()
    bounds = arrays.run_bounds(entries["bucket"].to_numpy())
    codes = Ragged.of_binary(entries["code"], np.uint64).values.reshape(len(ids), -1)
    bucket_ends = np.repeat(bounds[1:], np.diff(bounds))
    roots = np.arange(len(ids))
    left = np.arange(len(ids))
    offset = 1
    while len(left := left[left + offset < bucket_ends[left]]):
        matches = left[
            arrays.count_bits(np.bitwise_xor, codes, left, left + offset) <= radius
        ]
        roots = union_edges(roots, matches, matches + offset)
        offset = offset + 1
    has_neighbours = np.bincount(roots)[roots] > 1
    return pa.table({"id": ids[has_neighbours], "cell": ids[roots[has_neighbours]]})
