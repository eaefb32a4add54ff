"""Distributed connected components, computed without collecting the graph to the driver."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.llm.support.tasks import hash_bucket, ship_package
from riskscope.operators.joins import join_lookup
from riskscope.sources.storage import materialise

EDGES_PER_GROUP = 1_000_000


def union_edges(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Add edges to a union-find forest in which each node points to its tree's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots


def connected_components(
    edges: DataFrame, folder: str, edges_per_group: int = EDGES_PER_GROUP
) -> DataFrame:
    """Return one edge from each non-root node to the smallest node in its component.

    Input edges are ``(id, root)`` with ``root < id``. Each iteration contracts bounded groups of
    edges into stars and then applies pointer jumping, so paths shrink geometrically. Edges are
    grouped by their larger endpoint, so even the largest star's centre does not become a hot key.
    Each iteration is materialised under ``folder``.
    """
    ship_package(edges.sparkSession)
    n_edges = edges.count()
    while n_edges:
        grouped = edges.withColumn(
            "part", hash_bucket(-(-n_edges // edges_per_group), "id")
        ).groupBy("part")
        stars = materialise(
            grouped.applyInArrow(_contract_edges, "id long, root long"), folder
        )
        if n_edges <= edges_per_group:
            return stars
        parents = stars.groupBy(F.col("id").alias("root")).agg(
            F.min("root").alias("next")
        )
        joined = materialise(join_lookup(stars, parents, ["root"], "id"), folder)
        edges = joined.select("id", F.coalesce("next", "root").alias("root"))
        totals = joined.agg(F.count("*"), F.count_distinct("id"), F.count("next"))
        n_edges, n_nodes, n_updated = totals.first()
        if n_edges == n_nodes and not n_updated:
            break
    return edges


def _contract_edges(edges: pa.Table) -> pa.Table:
    endpoints = np.stack([edges["id"].to_numpy(), edges["root"].to_numpy()])
    nodes, local_ids = np.unique(endpoints, return_inverse=True)
    roots = nodes[union_edges(np.arange(len(nodes)), *local_ids.reshape(2, -1))]
    return pa.table({"id": nodes[roots != nodes], "root": roots[roots != nodes]})
