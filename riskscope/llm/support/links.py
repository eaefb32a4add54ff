"""Verification stage of a similarity self-join: compute link counts and connected components.

Exact duplicates are grouped, and only each group's representative (its smallest id) is searched.
Candidate generation assigns each representative to a few cells (blocking keys), so that any pair
that may link shares a cell. Pairs exist only within a task: each cell is compared in tiles of
bounded size, and each tile returns one row per linked item.

A hot cell, one too large for a single tile, usually holds a cluster of near-duplicates. One pass
finds its *core*: the items so close to its centre that every pair must link or, when links are not
counted, items already known to be connected. Core items are never compared with each other, so a
hot cell costs its size times the number of non-core items.
"""

from collections.abc import Callable
from functools import partial
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskscope.llm.support.arrays import Ragged, intersection_sizes
from riskscope.llm.support.components import connected_components, union_edges
from riskscope.operators.joins import (
    explode_salts,
    join_lookup,
    join_summary,
    salt_from_id,
)
from riskscope.operators.picking import best_per_group
from riskscope.sources.storage import checkpoint, materialise

# Approximate size limits for each side of a tile, in items and in payload bytes.
TILE_ITEMS = 768
TILE_BYTES = 4 << 20

# Takes payloads and a sample of their hot cell, and returns a mask of the payloads in its core.
type CoreTest = Callable[[pa.ChunkedArray, pa.ChunkedArray], np.ndarray]


class SimilarityMeasure(Protocol):
    """Interface for comparing items by payload similarity."""

    def verify(
        self, payloads: pa.ChunkedArray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the ``(left, right)`` index pairs that are similar enough to link."""

    def central(self, payloads: pa.ChunkedArray, sample: pa.ChunkedArray) -> np.ndarray:
        """Return a mask of the items so close to the sample's centre that any two of them link."""


def group_exact_duplicates(items: DataFrame) -> DataFrame:
    """Return the smallest ``id`` and the number of ``copies`` for each non-null ``digest``."""
    non_null = items.where(F.col("digest").isNotNull())
    return non_null.groupBy("digest").agg(
        F.min("id").alias("id"), F.count("*").alias("copies")
    )


def link_items(
    items: DataFrame,
    duplicate_groups: DataFrame,
    candidates: DataFrame,
    measure: SimilarityMeasure,
    folder: str,
    tile_items: int = TILE_ITEMS,
    count_links: bool = True,
) -> DataFrame:
    """Add ``component_id`` and, if ``count_links``, ``n_links`` to items ``(id, digest, ...)``.

    ``candidates`` holds the representatives' ``id``, ``copies``, ``cells`` and ``payload``.
    Items with a null digest have no links. The result is checkpointed, and intermediate results
    are written under ``folder``.
    """
    in_core = (
        measure.central
        if count_links
        else partial(_links_to_largest_component, measure)
    )
    edges = _find_links(
        materialise(candidates, folder), measure, in_core, folder, tile_items
    )
    roots = connected_components(edges.where("root < id").select("id", "root"), folder)
    combined = duplicate_groups.unionByName(edges.drop("root"), True).unionByName(
        roots, True
    )
    group_stats = combined.groupBy("id").agg(
        F.max("digest").alias("digest"),
        (F.max("copies") - 1 + F.coalesce(F.sum("links"), F.lit(0))).alias("n_links"),
        F.coalesce(F.min("root"), "id").alias("component_id"),
    )
    linked = join_lookup(items, group_stats.drop("id"), ["digest"], "id").drop("digest")
    defaults = {"n_links": F.lit(0), "component_id": F.col("id")}
    linked = linked.withColumns(
        {name: F.coalesce(name, defaults[name]) for name in defaults}
    )
    return checkpoint(linked if count_links else linked.drop("n_links"))


def _find_links(
    candidates: DataFrame,
    measure: SimilarityMeasure,
    in_core: CoreTest,
    folder: str,
    tile_items: int,
) -> DataFrame:
    """Return ``(id, root)`` edges with partial ``links`` counts, to be summed per ``id``."""
    with_core = candidates.withColumn("core", F.lit(None).cast("long"))
    cores = None
    members, num_hot_cells = _members(with_core, folder, tile_items)
    if num_hot_cells:
        cores = _find_cores(members, num_hot_cells, in_core, folder)
        with_core = candidates.join(
            cores.select("id", F.col("root").alias("core")), "id", "left"
        )
        members, _ = _members(materialise(with_core, folder), folder, tile_items)
    tiles = _build_tiles(members).groupBy("cell", "low", "high")
    edges = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, measure), "id long, root long, links long"
    )
    return materialise(edges if cores is None else edges.unionByName(cores), folder)


def _members(
    candidates: DataFrame, folder: str, tile_items: int
) -> tuple[DataFrame, int]:
    """Return one row per candidate and cell with the cell's layout, and the number of hot cells.

    Only hot cells have a ``load``, measured in tile sides. A hot cell's ``main_core`` is split
    into ``core_parts`` parts, and its remaining members into ``loose_parts`` parts.
    """
    members = candidates.withColumn("cell", F.explode("cells"))
    load = F.greatest(
        F.count("*") / tile_items, F.sum(F.length("payload")) / TILE_BYTES
    )
    loads = members.groupBy("cell", "core").agg(load.alias("load"))
    largest_core = F.max(F.when(F.col("core").isNotNull(), F.struct("load", "core")))
    cells = loads.groupBy("cell").agg(
        F.sum("load").alias("load"), largest_core.alias("main")
    )
    core_load = F.coalesce("main.load", F.lit(0))
    layouts = cells.where("load > 1").select(
        *("cell", "load"),
        F.col("main.core").alias("main_core"),
        F.ceil(core_load).alias("core_parts"),
        F.greatest(F.ceil(F.col("load") - core_load), F.lit(1)).alias("loose_parts"),
    )
    layouts = materialise(layouts, folder)
    num_hot_cells = layouts.count()
    members = join_summary(members, layouts, ["cell"], "id", num_hot_cells)
    return members.fillna({"core_parts": 0, "loose_parts": 1}), num_hot_cells


def _find_cores(
    members: DataFrame, num_hot_cells: int, in_core: CoreTest, folder: str
) -> DataFrame:
    """Return each core member's ``id``, ``root`` (the core's smallest id) and in-core ``links``.

    Each item is tested only in its most heavily loaded cell, so cores are disjoint. Every part of
    that cell is compared against the same sample: the cell's first part.
    """

    def filter_core(rows: pa.Table) -> pa.Table:
        sample = rows.filter(pc.field("part") == 0).sort_by("id")
        part_rows = rows.filter(pc.field("part") == pc.field("lane"))
        candidates = part_rows.select(["id", "copies", "cell"])
        if len(sample) == 0 or len(part_rows) == 0:
            return candidates.slice(0, 0)
        return candidates.filter(in_core(part_rows["payload"], sample["payload"]))

    hot_members = members.where("load IS NOT NULL").drop(
        "cells", "core", "main_core", "core_parts"
    )
    primary_cells = best_per_group(hot_members, ["id"], ["load", "cell"])
    num_parts = F.col("loose_parts")
    part = F.col("part")
    target_parts = F.sequence(part, F.when(part == 0, num_parts - 1).otherwise(part))
    salted = primary_cells.withColumn("part", salt_from_id("id", num_parts)).withColumn(
        "lane", F.explode(target_parts)
    )
    cores = salted.groupBy("cell", "lane").applyInArrow(
        filter_core, "id long, copies long, cell long"
    )
    cores = materialise(cores, folder)
    totals = cores.groupBy("cell").agg(
        F.min("id").alias("root"), F.sum("copies").alias("total")
    )
    links = (F.col("total") - F.col("copies")).alias("links")
    return join_summary(cores, totals, ["cell"], "id", num_hot_cells).select(
        "id", "root", links
    )


def _links_to_largest_component(
    measure: SimilarityMeasure, payloads: pa.ChunkedArray, sample: pa.ChunkedArray
) -> np.ndarray:
    """Return a mask of the items that link to the sample's largest connected component."""
    left, right = np.triu_indices(len(sample))
    is_linked = measure.verify(sample, left, right)
    roots = union_edges(np.arange(len(sample)), left[is_linked], right[is_linked])
    component = sample.filter(roots == np.bincount(roots).argmax())
    left, right = np.indices((len(payloads), len(component))).reshape(2, -1)
    combined = pa.chunked_array(payloads.chunks + component.chunks)
    return (
        measure.verify(combined, left, len(payloads) + right)
        .reshape(-1, len(component))
        .any(axis=1)
    )


def _build_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for each pair of parts in a cell, skipping pairs within the main core."""
    n_loose = F.col("loose_parts")
    n_core = F.col("core_parts")
    in_main_core = F.col("core") == F.col("main_core")
    part = F.when(in_main_core, n_loose + salt_from_id("id", n_core)).otherwise(
        salt_from_id("id", n_loose)
    )
    salted = members.select(
        *("cell", "id", "copies", "payload"),
        F.coalesce("core", "id").alias("core"),
        F.filter("cells", lambda other: other < F.col("cell")).alias("earlier"),
        part.alias("part"),
        explode_salts(F.when(in_main_core, n_loose).otherwise(n_loose + n_core)).alias(
            "other"
        ),
    )
    return salted.withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )


def _compare_tile(tile: pa.Table, measure: SimilarityMeasure) -> pa.Table:
    tile = tile.sort_by("id")
    columns = "id", "copies", "core", "part", "other"
    ids, copies, core, part, other = (tile[name].to_numpy() for name in columns)
    left, right = np.nonzero(
        np.triu((part[:, None] == other) & (core[:, None] != core), 1)
    )

    # Deduplicate pairs that share several cells by counting them only in the first one.
    earlier_cells = Ragged.of_lengths(
        pc.list_flatten(tile["earlier"]).to_numpy(),
        pc.list_value_length(tile["earlier"]).to_numpy(),
    )
    is_first_shared_cell = intersection_sizes(earlier_cells, left, right) == 0
    left = left[is_first_shared_cell]
    right = right[is_first_shared_cell]
    if len(left):
        is_linked = measure.verify(tile["payload"], left, right)
        left, right = left[is_linked], right[is_linked]

    links = np.zeros(len(ids), np.int64)
    np.add.at(links, left, copies[right])
    np.add.at(links, right, copies[left])
    roots = ids[union_edges(np.arange(len(ids)), left, right)]
    has_links = links > 0
    return pa.table(
        {"id": ids[has_links], "root": roots[has_links], "links": links[has_links]}
    )
