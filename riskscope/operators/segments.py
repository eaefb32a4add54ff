"""Exact totals over contiguous segments of a sort order, such as deciles, without a global sort.

Rows are bucketed into ranges by sort key, and one pass aggregates every *cell*: the rows of one
group in one range. Nearly all cells fall within a single segment, so their partial sums suffice.
Only cells that span a segment boundary are read again and sorted, each independently. With many
ranges, these hold a small fraction of the rows, and none is larger than a range.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskscope.operators.joins import broadcast_if_small
from riskscope.operators.ranges import RangeBoundaries
from riskscope.sources.storage import checkpoint

# Maps a row's 1-based position in its group and the group size to the row's segment.
# Must be monotonically non-decreasing in the position.
type SegmentRule = Callable[[Column, Column], Column]

MIN_RANGES = 128
RANGES_PER_SEGMENT = 8


def segment_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    measures: Mapping[str, Column],
    segment_rule: SegmentRule,
    has_copies: bool = False,
    sample_from: DataFrame | None = None,
    num_segments: int = 1,
) -> DataFrame:
    """Return the row count (``rows``) and the sum of each measure per group and ``segment``.

    The result also includes ``group_size`` and the segment's ``last_position``. The ascending sort
    keys in ``order`` must be unique within a group, except for exact duplicate rows, which are
    deduplicated if ``has_copies`` is set. Pass ``num_segments`` when there are many segments, so
    that most ranges still fall within a single one.
    """
    min_ranges = max(MIN_RANGES, RANGES_PER_SEGMENT * num_segments)
    boundaries = RangeBoundaries.of(
        df if sample_from is None else sample_from, order, min_ranges
    )
    cell_keys = [*by, "_range"]
    all_measures = {"rows": F.lit(1).cast("long"), **measures}
    last_position = F.col("last_position")
    group_size = F.col("group_size")

    def deduplicate(input_df: DataFrame) -> DataFrame:
        return input_df.distinct() if has_copies else input_df

    def assign_ranges(input_df: DataFrame) -> DataFrame:
        return boundaries.place(input_df, "_range")

    # These windows only process one row per range in each group.
    running_window = Window.partitionBy(*by).orderBy("_range")
    group_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    row_count = F.sum("rows")
    cells = checkpoint(
        assign_ranges(deduplicate(df))
        .groupBy(*cell_keys)
        .agg(*(F.sum(measure).alias(name) for name, measure in all_measures.items()))
        .withColumns(
            {
                "last_position": row_count.over(running_window),
                "group_size": row_count.over(group_window),
            }
        )
        .withColumn("_before", last_position - F.col("rows"))
    )

    spans_boundary = segment_rule(F.col("_before") + 1, group_size) != segment_rule(
        last_position, group_size
    )
    # Use a struct key so that the join is null-safe for group values.
    join_key = F.struct(*cell_keys).alias("_cell")
    boundary_cells = broadcast_if_small(
        cells.where(spans_boundary).select(join_key, "_before", group_size)
    )
    cell_window = Window.partitionBy("_cell").orderBy(*order)
    boundary_rows = deduplicate(
        assign_ranges(df).select("*", join_key).join(boundary_cells, "_cell")
    ).select(
        *by,
        *(measure.alias(name) for name, measure in all_measures.items()),
        (F.col("_before") + F.row_number().over(cell_window)).alias("last_position"),
        group_size,
    )

    partial_sums = boundary_rows.unionByName(
        cells.where(~spans_boundary).select(*boundary_rows.columns)
    )
    return partial_sums.groupBy(
        *by, group_size, segment_rule(last_position, group_size).alias("segment")
    ).agg(
        *(F.sum(name).alias(name) for name in all_measures),
        F.max(last_position).alias("last_position"),
    )
