"""Exact ranks and running totals within groups of any size.

``Window.partitionBy(model).orderBy(score)`` sorts all of a model's rows in one task. This module
range-partitions the sort keys first, so a window covers only one *cell*: the rows of one group in
one range. Cross-cell values come from a summary table with one row per cell, which is aggregated
before its shuffle and joined on the window's existing partitioning. The data rows are shuffled
once, and no cell is larger than a range, however skewed the groups are.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from riskscope.functions.sql_text import quoted
from riskscope.operators.ranges import RangeBoundaries
from riskscope.settings import validate_count

_RANGE, _GROUP = "_range", "_group"


@dataclass(frozen=True)
class OrderedGroups:
    """A DataFrame whose groups are ordered and split into cells. Create one with :meth:`of`.

    ``rows`` accumulates the added columns. ``plain`` holds the same rows without them, so that the
    per-cell aggregates do not depend on a sort.
    """

    rows: DataFrame
    plain: DataFrame
    group: tuple[str, ...]
    order: tuple[Column, ...]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        by: Sequence[str],
        order: Sequence[Column],
        sample_from: DataFrame | None = None,
    ) -> Self:
        """Order each group by the ``order`` keys, ascending; negate a numeric key for descending.

        The sort keys must be unique within a group, and ``df`` must be deterministic, returning
        the same rows on recomputation.
        """
        # A struct key makes joins null-safe on the group columns without changing the partitioning.
        packed = df.withColumn(_GROUP, F.struct(*by)).drop(*by) if by else df
        unordered = cls(packed, packed, (_GROUP,) if by else (), ())
        return unordered.reordered(order, df if sample_from is None else sample_from)

    def reordered(self, order: Sequence[Column], sample_from: DataFrame) -> Self:
        """Apply a new sort order, keeping any previously added columns."""
        ranges = RangeBoundaries.of(sample_from, order)
        plain = ranges.place(self.plain, _RANGE)
        rows = plain if self.rows is self.plain else ranges.place(self.rows, _RANGE)
        return replace(self, rows=rows, plain=plain, order=tuple(order))

    def with_running_totals(self, measures: Mapping[str, Column]) -> Self:
        """Add ``running_<name>`` (including the current row) and ``total_<name>`` per measure."""
        preceding_cells = self._across_cells.rowsBetween(Window.unboundedPreceding, -1)
        all_cells = self._across_cells.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        running_window = self._in_cell.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        cell_totals = self.plain.groupBy(*self._cell).agg(
            *(F.sum(expr).alias(name) for name, expr in measures.items())
        )
        offsets = cell_totals.select(
            *self._cell,
            *(
                F.sum(name).over(preceding_cells).alias(f"_before_{name}")
                for name in measures
            ),
            *(F.sum(name).over(all_cells).alias(f"total_{name}") for name in measures),
        )
        windowed = self.rows.withColumns(
            {
                f"running_{name}": F.sum(expr).over(running_window)
                for name, expr in measures.items()
            }
        )
        running_totals = {
            f"running_{name}": F.expr(f"running_{name} + coalesce(_before_{name}, 0)")
            for name in measures
        }
        rows = self._join(windowed, offsets).withColumns(running_totals)
        return replace(self, rows=rows.drop(*(f"_before_{name}" for name in measures)))

    def with_positions(
        self, position: str = "position", size: str = "group_size"
    ) -> Self:
        """Add the 1-based row number within each group and the group's row count."""
        numbered = self.with_running_totals({"row": F.lit(1)}).rows
        return replace(
            self,
            rows=numbered.withColumnsRenamed(
                {"running_row": position, "total_row": size}
            ),
        )

    def with_next(self, name: str, *columns: str) -> Self:
        """Add a struct of ``columns`` from the group's next row (lead); null for the last row."""
        values = F.struct(*columns)
        first_rows = self.plain.groupBy(*self._cell).agg(
            F.min_by(values, F.struct(*self.order)).alias("_head")
        )
        next_first_rows = first_rows.withColumn(
            "_head", F.lead("_head").over(self._across_cells)
        )
        windowed = self.rows.withColumn(name, F.lead(values).over(self._in_cell))
        rows = self._join(windowed, next_first_rows).withColumn(
            name, F.coalesce(name, "_head")
        )
        return replace(self, rows=rows.drop("_head"))

    def where(self, condition: Column) -> Self:
        """Filter the rows. They stay in their cells, so renumbering them needs no shuffle."""
        filtered = self.rows.where(condition)
        return replace(self, rows=filtered, plain=filtered)

    def to_frame(self) -> DataFrame:
        """Return a DataFrame with the grouping columns restored and all added columns."""
        unpacked = self.rows.select(*(f"{name}.*" for name in self.group), "*")
        return unpacked.drop(*self._cell)

    @property
    def _cell(self) -> list[str]:
        return [_RANGE, *self.group]

    @property
    def _in_cell(self) -> WindowSpec:
        return Window.partitionBy(*self._cell).orderBy(*self.order)

    @property
    def _across_cells(self) -> WindowSpec:
        """Window over a group's cells: one row per range, or about one per million input rows."""
        return Window.partitionBy(*self.group).orderBy(_RANGE)

    def _join(self, rows: DataFrame, cell_summary: DataFrame) -> DataFrame:
        """Sort-merge join a per-cell summary, reusing the window's partitioning and sort order."""
        return rows.join(cell_summary.hint("merge"), self._cell)


def with_positions(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``position`` (1-based row number per group by ascending keys) and ``group_size``."""
    return OrderedGroups.of(df, by, order, sample_from).with_positions().to_frame()


def with_value_bins(
    counts: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    weight_column: str,
    bins: int,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add ``value_bin``, an index below ``2 * bins``, to counts with one row per distinct value.

    Values are binned by weighted quantile: the share of the group's weight below them. A value
    frequent enough to fill a bin gets its own, so that drift between it and its rarer neighbours
    on either side is detectable. Many bin indices are unused.
    """
    validate_count("bins", bins, minimum=2)
    ordered = OrderedGroups.of(counts, by, order, sample_from)
    cumulative = ordered.with_running_totals(
        {"weight": F.col(weight_column)}
    ).to_frame()
    weight = quoted(weight_column)
    total = "greatest(total_weight, 1)"
    quantile_bin = (
        f"least((running_weight - {weight}) * {bins} div {total}, {bins} - 1)"
    )
    bin_index = F.expr(f"2 * {quantile_bin} + int({weight} * {bins} >= {total})")
    return cumulative.withColumn("value_bin", bin_index).drop(
        "running_weight", "total_weight"
    )
