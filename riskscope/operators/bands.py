"""Equal-count score bands.

The row at zero-based position i of N is in band ``i * min(k, N) div N + 1``. Unlike ``ntile``,
which puts all larger bands first, this spreads them evenly. Tied scores are ordered by id and may
fall in different bands.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskscope.functions.outcomes import squared_error
from riskscope.operators.ordering import OrderedGroups
from riskscope.operators.segments import SegmentRule, segment_totals
from riskscope.schema import LABEL, SCORE
from riskscope.settings import validate_count


def descending_risk_order(id_column: str) -> list[Column]:
    """Return the sort keys for risk ranks and risk bands."""
    return [-F.col(SCORE), F.col(id_column)]


def ascending_risk_order(id_column: str) -> list[Column]:
    """Return the sort keys for calibration bins."""
    return [F.col(SCORE), F.col(id_column)]


def equal_count_band_rule(bands: int) -> SegmentRule:
    """Return a rule that maps a 1-based row position to its 1-based band."""
    validate_count("bands", bands, minimum=2)

    def assign_band(position: Column, group_size: Column) -> Column:
        return (
            F.call_function(
                "div", (position - 1) * F.least(F.lit(bands), group_size), group_size
            )
            + 1
        )

    return assign_band


def with_bands(
    scored: DataFrame,
    id_column: str,
    by: Sequence[str] = (),
    bands: int = 10,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add each row's ``risk_rank``, ``risk_band`` and ``calibration_bin``. No label is needed."""
    band_rule = equal_count_band_rule(bands)
    group_size = F.col("group_size")
    sample_source = scored if sample_from is None else sample_from
    ranked = (
        OrderedGroups.of(scored, by, descending_risk_order(id_column), sample_source)
        .with_positions("risk_rank", "ranked_rows")
        .reordered(ascending_risk_order(id_column), sample_source)
        .with_positions()
        .to_frame()
    )
    return ranked.select(
        *scored.columns,
        "risk_rank",
        band_rule(F.col("risk_rank"), group_size).alias("risk_band"),
        band_rule(F.col("position"), group_size).alias("calibration_bin"),
    )


def band_totals(
    scored: DataFrame,
    id_column: str,
    by: Sequence[str],
    order: Sequence[Column],
    band_rule: SegmentRule,
    has_copies: bool = False,
    sample_from: DataFrame | None = None,
    bands: int = 1,
) -> DataFrame:
    """Sum ``positives``, ``scores`` and ``squared_errors`` via ``segments.segment_totals``."""
    measures = {
        "positives": F.col(LABEL).cast("long"),
        "scores": F.col(SCORE),
        "squared_errors": squared_error(),
    }
    projected = scored.select(*by, id_column, LABEL, SCORE)
    return segment_totals(
        projected, by, order, measures, band_rule, has_copies, sample_from, bands
    )
