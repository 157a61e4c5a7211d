"""Win rate expressions. Percentages use integer arithmetic to avoid floating-point rounding errors."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncated_percent(wins: str, count: str) -> Column:
    """Return ``100 * wins / count`` truncated to one decimal (2 of 3 gives 66.6), or 0 if the count is 0."""
    return F.expr(f"if({count} > 0, (1000L * {wins} div {count}) / 10D, 0D)")


def rounded_percent(wins: str, count: str) -> Column:
    """Return ``100 * wins / count`` rounded half up to one decimal (23 of 80 gives 28.8)."""
    return F.expr(
        f"if({count} > 0, ((2000L * {wins} + {count}) div (2L * {count})) / 10D, 0D)"
    )


def exact_ratio_sort_keys(wins: str = "win", count: str = "count") -> list[Column]:
    """Return two sort keys that together order rows by the exact value of ``wins / count``.

    The double key resolves nearly all comparisons, but distinct ratios can collide once counts exceed
    100 million. The decimal tiebreaker has 24 decimal places, enough for counts up to a trillion.
    """
    return [
        F.expr(f"try_divide({wins}, {count})"),
        F.expr(
            f"try_divide(try_cast({wins} AS decimal(14, 0)), cast({count} AS decimal(23, 0)))"
        ),
    ]


def wilson_interval(wins: str, count: str, z: float = 1.96) -> tuple[Column, Column]:
    """Return the lower and upper bounds of the Wilson score interval, without continuity correction."""
    ratio = f"({wins} / {count})"
    centre = f"{ratio} + {z}D * {z}D / (2D * {count})"
    margin = f"{z}D * sqrt({ratio} * (1 - {ratio}) / {count} + {z}D * {z}D / (4D * {count} * {count}))"
    denominator = f"(1 + {z}D * {z}D / {count})"
    # Use exactly 0 for no wins and 1 for all wins, so that floating-point error does not break ties.
    return (
        F.expr(f"if({wins} = 0, 0D, ({centre} - {margin}) / {denominator})"),
        F.expr(f"if({wins} = {count}, 1D, ({centre} + {margin}) / {denominator})"),
    )


def finite_or_null(expr: str) -> Column:
    """Return the value of a SQL expression, or null if it is NaN or infinite."""
    return F.expr(f"if(abs({expr}) < double('inf'), {expr}, NULL)")
