"""Exact rounding of means."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(total: str, count: str, divisor: int = 1) -> Column:
    """``total / (divisor * count)`` rounded half away from zero to 2 decimals.

    Computed in integer hundredths, so ties round the same on every engine:
    603 days over 200 tasks with divisor 3 gives 1.01. Null when ``count`` is
    0 or null. ``total`` and ``count`` name integral columns.
    """
    d = f"({divisor} * {count})"
    hundredths = F.expr(f"sign({total}) * ((200 * abs({total}) + {d}) div (2 * {d}))")
    return F.when(F.col(count) > 0, hundredths.cast("double") / 100.0)
