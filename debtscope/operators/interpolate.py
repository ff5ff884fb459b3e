"""Straight-line interpolation of missing years inside a series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fill_gaps(points: DataFrame, series: Sequence[str], period: str, value: str) -> DataFrame:
    """For every missing integer period strictly between two present ones, the interpolated value.

    ``points`` holds one row per series and period. Each present period is paired with the next
    one (a window over the series' own few points), and the periods in between are generated
    with ``sequence`` and ``explode``; nothing outside a series' span is produced.
    """
    w = Window.partitionBy(*series).orderBy(period)
    paired = points.select(
        *series,
        F.col(period).alias("__ya"),
        F.col(value).alias("__a"),
        F.lead(period).over(w).alias("__yb"),
        F.lead(value).over(w).alias("__b"),
    ).where(F.col("__yb") - F.col("__ya") > 1)
    filled = paired.select(
        *series,
        "__ya",
        "__a",
        "__yb",
        "__b",
        F.explode(F.sequence(F.col("__ya") + 1, F.col("__yb") - 1)).alias(period),
    )
    interp = F.col("__a") + (F.col("__b") - F.col("__a")) * (F.col(period) - F.col("__ya")) / (
        F.col("__yb") - F.col("__ya")
    )
    return filled.select(*series, period, interp.alias(value))
