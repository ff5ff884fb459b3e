"""Robust outlier scores from exact medians of groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Scale that makes the median absolute deviation estimate a normal standard deviation.
MAD_SCALE = 1.4826


def robust_scores(df: DataFrame, groups: Sequence[str], x: str) -> DataFrame:
    """Add ``score`` = |x − median| / (1.4826 × MAD) per group, NULL where the MAD is 0.

    The medians are exact: Spark counts a group's distinct values in one task, so groups must be of
    a size that does not grow with the data, such as the observations of one indicator and year. Both
    medians come from one shuffle, and ``df`` is read once.
    """
    group = Window.partitionBy(*groups)
    deviating = df.withColumn("__off", F.abs(F.col(x) - F.median(x).over(group)))
    scored = deviating.withColumn("__mad", F.median("__off").over(group))
    score = F.when(F.col("__mad") > 0, F.col("__off") / (F.lit(MAD_SCALE) * F.col("__mad")))
    return scored.withColumn("score", score).drop("__off", "__mad")
