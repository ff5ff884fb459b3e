"""One-step forecasts of annual series from per-series aggregates.

The model is a damped log-linear trend: the growth rate is the least-squares slope of log value
on year over the training years, and the forecast moves the last value by a fraction
(``damping``) of that growth per year ahead. Annual debt series move like random walks with
drift, so the full trend over-shoots and the last value alone ignores the drift; a damped trend
sits between them. How much damping is right is tried out on the last year before the target, which
is forecast from the years before it. Slopes come from sums (n, Σt, Σx, Σt², Σtx) in one aggregation,
so no series is ever gathered in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Shares of the fitted growth rate that may be carried into the forecast; 0 repeats the last value.
DAMPINGS = (0.0, 0.1, 0.2, 0.3, 0.5, 0.75, 1.0)


def choose_damping(points: DataFrame, series: Sequence[str], target_year: int, min_years: int = 5, **columns: str) -> float:
    """The damping whose forecasts of the year before ``target_year`` have the smallest median relative error."""
    errors = []
    for damping in DAMPINGS:
        tried = damped_log_trend_forecast(points, series, target_year - 1, min_years, damping, **columns)
        errors.append(tried.select(F.lit(damping).alias("damping"), F.abs(F.col("predicted") / F.col("actual") - 1).alias("error")))
    every = errors[0]
    for other in errors[1:]:
        every = every.union(other)
    found = every.groupBy("damping").agg(F.percentile_approx("error", 0.5, 100_000).alias("error")).collect()
    return min(found, key=lambda r: (r.error, r.damping)).damping if found else 0.0


def damped_log_trend_forecast(
    points: DataFrame,
    series: Sequence[str],
    target_year: int,
    min_years: int = 5,
    damping: float = 0.0,
    year: str = "year",
    value: str = "value",
) -> DataFrame:
    """Forecast ``target_year`` for each series from its years before it.

    ``points`` holds one positive ``value`` per series and year. Series need at least
    ``min_years`` training years and a value in ``target_year`` (the actual). Returns the
    series columns, ``predicted`` and ``actual``.
    """
    t = (F.col(year) - F.lit(target_year)).cast("double")
    x = F.log(F.col(value))
    train = F.col(year) < target_year
    stats = points.groupBy(*series).agg(
        F.count(F.when(train, F.lit(1))).alias("__n"),
        F.sum(F.when(train, t)).alias("__st"),
        F.sum(F.when(train, x)).alias("__sx"),
        F.sum(F.when(train, t * t)).alias("__stt"),
        F.sum(F.when(train, t * x)).alias("__stx"),
        F.max_by(F.when(train, F.struct(F.col(year).alias("y"), F.col(value).alias("v"))), F.when(train, F.col(year))).alias(
            "__last"
        ),
        F.sum(F.when(F.col(year) == target_year, F.col(value))).alias("actual"),
    )
    denom = F.col("__n") * F.col("__stt") - F.col("__st") * F.col("__st")
    slope = F.when(denom > 0, (F.col("__n") * F.col("__stx") - F.col("__st") * F.col("__sx")) / denom).otherwise(0.0)
    horizon = (F.lit(target_year) - F.col("__last.y")).cast("double")
    predicted = F.col("__last.v") * F.exp(F.lit(damping) * slope * horizon)
    return stats.where((F.col("__n") >= min_years) & F.col("actual").isNotNull()).select(
        *series, predicted.alias("predicted"), "actual"
    )
