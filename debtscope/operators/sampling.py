"""Samples that stand for all rows: each sampled row carries the weight of the rows it speaks for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PORTION = 50_000  # copies of a row that are listed at a time


def weighted_sample(df: DataFrame, value: str, size: int) -> DataFrame:
    """``size`` rows of ``df``, larger values likelier, with ``weight``; all rows, with weight 1, if there are no more.

    Priority sampling: each row gets a random number u from 0 to 1, and the rows with the largest
    ``value / u`` are chosen. The next largest such number, t, is what each chosen row stands for at
    least: its weight is ``t / value``, or 1 for larger values. Sums of ``value * weight`` over any
    group are then right on average. Values must be positive.

    The random numbers come from the rows' contents, and for repeated rows from a count of the copies,
    so the same rows give the same sample however they are distributed. Only ``size + 1`` rows are
    ever gathered, since each task keeps its own best ones.
    """
    copies = df.groupBy(*df.columns).agg(F.count("*").alias("__copies"))
    portions = F.explode(F.sequence(F.lit(0), F.floor((F.col("__copies") - 1) / PORTION)))
    start = F.col("__portion") * PORTION
    rows = copies.withColumn("__portion", portions).withColumn(
        "__copy", F.explode(F.sequence(start + 1, F.least(start + PORTION, F.col("__copies"))))
    )
    contents = F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})
    drawn = (F.shiftrightunsigned(F.xxhash64(contents, "__copy"), 11) + 0.5) / float(1 << 53)
    best = rows.withColumn("__priority", F.col(value) / drawn).orderBy(F.desc("__priority"), *df.columns, "__copy").limit(size + 1)
    drawn_rows = Window.partitionBy(F.lit(0))  # no more than size + 1
    more, limit = F.count("*").over(drawn_rows) > size, F.min("__priority").over(drawn_rows)
    place = F.row_number().over(drawn_rows.orderBy(F.desc("__priority"), *df.columns, "__copy"))
    chosen = best.select(*df.columns, more.alias("__more"), limit.alias("__limit"), place.alias("__place")).where(F.col("__place") <= size)
    weight = F.when(F.col("__more"), F.greatest(F.lit(1.0), F.col("__limit") / F.col(value))).otherwise(1.0)
    return chosen.select(*df.columns, weight.alias("weight"))


def estimated_totals(sample: DataFrame, group: str, value: str) -> DataFrame:
    """(``group``, total, low, high): each group's estimated total, and bounds four standard errors away.

    ``sample`` comes from ``weighted_sample``. No total is below what was sampled of it. Groups of which
    no row was drawn are missing: they are small.
    """
    variance = F.sum(F.col(value) * F.col(value) * F.col("weight") * (F.col("weight") - 1))
    sums = sample.groupBy(group).agg(F.sum(F.col(value) * F.col("weight")).alias("total"), F.sum(value).alias("seen"), variance.alias("variance"))
    error = 4 * F.sqrt("variance")
    return sums.select(group, "total", F.greatest("seen", F.col("total") - error).alias("low"), (F.col("total") + error).alias("high"))
