"""General analytical building blocks: grouped measures, top-k, shares, running totals, changes.

Every named analysis is a thin call to one of these with its own column names. All of them are
built from Spark expressions so that they run inside whole-stage code generation, aggregate
map-side before any shuffle, and never gather a group into one task, except ``running_total``,
which needs per-partition sequential state and uses Arrow batches for it.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType


def _c(name: str | Column) -> Column:
    return F.col(f"`{name}`") if isinstance(name, str) else name


def grouped_sum(df: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Sum of ``value`` per key combination; NULL keys form their own group."""
    return df.groupBy(*[_c(k) for k in keys]).agg(F.sum(_c(value)).alias(out))


def computed_once(groups: DataFrame) -> DataFrame:
    """``groups`` as a checkpoint, for aggregates that several parts of a query read.

    Spark would otherwise read all rows once for each part. Meant for results of an aggregation, since
    a checkpoint repeats what follows the last shuffle.
    """
    return groups.checkpoint(eager=True)


def top_k(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` (planned as a single take-ordered step)."""
    return df.orderBy(*order).limit(n)


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    n: int,
    position: str | None = None,
) -> DataFrame:
    """The first ``n`` rows of each group in ``order``.

    A row-number filter over a partitioned window: Spark plans it with a group limit on both
    sides of the shuffle, so a hot group sends at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*[_c(g) for g in group]).orderBy(*order)
    rn = "__rn" if position is None else position
    out = df.withColumn(rn, F.row_number().over(w)).where(F.col(rn) <= n)
    if position is None:
        return out.drop(rn)
    return out.withColumn(position, F.col(position).cast("long"))


def largest_rows(df: DataFrame, group: str, value: str, n: int) -> DataFrame:
    """The rows of ``df`` that can be among the ``n`` with the largest ``value`` of their group, and few others.

    Each group is dealt into parts. The ``n`` largest maxima of its parts are different rows, so none of
    the ``n`` largest values is below them. Tasks keep one maximum for each part and sort nothing, however
    many rows they read. NULL values stay, as do all rows of groups with too few parts.
    """
    part = F.pmod(F.xxhash64(*[_c(c) for c in df.columns]), F.lit(4 * n))
    parts = df.groupBy(_c(group).alias("__group"), part.alias("__part")).agg(F.max(_c(value)).alias("__most"))
    limits = parts.groupBy("__group").agg(F.get(F.sort_array(F.collect_list("__most"), asc=False), F.lit(n - 1)).alias("__limit"))
    limited = df.join(F.broadcast(limits.where("__limit IS NOT NULL")), _c(group).eqNullSafe(F.col("__group")), "left")
    return limited.where(F.col("__limit").isNull() | _c(value).isNull() | (_c(value) >= F.col("__limit"))).select(*[_c(c) for c in df.columns])


def share(numerator: Column, denominator: Column, scale: float = 1.0) -> Column:
    """``numerator / denominator * scale``, NULL when the denominator is 0 or NULL."""
    ratio = F.try_divide(numerator, denominator)
    return ratio * F.lit(scale) if scale != 1.0 else ratio


def period_change(
    df: DataFrame,
    series: Sequence[str],
    period: str,
    value: str,
    out: str,
    scale: float = 100.0,
) -> DataFrame:
    """Percent change of ``value`` from the series' previous available period.

    The previous period is the nearest earlier one present, however far back; the first period
    of a series and a previous value of 0 give NULL. ``df`` must already hold one row per series
    and period (aggregate first), so the window sorts only aggregated rows.
    """
    w = Window.partitionBy(*[_c(s) for s in series]).orderBy(_c(period))
    prev = F.lag(_c(value)).over(w)
    return df.withColumn(out, (F.try_divide(_c(value), prev) - F.lit(1.0)) * F.lit(scale))


def _local_scans(groups: Sequence[str], value: str, out: str, op: str, exclusive: bool):
    """Per-partition scans over rows already sorted by group and order keys.

    Runs of equal group keys may continue from one Arrow batch into the next; the running
    state of the last run is carried over.
    """

    def same(a, b) -> bool:
        return all((x is None and y is None) or (x is not None and y is not None and x == y) for x, y in zip(a, b))

    def run(batches):
        carry_key = None
        carry = None
        for pdf in batches:
            if pdf.empty:
                yield pdf.assign(**{out: pd.Series(dtype="float64")})
                continue
            cols = [pdf[g].astype(object).where(pdf[g].notna(), None).to_numpy() for g in groups]
            starts = np.zeros(len(pdf), dtype=bool)
            starts[0] = True
            for g in groups:
                col = pdf[g]
                prev = col.shift(1)
                equal = (col == prev) | (col.isna() & prev.isna())
                starts |= ~equal.to_numpy(dtype=bool)
            run_id = np.cumsum(starts) - 1
            vals = pd.Series(pdf[value].to_numpy(dtype="float64"))
            grouped = vals.groupby(run_id, sort=False)
            # Scan within each run only: a batch-wide cumulative sum minus a run base would lose
            # precision when earlier runs hold large values.
            inclusive = (grouped.cumsum() if op == "sum" else grouped.cummax()).to_numpy()
            first_key = tuple(c[0] for c in cols)
            if carry is not None and same(first_key, carry_key):
                first_run = run_id == 0
                if op == "sum":
                    inclusive[first_run] += carry
                else:
                    inclusive[first_run] = np.maximum(inclusive[first_run], carry)
            if exclusive:
                result = np.empty(len(pdf))
                result[1:] = inclusive[:-1]
                result[0] = carry if (carry is not None and same(first_key, carry_key)) else np.nan
                result[starts & (np.arange(len(pdf)) > 0)] = np.nan
            else:
                result = inclusive
            carry_key = tuple(c[-1] for c in cols)
            carry = inclusive[-1]
            yield pdf.assign(**{out: result})

    return run


def prefix_scan(
    df: DataFrame,
    groups: Sequence[str],
    order: Sequence[str],
    value: str,
    out: str,
    op: str = "sum",
    exclusive: bool = False,
    num_partitions: int | None = None,
) -> DataFrame:
    """Running sum or maximum of ``value`` within each group in ascending ``order``.

    Rows equal in every order key are taken one by one, in an arbitrary but repeatable order.
    ``exclusive`` scans the rows strictly before each row (NULL for a group's first row).
    ``groups`` may be empty for one scan over all rows. ``value`` must not be NULL.

    A distributed prefix scan, safe when one group holds a large share of all rows:

    1. checkpoint the input with a number for each row, range-partition it on (groups, order, row
       hash, number) so every task gets an even, contiguous slice of the global order even if
       many rows are identical, and checkpoint the slices;
    2. each task scans within its slice (Arrow batches);
    3. per (slice, group) aggregates, a small table of at most slices + groups rows, give each
       slice's carry-in: the sum or maximum of the group's earlier slices;
    4. carry-in combined with the local scan is the answer.

    NULL order keys sort last.
    """
    if op not in ("sum", "max"):
        raise ValueError("op must be 'sum' or 'max'")
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tie, number, part, local = "__tie", "__number", "__part", "__local"
    base_cols = df.columns
    grp = list(groups)
    if not grp:
        df = df.withColumn("__all", F.lit(0))
        grp = ["__all"]
    # Range partitioning samples its input in a separate pass; checkpointing the (narrow) input
    # first keeps that pass from re-deriving it.
    keyed = df.withColumn(tie, F.xxhash64(*[_c(c) for c in base_cols]))
    keyed = keyed.withColumn(number, F.monotonically_increasing_id()).checkpoint(eager=True)
    sort_keys = (
        [_c(g).asc_nulls_last() for g in grp]
        + [_c(o).asc_nulls_last() for o in order]
        + [F.col(tie).asc(), F.col(number).asc()]
    )
    ranged = keyed.repartitionByRange(n, *sort_keys).sortWithinPartitions(*sort_keys)
    ranged = ranged.withColumn(part, F.spark_partition_id()).checkpoint(eager=True)

    schema = StructType(ranged.schema.fields + [StructField(local, DoubleType(), True)])
    with_local = ranged.mapInPandas(_local_scans(grp, value, local, op, exclusive), schema)

    agg = F.sum if op == "sum" else F.max
    slices = ranged.groupBy(part, *grp).agg(agg(_c(value)).alias("__slice"))
    w = Window.partitionBy(*[_c(g) for g in grp]).orderBy(F.col(part)).rowsBetween(Window.unboundedPreceding, -1)
    carry_in = slices.select(
        F.col(part).cast(IntegerType()).alias("__opart"),
        *[_c(g).alias(f"__og{i}") for i, g in enumerate(grp)],
        agg("__slice").over(w).alias("__carry"),
    )
    cond = F.col(part) == F.col("__opart")
    for i, g in enumerate(grp):
        cond = cond & _c(g).eqNullSafe(F.col(f"__og{i}"))
    joined = with_local.join(carry_in, on=cond, how="left")
    carry = F.col("__carry")
    loc = F.col(local)
    if op == "sum":
        combined = F.when(loc.isNull(), carry).otherwise(loc + F.coalesce(carry, F.lit(0.0)))
    else:
        combined = F.when(loc.isNull(), carry).when(carry.isNull(), loc).otherwise(F.greatest(loc, carry))
    return joined.select(*[_c(c) for c in base_cols if c != "__all"], combined.alias(out))


def running_total(
    df: DataFrame,
    group: str,
    order: Sequence[str],
    value: str,
    out: str,
    num_partitions: int | None = None,
) -> DataFrame:
    """Running sum of ``value`` within each ``group`` in ascending ``order``, rows counted one by one.

    See ``prefix_scan`` for how a group holding a large share of all rows is spread over tasks.
    """
    return prefix_scan(df, [group], order, value, out, "sum", False, num_partitions)
