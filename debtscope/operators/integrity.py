"""Key checks and key-driven deletes.

Stored Parquet tables do not enforce constraints, so the primary and foreign keys of the star
schema are checked as queries that return their violations, and the deletes that constraints
would perform (orphan purge, cascading delete) return new DataFrames to store.

Joins here pair a fact table with a dimension's distinct keys. Keys are deduplicated first, so
no join multiplies rows, and the fact side is reduced to distinct codes before any check. When a
key side turns out small at run time, adaptive execution broadcasts it; a hot code on the fact
side is split by adaptive skew handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def primary_key_violations(dim: DataFrame, key: str) -> DataFrame:
    """Keys that are NULL or sit on more than one row: (key_value, row_count)."""
    counts = dim.groupBy(F.col(key).alias("key_value")).agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    return counts.where(F.col("key_value").isNull() | (F.col("row_count") > 1))


def foreign_key_violations(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Non-NULL child keys equal to no parent key: (key_value, row_count of child rows)."""
    pk = parent_key or key
    counts = (
        child.where(F.col(key).isNotNull())
        .groupBy(F.col(key).alias("key_value"))
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    )
    keys = parent.select(F.col(pk).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
    return counts.join(keys, counts["key_value"] == keys["__pk"], "left_anti")


def _keep_known(fact: DataFrame, dim: DataFrame, key: str, dim_key: str, flag: str) -> DataFrame:
    keys = dim.select(F.col(dim_key).alias(f"__k_{flag}")).where(F.col(f"__k_{flag}").isNotNull()).distinct()
    keys = keys.withColumn(flag, F.lit(True))
    joined = fact.join(keys, fact[key] == keys[f"__k_{flag}"], "left")
    # NOT IN semantics: a NULL code is removed only when the dimension has no rows at all.
    dim_has_rows = dim.select(F.count(F.lit(1))).scalar() > 0
    keep = F.col(flag).isNotNull() | (F.col(key).isNull() & dim_has_rows)
    return joined.where(keep).drop(f"__k_{flag}", flag)


def purge_orphans(
    fact: DataFrame,
    countries: DataFrame,
    indicators: DataFrame,
    country_key: str = "country_code",
    series_key: str = "series_code",
) -> DataFrame:
    """Fact rows whose codes exist in their dimensions, as a ``NOT IN`` delete would leave them.

    A non-NULL code missing from its dimension removes the row; a NULL code removes it only if
    that dimension is empty. Codes compare exactly. Purging twice changes nothing.
    """
    kept = _keep_known(fact, countries, country_key, country_key, "__hit_country")
    kept = _keep_known(kept, indicators, series_key, series_key, "__hit_series")
    return kept.select(*fact.columns)


def mark_unsound_keys(dim: DataFrame, key: str) -> DataFrame:
    """``dim`` with ``rejected_for``: 'missing key', or 'repeated key' on all rows of a key that has several."""
    repeated = dim.groupBy(F.col(key).alias("__repeated")).count().where("count > 1").select("__repeated")
    reason = F.when(F.col(key).isNull(), "missing key").when(F.col("__repeated").isNotNull(), "repeated key")
    return dim.join(repeated, F.col(key) == F.col("__repeated"), "left").select(*dim.columns, reason.alias("rejected_for"))


def mark_orphans(fact: DataFrame, countries: DataFrame, indicators: DataFrame) -> DataFrame:
    """``fact`` with ``rejected_for``: 'country', 'series' or 'both', after the codes that no dimension row has.

    Keys of the dimensions must be unique. A NULL code is no row's code.
    """
    known = fact.join(countries.select(F.col("country_code").alias("__country")), F.col("country_code") == F.col("__country"), "left").join(
        indicators.select(F.col("series_code").alias("__series")), F.col("series_code") == F.col("__series"), "left"
    )
    no_country, no_series = F.col("__country").isNull(), F.col("__series").isNull()
    reason = F.when(no_country & no_series, "both").when(no_country, "country").when(no_series, "series")
    return known.select(*fact.columns, reason.alias("rejected_for"))


def _not_deleted(df: DataFrame, key: str, deleted) -> DataFrame:
    if isinstance(deleted, DataFrame):
        gone = deleted.select(F.col(deleted.columns[0]).alias("__gone")).where(F.col("__gone").isNotNull()).distinct()
        return df.join(gone, df[key] == gone["__gone"], "left_anti")
    codes = [c for c in deleted if c is not None]
    if not codes:
        return df
    return df.where(F.col(key).isNull() | ~F.col(key).isin(codes))


def cascade_delete(
    parent: DataFrame,
    child: DataFrame,
    key: str,
    deleted: Sequence[str] | DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Delete parent rows whose ``key`` is in ``deleted`` and, by cascade, the child rows that
    reference them. ``deleted`` is a list of codes or a one-column DataFrame of codes. Rows with
    other or NULL keys stay; codes compare exactly. Returns (parent, child) after the delete."""
    return _not_deleted(parent, key, deleted), _not_deleted(child, key, deleted)


def key_constraint_violations(
    countries: DataFrame,
    indicators: DataFrame,
    fact: DataFrame,
    country_key: str = "country_code",
    series_key: str = "series_code",
) -> DataFrame:
    """All violations of the star schema's keys: (check, key_value, row_count).

    'country_key' / 'series_key': a dimension key that is NULL or not unique. 'fact_country' /
    'fact_series': a fact code equal to no dimension key, counted in fact rows.
    """
    # One scan of the fact table: both foreign-key checks start from the same aggregate of
    # code pairs, which Spark computes once and reuses.
    pairs = fact.groupBy(country_key, series_key).agg(F.count(F.lit(1)).alias("__n"))

    def orphans(key: str, dim: DataFrame, check: str) -> DataFrame:
        counts = (
            pairs.where(F.col(key).isNotNull())
            .groupBy(F.col(key).alias("key_value"))
            .agg(F.sum("__n").cast("long").alias("row_count"))
        )
        keys = dim.select(F.col(key).alias("__pk")).where(F.col("__pk").isNotNull()).distinct()
        missing = counts.join(keys, counts["key_value"] == keys["__pk"], "left_anti")
        return missing.select(F.lit(check).alias("check"), "key_value", "row_count")

    parts = [
        primary_key_violations(countries, country_key).select(F.lit("country_key").alias("check"), "*"),
        primary_key_violations(indicators, series_key).select(F.lit("series_key").alias("check"), "*"),
        orphans(country_key, countries, "fact_country"),
        orphans(series_key, indicators, "fact_series"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
