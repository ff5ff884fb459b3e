"""Data-quality reports on the extract: missing markers, key and name conflicts, coverage,
world totals against creditor sums, outliers.

The conflict and coverage reports read the cleaned wide table (``clean_wide``) or its numeric
cells (``panel_cells``); the token profile reads the raw extract, footers included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtscope.functions.numbers import is_number
from debtscope.functions.text import sql_whitespace_literal, strip_text
from debtscope.operators.reshape import EXTRACT_YEAR_HEADER, year_columns
from debtscope.operators.robust import robust_scores
from debtscope.plans.facts import CELL_KEY, CLEAN_WIDE_SQL, FACT_SQL


def missing_token_profile(wide: DataFrame, header_pattern: str = EXTRACT_YEAR_HEADER) -> DataFrame:
    """Per year column: NULL cells, '..' markers, numbers, and everything else.

    One aggregation computes four counts per column in a single pass, without unpivoting rows;
    the one-row result is then turned into one row per year.
    """
    years = year_columns(wide.columns, header_pattern)
    aggs = []
    for col, year in years.items():
        c = F.col(f"`{col}`")
        dotted = strip_text(c) == ".."
        numeric = is_number(c)
        aggs += [
            F.count_if(c.isNull()).alias(f"n_{year}"),
            F.count_if(c.isNotNull() & dotted).alias(f"d_{year}"),
            F.count_if(c.isNotNull() & numeric).alias(f"x_{year}"),
            F.count_if(c.isNotNull() & ~dotted & ~numeric).alias(f"o_{year}"),
        ]
    counts = wide.agg(*aggs)
    per_year = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(y).alias("year"),
                    F.col(f"n_{y}").alias("null_cells"),
                    F.col(f"d_{y}").alias("dotted_cells"),
                    F.col(f"x_{y}").alias("numeric_cells"),
                    F.col(f"o_{y}").alias("other_cells"),
                )
                for y in years.values()
            ]
        )
    )
    return counts.select(per_year.alias("r")).select(
        "r.year",
        *[F.col(f"r.{k}").cast("long").alias(k) for k in ("null_cells", "dotted_cells", "numeric_cells", "other_cells")],
    )


def wide_key_conflicts(cleaned_wide: DataFrame) -> DataFrame:
    """(economy, counterpart, indicator) code triples carried by two or more cleaned wide rows."""
    return (
        cleaned_wide.groupBy(*CELL_KEY)
        .agg(F.count(F.lit(1)).cast("long").alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def _name_conflicts(cleaned_wide: DataFrame, code: str, name: str) -> DataFrame:
    sides = F.explode(
        F.array(
            F.struct(F.lit("code").alias("kind"), F.col(code).alias("id"), F.col(name).alias("other")),
            F.struct(F.lit("name").alias("kind"), F.col(name).alias("id"), F.col(code).alias("other")),
        )
    )
    pairs = cleaned_wide.where(F.col(code).isNotNull() & F.col(name).isNotNull()).select(code, name).distinct()
    return (
        pairs.select(sides.alias("side"))
        .groupBy("side.kind", "side.id")
        .agg(F.array_sort(F.collect_list("side.other")).alias("variants"))
        .where(F.size("variants") > 1)
        .select("kind", "id", "variants", F.size("variants").cast("long").alias("n_variants"))
    )


def country_name_conflicts(cleaned_wide: DataFrame) -> DataFrame:
    """Economy codes printed with several names, and names used for several codes.

    Pairs are deduplicated first, so each group's variant list holds distinct names only and a
    code repeated on many rows does not grow it. A missing name is no name, and gives no row.
    """
    return _name_conflicts(cleaned_wide, "country_code", "country_name")


def series_name_conflicts(cleaned_wide: DataFrame) -> DataFrame:
    """Indicator codes printed with several names, and names shared by several codes."""
    return _name_conflicts(cleaned_wide, "series_code", "series_name")


def panel_coverage(cells: DataFrame) -> DataFrame:
    """Per series: first and last year, years with a number, and gap years inside the span."""
    agg = cells.groupBy(*CELL_KEY).agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count_distinct("year").cast("long").alias("n_years"),
    )
    return agg.withColumn(
        "gap_years", (F.col("last_year") - F.col("first_year") + 1 - F.col("n_years")).cast("long")
    )


def world_vs_creditor_sum(cells: DataFrame, world: str = "WLD") -> DataFrame:
    """Each world-total cell against the sum of the same cell over individual creditors.

    One aggregation per (economy, indicator, year) computes both sums side by side.
    """
    is_world = F.col("counterpart_area_code") == world
    agg = cells.groupBy("country_code", "series_code", "year").agg(
        F.sum(F.when(is_world, F.col("value"))).alias("world_value"),
        F.count_if(is_world).alias("__world_cells"),
        F.sum(F.when(~is_world, F.col("value"))).alias("creditor_sum"),
    )
    return agg.where(F.col("__world_cells") > 0).select(
        "country_code",
        "series_code",
        "year",
        "world_value",
        "creditor_sum",
        (F.col("world_value") - F.col("creditor_sum")).alias("difference"),
    )


def value_outliers(fact: DataFrame, threshold: float = 3.5) -> DataFrame:
    """Observations far from their indicator-year's typical magnitude (robust z-score on log10).

    Per (indicator code, year), over positive values: x = log10(value), score =
    |x − median(x)| / (1.4826 × MAD). A row is an outlier when MAD > 0 and score > ``threshold``.
    """
    positive = fact.where(F.col("value") > 0).select(
        "country_code", "counterpart_area_code", "series_code", "year", "value", F.log10("value").alias("__x")
    )
    scored = robust_scores(positive, ["series_code", "year"], "__x")
    return scored.where(F.col("score") > threshold).select(
        "country_code", "counterpart_area_code", "series_code", "year", "value", "score"
    )


# -- reference SQL (DuckDB) ---------------------------------------------------------------------

_WS = sql_whitespace_literal()
_NUM = "'^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$'"
MISSING_TOKEN_PROFILE_SQL = f"""
SELECT substr(yr, 4) AS year,
       count(*) FILTER (WHERE cell IS NULL)::BIGINT AS null_cells,
       count(*) FILTER (WHERE trim(cell, {_WS}) = '..')::BIGINT AS dotted_cells,
       count(*) FILTER (WHERE regexp_matches(trim(cell, {_WS}), {_NUM}))::BIGINT AS numeric_cells,
       count(*) FILTER (WHERE cell IS NOT NULL AND trim(cell, {_WS}) <> '..'
                        AND NOT regexp_matches(trim(cell, {_WS}), {_NUM}))::BIGINT AS other_cells
FROM debt_wide UNPIVOT INCLUDE NULLS (cell FOR yr IN (COLUMNS('^yr_[0-9]{{4}}$')))
GROUP BY yr
"""
WITH_CLEAN = "WITH " + CLEAN_WIDE_SQL
WIDE_KEY_CONFLICTS_SQL = WITH_CLEAN + """
SELECT country_code, counterpart_area_code, series_code, count(*)::BIGINT AS row_count
FROM clean_wide GROUP BY ALL HAVING count(*) > 1
"""


def _conflicts_sql(code: str, name: str) -> str:
    return WITH_CLEAN + f"""
, pairs AS (SELECT DISTINCT {code} AS c, {name} AS n FROM clean_wide WHERE {code} IS NOT NULL AND {name} IS NOT NULL)
SELECT 'code' AS kind, c AS id, list_sort(list(n)) AS variants, count(*)::BIGINT AS n_variants
FROM pairs GROUP BY c HAVING count(*) > 1
UNION ALL
SELECT 'name', n, list_sort(list(c)), count(*)::BIGINT
FROM pairs GROUP BY n HAVING count(*) > 1
"""


COUNTRY_NAME_CONFLICTS_SQL = _conflicts_sql("country_code", "country_name")
SERIES_NAME_CONFLICTS_SQL = _conflicts_sql("series_code", "series_name")
PANEL_COVERAGE_SQL = WITH_CLEAN + """
SELECT country_code, counterpart_area_code, series_code, min(year) AS first_year, max(year) AS last_year,
       count(DISTINCT year)::BIGINT AS n_years,
       (max(year) - min(year) + 1 - count(DISTINCT year))::BIGINT AS gap_years
FROM cells GROUP BY ALL
"""
WORLD_VS_CREDITOR_SUM_SQL = WITH_CLEAN + """
SELECT country_code, series_code, year,
       sum(value) FILTER (WHERE counterpart_area_code = 'WLD') AS world_value,
       sum(value) FILTER (WHERE counterpart_area_code <> 'WLD') AS creditor_sum,
       sum(value) FILTER (WHERE counterpart_area_code = 'WLD')
         - sum(value) FILTER (WHERE counterpart_area_code <> 'WLD') AS difference
FROM cells GROUP BY ALL HAVING count(*) FILTER (WHERE counterpart_area_code = 'WLD') > 0
"""
VALUE_OUTLIERS_SQL = FACT_SQL + """
, pos AS (SELECT *, log10(value) AS x FROM fact WHERE value > 0)
, m AS (SELECT series_code, year, median(x) AS m FROM pos GROUP BY ALL)
, d AS (SELECT p.*, abs(p.x - m.m) AS ad FROM pos p JOIN m USING (series_code, year))
, mad AS (SELECT series_code, year, median(ad) AS mad FROM d GROUP BY ALL)
SELECT country_code, counterpart_area_code, series_code, year, value, ad / (1.4826 * mad) AS score
FROM d JOIN mad USING (series_code, year)
WHERE mad > 0 AND ad / (1.4826 * mad) > 3.5
"""
