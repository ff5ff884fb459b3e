"""Panel analyses: per-series growth and gaps, the wide layout, regional and creditor shares,
top economies per indicator, and approximate distributions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtscope.operators.forecast import choose_damping, damped_log_trend_forecast
from debtscope.operators.interpolate import fill_gaps
from debtscope.operators.measures import grouped_sum, period_change, share, top_k_per_group
from debtscope.operators.network import weighted_pagerank
from debtscope.operators.reshape import pivot_years
from debtscope.functions.text import sql_whitespace_literal, strip_text
from debtscope.plans.dashboard import DEFAULT_KEYWORDS
from debtscope.plans.facts import CELL_KEY, CLEAN_WIDE_SQL, FACT_SQL, IDENTIFIERS

# Counterpart code of the world total over all creditors.
WORLD = "WLD"


def _by_series(cells: DataFrame) -> DataFrame:
    """Codes, year and value of the cells, each series in one place, so that summing its years and then
    comparing them moves the cells once."""
    return cells.select(*CELL_KEY, "year", "value").repartition(*CELL_KEY)


def yoy_growth_panel(cells: DataFrame) -> DataFrame:
    """Percent change of every (economy, counterpart, indicator) series from its previous
    available year; cells of one series and year are summed first."""
    yearly = grouped_sum(_by_series(cells), CELL_KEY + ["year"], "value", "value")
    return period_change(yearly, CELL_KEY, "year", "value", "yoy_growth_pct").select(
        *CELL_KEY, "year", "value", "yoy_growth_pct"
    )


def gap_interpolation(cells: DataFrame) -> DataFrame:
    """Interpolated values for the missing years inside each series (several cells of one year
    are averaged first)."""
    points = _by_series(cells).groupBy(*CELL_KEY, "year").agg(F.avg("value").alias("value"))
    return fill_gaps(points, CELL_KEY, "year", "value").select(*CELL_KEY, "year", "value")


def pivot_long_to_wide(fact: DataFrame, years: list[str] | None = None) -> DataFrame:
    """One row per identifier combination, one summed double column per year.

    ``years`` defaults to the distinct years of ``fact``, found by a small aggregation (at most
    one row per year), and sorted; they become the output schema.
    """
    if years is None:
        years = sorted(r[0] for r in fact.select("year").distinct().collect())
    return pivot_years(fact, IDENTIFIERS, years)


def region_composition(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Totals by region, and by economy within region, each as a share of its parent.

    A fact row's region comes from the countries rows with its exact code when they agree on
    one non-NULL region; unknown codes, aggregates and disagreeing rows have a NULL region. The
    code-to-region map has one row per economy code of the dimension, which stays small, and is
    broadcast.
    """
    regions = countries.groupBy("country_code").agg(
        F.count_distinct("region").alias("__kinds"),
        F.count(F.lit(1)).alias("__rows"),
        F.count("region").alias("__filled"),
        F.max("region").alias("__region"),
    )
    code_region = regions.where(
        (F.col("__kinds") == 1) & (F.col("__rows") == F.col("__filled"))
    ).select(F.col("country_code").alias("__code"), F.col("__region").alias("region"))
    tagged = fact.join(F.broadcast(code_region), fact["country_code"] == code_region["__code"], "left").select(
        "region", "country_code", "value"
    )
    agg = tagged.groupingSets([["region"], ["region", "country_code"]], "region", "country_code").agg(
        F.sum("value").alias("value"), F.grouping_id().alias("__gid")
    )
    level = F.when(F.col("__gid") == 0, F.lit("country")).otherwise(F.lit("region"))
    leveled = agg.withColumn("level", level)
    parent = F.when(F.col("level") == "country", F.col("region"))
    w = Window.partitionBy(F.col("level"), parent)
    return leveled.select(
        "level",
        "region",
        F.when(F.col("level") == "country", F.col("country_code")).alias("country_code"),
        "value",
        F.try_divide(F.col("value"), F.sum("value").over(w)).alias("share_of_parent"),
    )


def counterpart_shares(fact: DataFrame, world: str = WORLD) -> DataFrame:
    """Each creditor's share of an economy's total owed to individual creditors (the world
    total and unknown counterparts left out)."""
    creditors = fact.where(F.col("counterpart_area_code").isNotNull() & (F.col("counterpart_area_code") != world))
    totals = grouped_sum(creditors, ["country_code", "counterpart_area_code"], "value", "total")
    w = Window.partitionBy("country_code")
    return totals.withColumn("share", share(F.col("total"), F.sum("total").over(w)))


def top_countries_per_indicator(fact: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` economy names with the largest totals for each indicator name, numbered 1..n."""
    totals = grouped_sum(fact, ["series_name", "country_name"], "value", "total_debt")
    ranked = top_k_per_group(
        totals,
        ["series_name"],
        [F.col("total_debt").desc_nulls_first(), F.col("country_name").asc_nulls_last()],
        n,
        position="position",
    )
    return ranked.select("series_name", "position", "country_name", "total_debt")


def approx_value_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each indicator code's observations.

    A mergeable quantile sketch per group, so memory per group stays bounded; the rank error is
    at most n / ``accuracy``.
    """
    agg = fact.groupBy("series_code").agg(
        F.count(F.lit(1)).cast("long").alias("n"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], accuracy).alias("__q"),
    )
    return agg.select(
        "series_code", "n", F.col("__q")[0].alias("p50"), F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")
    )


def approx_distinct_series(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct indicator codes per economy name (HyperLogLog++)."""
    return fact.groupBy("country_name").agg(
        F.approx_count_distinct("series_code", rsd).cast("long").alias("approx_series")
    )


def creditor_network_rank(fact: DataFrame, year: str = "2023") -> DataFrame:
    """Rank economies in the lending network by weighted PageRank.

    Edges run from debtor to creditor economy for ``year``'s positive observations whose
    counterpart is itself an economy code of the fact table (the world total and institutions
    drop out); a pair's weight is the sum of its values.
    """
    economies = fact.select(F.col("country_code").alias("__eco")).where(F.col("__eco").isNotNull()).distinct()
    rows = fact.where((F.col("year") == year) & (F.col("value") > 0))
    linked = rows.join(economies, rows["counterpart_area_code"] == economies["__eco"], "left_semi")
    edges = linked.select(
        F.col("country_code").alias("src"), F.col("counterpart_area_code").alias("dst"), F.col("value").alias("weight")
    )
    ranks = weighted_pagerank(edges)
    return ranks.select(F.col("node").alias("country_code"), "rank")


def series_value_forecast(cells: DataFrame, target_year: int = 2023, world: str = WORLD) -> DataFrame:
    """Forecast each economy's world-total indicator value for ``target_year`` from earlier years.

    Positive world-total cells are summed per economy, indicator and year; series with a value in
    the target year and at least five earlier years are forecast with a damped log-linear trend.
    """
    points = grouped_sum(
        cells.where((F.col("counterpart_area_code") == world) & (F.col("value") > 0)),
        ["country_code", "series_code", "year"],
        "value",
        "value",
    )
    series = ["country_code", "series_code"]
    points = points.where(F.col("year") <= target_year).checkpoint(eager=True)  # several forecasts read them
    return damped_log_trend_forecast(points, series, target_year, damping=choose_damping(points, series, target_year))


def debt_service_burden(cells: DataFrame, indicators: DataFrame, world: str = WORLD) -> DataFrame:
    """Principal and interest that each economy paid in a year, as a percentage of its debt stock.

    Adds up the world-total cells of all indicators in current US$ whose name tells what they are,
    overlapping ones included; years without a debt stock give no row.
    """
    dollars = indicators.where(F.col("unit_of_measure") == "current US$").select("series_code").distinct()
    names = dict(zip(("debt_stock", "principal", "interest"), DEFAULT_KEYWORDS))
    total = lambda keyword: F.sum(F.when(F.contains(F.lower("series_name"), F.lit(keyword.lower())), F.col("value")))
    sums = (
        cells.where(F.col("counterpart_area_code") == world)
        .join(dollars, "series_code", "left_semi")
        .groupBy("country_code", "year")
        .agg(*(total(keyword).alias(name) for name, keyword in names.items()))
        .where(F.col("debt_stock").isNotNull())
    )
    return sums.withColumn("service_pct", share(F.col("principal") + F.col("interest"), F.col("debt_stock"), 100.0))


def edition_changes(new: DataFrame, old: DataFrame) -> DataFrame:
    """Cell values that only one of two editions has: 'added' by ``new`` or 'removed' from ``old``.

    Both hold the three codes, year and value. ``new`` may be partial: it has a row for every cell
    that it covers, with a NULL value where the cell holds no number, and cells of ``old`` that it
    does not cover take no part. Codes compare without outer white space, missing ones as equal.
    """
    key = [*CELL_KEY, "year"]
    cells = lambda side, df: df.select(
        *(strip_text(c).alias(c) for c in CELL_KEY), F.col("year").cast("int").alias("year"), "value", F.lit(side).alias("side")
    )
    values = cells(1, new).union(cells(2, old))
    covered = values.withColumn("covered", F.max(F.col("side") == 1).over(Window.partitionBy(*key))).where("covered AND value IS NOT NULL")
    sides = covered.groupBy(*key, "value").agg(F.min("side").alias("first"), F.max("side").alias("last")).where("first = last")
    change = F.when(F.col("first") == 1, "added").otherwise("removed")
    return sides.select(*key, "value", change.alias("change"))


# -- reference SQL (DuckDB) ---------------------------------------------------------------------

WITH_CLEAN = "WITH " + CLEAN_WIDE_SQL
YOY_GROWTH_PANEL_SQL = WITH_CLEAN + """
, yearly AS (SELECT country_code, counterpart_area_code, series_code, year, sum(value) AS value
             FROM cells GROUP BY ALL)
SELECT country_code, counterpart_area_code, series_code, year, value,
       (value / nullif(lag(value) OVER (PARTITION BY country_code, counterpart_area_code, series_code
                                        ORDER BY year), 0) - 1) * 100 AS yoy_growth_pct
FROM yearly
"""
GAP_INTERPOLATION_SQL = WITH_CLEAN + """
, pts AS (SELECT country_code, counterpart_area_code, series_code, year, avg(value) AS value
          FROM cells GROUP BY ALL)
, pairs AS (SELECT *, lead(year) OVER w AS yb, lead(value) OVER w AS b FROM pts
            WINDOW w AS (PARTITION BY country_code, counterpart_area_code, series_code ORDER BY year))
SELECT country_code, counterpart_area_code, series_code, y AS year,
       value + (b - value) * (y - year) / (yb - year) AS value
FROM pairs, range(year + 1, yb) t(y)
WHERE yb - year > 1
"""
REGION_COMPOSITION_SQL = FACT_SQL + f"""
, countries AS (SELECT DISTINCT trim(COLUMNS(*), {sql_whitespace_literal()})
                FROM country_meta WHERE country_code IS NOT NULL)
, cr AS (SELECT country_code, max(region) AS region FROM countries GROUP BY country_code
         HAVING count(DISTINCT region) = 1 AND count(region) = count(*))
, t AS (SELECT cr.region, f.country_code, f.value FROM fact f LEFT JOIN cr ON f.country_code = cr.country_code)
, r AS (SELECT region, sum(value) AS value FROM t GROUP BY region)
, c AS (SELECT region, country_code, sum(value) AS value FROM t GROUP BY region, country_code)
SELECT 'region' AS level, region, NULL::VARCHAR AS country_code, value,
       value / nullif(sum(value) OVER (), 0) AS share_of_parent FROM r
UNION ALL
SELECT 'country', region, country_code, value, value / nullif(sum(value) OVER (PARTITION BY region), 0) FROM c
"""
COUNTERPART_SHARES_SQL = FACT_SQL + """
, t AS (SELECT country_code, counterpart_area_code, sum(value) AS total FROM fact
        WHERE counterpart_area_code IS NOT NULL AND counterpart_area_code <> 'WLD' GROUP BY ALL)
SELECT country_code, counterpart_area_code, total,
       total / nullif(sum(total) OVER (PARTITION BY country_code), 0) AS share FROM t
"""
TOP_COUNTRIES_PER_INDICATOR_SQL = FACT_SQL + """
, t AS (SELECT series_name, country_name, sum(value) AS total_debt FROM fact GROUP BY ALL)
SELECT series_name, position, country_name, total_debt FROM (
  SELECT *, row_number() OVER (PARTITION BY series_name
                               ORDER BY total_debt DESC NULLS FIRST, country_name ASC NULLS LAST)::BIGINT AS position
  FROM t) WHERE position <= 3
"""
PIVOT_LONG_TO_WIDE_SQL = FACT_SQL + """
SELECT * FROM (PIVOT fact ON year USING sum(value)
               GROUP BY country_name, country_code, counterpart_area_name, counterpart_area_code,
                        series_name, series_code)
"""

DEBT_SERVICE_BURDEN_SQL = WITH_CLEAN + f"""
, dollars AS (SELECT DISTINCT trim(series_code, {sql_whitespace_literal()}) AS series_code FROM series_meta
              WHERE trim(unit_of_measure, {sql_whitespace_literal()}) = 'current US$')
, sums AS (
  SELECT country_code, year,
         sum(value) FILTER (WHERE contains(lower(series_name), 'stocks, total')) AS debt_stock,
         sum(value) FILTER (WHERE contains(lower(series_name), 'principal repayments')) AS principal,
         sum(value) FILTER (WHERE contains(lower(series_name), 'interest payments')) AS interest
  FROM cells WHERE counterpart_area_code = 'WLD' AND series_code IN (SELECT series_code FROM dollars)
  GROUP BY ALL)
SELECT *, (principal + interest) / nullif(debt_stock, 0) * 100 AS service_pct FROM sums WHERE debt_stock IS NOT NULL
"""
