"""The numbers behind the debt dashboard.

The dashboard works on ``pos``, the positive observations of the fact table with a numeric
year, so its totals can differ from the analyses, which include zeros and negatives. A
selection (``sel``) keeps the rows of chosen economies and indicators; every panel (KPIs,
trend lines, breakdown, growth, composition, detail grid, CSV download) is a DataFrame
computed from it. An empty selection gives empty results with their schema intact.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from debtscope.functions.labels import amount_label, dollar_label, percent_label
from debtscope.operators.measures import computed_once, grouped_sum, period_change, prefix_scan
from debtscope.plans.facts import FACT_SQL
from debtscope.sources.csv import export_csv

# Indicator keywords the dashboard pre-selects, in priority order.
DEFAULT_KEYWORDS = ("stocks, total", "Principal repayments", "Interest payments")
# Economies selected when the dashboard opens.
DEFAULT_COUNTRIES = ("India", "China", "Brazil", "Mexico", "South Africa")
# Display headers of the CSV download, by column.
EXPORT_HEADERS = {
    "country_name": "Country Name",
    "series_name": "Series Name",
    "year": "Year",
    "value": "Value",
}
SELECTION_COLUMNS = ["country_name", "series_name", "year", "value"]
# Exact accumulator for KPI totals: 28 integer and 10 fractional digits.
EXACT_SUM_TYPE = "decimal(38,10)"


def dashboard_dataset(fact: DataFrame) -> DataFrame:
    """``pos``: fact rows with value above 0; names as stored, year as a whole number."""
    return fact.where(F.col("value") > 0).select(
        "country_name",
        "series_name",
        F.col("year").cast("long").alias("year"),
        "value",
    )


def dashboard_cube(pos: DataFrame) -> DataFrame:
    """Totals and row counts of ``pos`` at every level, from single economy, indicator and year up to all.

    ``level`` names the dimensions that a row is about, such as 'country+year'; the others are NULL.
    Rows are summed at the finest level first, so only those sums are copied for the other levels.
    """
    dimensions = {"country": "country_name", "series": "series_name", "year": "year"}
    finest = pos.groupBy(*dimensions.values()).agg(F.sum("value").alias("value"), F.count("*").alias("row_count"))
    level = F.concat_ws("+", *(F.when(F.grouping(column) == 0, name) for name, column in dimensions.items()))
    cube = finest.cube(*dimensions.values()).agg(
        level.alias("level"), F.sum("value").alias("total"), F.sum("row_count").alias("row_count")
    )
    named = F.when(F.col("level") == "", "all").otherwise(F.col("level"))
    return cube.select(named.alias("level"), *dimensions.values(), F.col("total").alias("value"), "row_count")


def filter_options(pos: DataFrame) -> DataFrame:
    """Distinct non-NULL economy and indicator names, numbered from 1 in code-point order.

    One scan emits both dimensions; the distinct step combines map-side, and the numbering runs
    over distinct names only.
    """
    both = pos.select(
        F.explode(
            F.array(
                F.struct(F.lit("country").alias("dimension"), F.col("country_name").alias("option")),
                F.struct(F.lit("indicator").alias("dimension"), F.col("series_name").alias("option")),
            )
        ).alias("o")
    ).select("o.dimension", "o.option")
    options = both.where(F.col("option").isNotNull()).distinct().withColumn("__one", F.lit(1.0))
    # Indicator names grow with the data, so the numbering is a distributed running count
    # rather than one window partition per dimension.
    numbered = prefix_scan(options, ["dimension"], ["option"], "__one", "__pos")
    return numbered.select("dimension", F.col("__pos").cast("long").alias("position"), "option")


def default_indicators(pos: DataFrame, keywords: Sequence[str] = DEFAULT_KEYWORDS, n: int = 3) -> DataFrame:
    """Default indicator names: per keyword, the first name (code-point order) containing it,
    ignoring case; keyword order is kept and a name may repeat. When no keyword matches, the
    first ``n`` names instead.

    One aggregation over the distinct names computes every keyword's pick (a conditional
    minimum per keyword), so no name list is ever gathered in one place; the fallback and the
    picks share that distinct step.
    """
    names = computed_once(pos.select("series_name").where(F.col("series_name").isNotNull()).distinct())
    lowered = F.lower(F.col("series_name"))
    picks = names.agg(
        F.array(
            *[F.min(F.when(lowered.contains(k.lower()), F.col("series_name"))) for k in keywords]
        ).alias("picks")
    )
    hits = (
        picks.select(F.filter("picks", lambda x: x.isNotNull()).alias("hits"))
        .select(F.posexplode("hits").alias("p", "series_name"))
        .select((F.col("p") + 1).cast("long").alias("position"), "series_name")
    )
    first_names = names.orderBy("series_name").limit(n)
    fallback = first_names.select(
        F.row_number().over(Window.orderBy("series_name")).cast("long").alias("position"),
        "series_name",
    ).where(hits.select(F.count(F.lit(1))).scalar() == 0)
    return hits.unionByName(fallback)


def _membership(column: str, chosen) -> tuple[Column | None, DataFrame | None]:
    if chosen is None:
        return None, None
    if isinstance(chosen, Column):
        return chosen, None
    if isinstance(chosen, DataFrame):
        return None, chosen
    values = list(chosen)
    if not values:
        return F.lit(False), None
    return F.col(column).isin(values), None


def filter_selection(pos: DataFrame, countries, indicators) -> DataFrame:
    """``sel``: rows of ``pos`` whose economy and indicator are both chosen (exact text).

    ``countries`` and ``indicators`` are each a list of names (an empty list selects nothing),
    a Column predicate, or a DataFrame with the name column (for example
    ``default_indicators``), which is applied as a semi join.
    """
    sel = pos
    for column, chosen in (("country_name", countries), ("series_name", indicators)):
        predicate, names = _membership(column, chosen)
        if predicate is not None:
            sel = sel.where(predicate)
        if names is not None:
            keys = names.select(F.col(column).alias("__name")).distinct()
            sel = sel.join(keys, sel[column] == keys["__name"], "left_semi")
    return sel.select(*SELECTION_COLUMNS)


def kpi_summary(sel: DataFrame) -> DataFrame:
    """Total of the selection, its dollar label, and the economies with the largest and the
    smallest totals (ties to the name first in code-point order). No row for an empty selection."""
    # Decimal sums are exact and independent of summation order, so equal totals tie exactly
    # and the label does not flip on a half boundary with the partitioning.
    exact = F.col("value").cast(EXACT_SUM_TYPE)
    totals = sel.groupBy("country_name").agg(F.sum(exact).alias("total"))
    summary = totals.agg(
        F.sum("total").cast("double").alias("total_debt"),
        F.min_by("country_name", F.struct((-F.col("total")).alias("t"), F.col("country_name").alias("n"))).alias(
            "highest_country"
        ),
        F.min_by("country_name", F.struct(F.col("total").alias("t"), F.col("country_name").alias("n"))).alias(
            "lowest_country"
        ),
        F.count(F.lit(1)).alias("__groups"),
    )
    return summary.where(F.col("__groups") > 0).select(
        "total_debt",
        dollar_label("total_debt").alias("total_label"),
        "highest_country",
        "lowest_country",
    )


def trend_series(sel: DataFrame) -> DataFrame:
    """The selection's points, one line per economy and indicator, in year order."""
    return sel.select(*SELECTION_COLUMNS).orderBy("country_name", "series_name", "year")


def indicator_breakdown(sel: DataFrame) -> DataFrame:
    """Total per economy and indicator within the selection."""
    return grouped_sum(sel, ["country_name", "series_name"], "value", "value")


def yoy_growth(sel: DataFrame) -> DataFrame:
    """Percent change of each economy's yearly total from its previous available year."""
    yearly = grouped_sum(sel, ["country_name", "year"], "value", "value")
    grown = period_change(yearly, ["country_name"], "year", "value", "yoy_growth_pct")
    return grown.select("year", "country_name", "value", "yoy_growth_pct")


def composition_shares(sel: DataFrame) -> DataFrame:
    """Two-level composition: economies in the whole selection, indicators in each economy.

    Both levels come from one grouping-sets aggregation; each row's share divides by the sum
    of its siblings, which is its parent's total.
    """
    agg = sel.groupingSets(
        [["country_name"], ["country_name", "series_name"]], "country_name", "series_name"
    ).agg(F.sum("value").alias("value"), F.grouping_id().alias("__gid"))
    level = F.when(F.col("__gid") == 0, F.lit("indicator")).otherwise(F.lit("country"))
    leveled = agg.withColumn("level", level)
    parent = F.when(F.col("level") == "indicator", F.col("country_name"))
    w = Window.partitionBy(F.col("level"), parent)
    return leveled.select(
        "level",
        "country_name",
        F.when(F.col("level") == "indicator", F.col("series_name")).alias("series_name"),
        "value",
        F.try_divide(F.col("value"), F.sum("value").over(w)).alias("share_of_parent"),
    )


def detail_rows(sel: DataFrame) -> DataFrame:
    """The selection as a grid: newest year first, then economy name."""
    return sel.select(*SELECTION_COLUMNS).orderBy(F.col("year").desc(), F.col("country_name").asc())


def composition_labels(sel: DataFrame) -> DataFrame:
    """The composition with the texts that its chart shows for each amount and share."""
    return composition_shares(sel).select(
        "level", "country_name", "series_name", "value",
        amount_label("value").alias("value_label"),
        percent_label("share_of_parent").alias("share_label"),
    )


def dashboard_export(sel: DataFrame, path: str) -> DataFrame:
    """Write the selection as UTF-8 CSV with display headers, and return the files parsed back."""
    export_csv(sel.select(*SELECTION_COLUMNS), path, EXPORT_HEADERS)
    spark = sel.sparkSession
    back = (
        spark.read.option("header", True)
        .option("escape", '"')
        .option("multiLine", True)
        .option("encoding", "UTF-8")
        .schema("`Country Name` string, `Series Name` string, `Year` string, `Value` string")
        .csv(path)
    )
    return back.select(
        F.col("`Country Name`").alias("country_name"),
        F.col("`Series Name`").alias("series_name"),
        F.col("Year").cast("long").alias("year"),
        F.col("Value").cast("double").alias("value"),
    )


def yoy_growth_all_countries(pos: DataFrame) -> DataFrame:
    """Percent change of every economy's positive yearly total, over all indicators."""
    return yoy_growth(pos)


# -- reference SQL (DuckDB) ---------------------------------------------------------------------

POS_SQL = FACT_SQL + """,
pos AS (SELECT country_name, series_name, CAST(year AS BIGINT) AS year, value FROM fact WHERE value > 0)
"""
DASHBOARD_DATASET_SQL = POS_SQL + "SELECT * FROM pos"
DASHBOARD_CUBE_SQL = POS_SQL + """
SELECT coalesce(nullif(concat_ws('+', CASE WHEN grouping(country_name) = 0 THEN 'country' END,
                                 CASE WHEN grouping(series_name) = 0 THEN 'series' END,
                                 CASE WHEN grouping(year) = 0 THEN 'year' END), ''), 'all') AS level,
       country_name, series_name, year, sum(value) AS value, count(*)::BIGINT AS row_count
FROM pos GROUP BY CUBE (country_name, series_name, year) HAVING count(*) > 0
"""
FILTER_OPTIONS_SQL = POS_SQL + """
SELECT dimension, row_number() OVER (PARTITION BY dimension ORDER BY option)::BIGINT AS position, option
FROM (SELECT DISTINCT 'country' AS dimension, country_name AS option FROM pos WHERE country_name IS NOT NULL
      UNION
      SELECT DISTINCT 'indicator', series_name FROM pos WHERE series_name IS NOT NULL)
"""
DEFAULT_INDICATORS_BODY_SQL = """,
names AS (SELECT DISTINCT series_name FROM pos WHERE series_name IS NOT NULL),
kw(i, k) AS (VALUES (1, 'stocks, total'), (2, 'Principal repayments'), (3, 'Interest payments')),
picks AS (SELECT i, (SELECT min(series_name) FROM names
                     WHERE contains(lower(series_name), lower(kw.k))) AS series_name FROM kw),
hits AS (SELECT i, series_name FROM picks WHERE series_name IS NOT NULL),
defaults AS (
  SELECT row_number() OVER (ORDER BY i)::BIGINT AS position, series_name FROM hits
  UNION ALL
  SELECT row_number() OVER (ORDER BY series_name)::BIGINT, series_name
  FROM (SELECT series_name FROM names ORDER BY series_name LIMIT 3)
  WHERE NOT EXISTS (SELECT 1 FROM hits))
"""
DEFAULT_INDICATORS_SQL = POS_SQL + DEFAULT_INDICATORS_BODY_SQL + "SELECT position, series_name FROM defaults"
YOY_GROWTH_ALL_COUNTRIES_SQL = POS_SQL + """,
yearly AS (SELECT country_name, year, sum(value) AS value FROM pos GROUP BY country_name, year)
SELECT year, country_name, value,
       (value / nullif(lag(value) OVER (PARTITION BY country_name ORDER BY year), 0) - 1) * 100 AS yoy_growth_pct
FROM yearly
"""
