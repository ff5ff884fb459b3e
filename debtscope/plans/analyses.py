"""The thirty analyses of the long fact table.

Each function takes the fact DataFrame (``long_fact``) and returns a DataFrame. Totals are sums
of observations: they add across years, indicators and counterparts and mix units, so they
are a measure of the panel, not debt outstanding. Names and codes compare exactly as stored;
a NULL name is a group of its own. Where SQL leaves ties or NULL order open, the order is
fixed here: descending orders put NULL first and ascending ones put it last, and ties fall
to the remaining columns in ascending order.

Each ``*_SQL`` constant is a reference query in DuckDB's dialect over the raw ``debt_wide``
table, used by the tests to check the Spark plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from debtscope.operators.measures import computed_once, grouped_sum, largest_rows, running_total, share, top_k, top_k_per_group
from debtscope.plans.facts import FACT_SQL
from debtscope.sources.catalog import Catalog


# -- basic ------------------------------------------------------------------------------------

def distinct_countries(fact: DataFrame) -> DataFrame:
    """The distinct economy names."""
    return fact.select("country_name").distinct()


def country_count(fact: DataFrame) -> DataFrame:
    """Number of distinct non-NULL economy codes (a padded code counts apart)."""
    return fact.agg(F.count_distinct("country_code").cast("long").alias("total_countries"))


def indicator_count(fact: DataFrame) -> DataFrame:
    """Number of distinct non-NULL indicator codes."""
    return fact.agg(F.count_distinct("series_code").cast("long").alias("total_indicators"))


def preview_rows(fact: DataFrame, n: int = 10) -> DataFrame:
    """Any ``n`` fact rows, in no defined order."""
    return fact.limit(n)


def global_total(fact: DataFrame) -> DataFrame:
    """Sum of every observation; NULL for an empty table."""
    return fact.agg(F.sum("value").alias("total_global_debt"))


def distinct_indicators(fact: DataFrame) -> DataFrame:
    """The distinct indicator names."""
    return fact.select("series_name").distinct()


def records_per_country(fact: DataFrame) -> DataFrame:
    """Fact rows per economy name, repeats included."""
    return fact.groupBy("country_name").agg(F.count(F.lit(1)).cast("long").alias("record_count"))


def rows_above_threshold(fact: DataFrame, threshold: float = 1e9) -> DataFrame:
    """Every fact row whose value is strictly above ``threshold``."""
    return fact.where(F.col("value") > F.lit(threshold))


def value_summary(fact: DataFrame) -> DataFrame:
    """Smallest, largest and mean observation."""
    return fact.agg(
        F.min("value").alias("min_debt"),
        F.max("value").alias("max_debt"),
        F.avg("value").alias("avg_debt"),
    )


def record_count(fact: DataFrame) -> DataFrame:
    """Number of fact rows."""
    return fact.agg(F.count(F.lit(1)).cast("long").alias("total_records"))


# -- intermediate -----------------------------------------------------------------------------

def country_totals(fact: DataFrame) -> DataFrame:
    """Sum of value per economy name."""
    return grouped_sum(fact, ["country_name"], "value", "total_debt")


def top_countries(fact: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` economy names with the largest totals."""
    return top_k(
        country_totals(fact),
        [F.col("total_debt").desc_nulls_first(), F.col("country_name").asc_nulls_last()],
        n,
    )


def country_averages(fact: DataFrame) -> DataFrame:
    """Mean observation per economy name."""
    return fact.groupBy("country_name").agg(F.avg("value").alias("average_debt"))


def indicator_totals(fact: DataFrame) -> DataFrame:
    """Sum of value per (indicator code, indicator name) pair."""
    return grouped_sum(fact, ["series_code", "series_name"], "value", "total_debt")


def top_indicator(fact: DataFrame) -> DataFrame:
    """The (code, name) pair with the largest total."""
    return top_k(
        indicator_totals(fact),
        [
            F.col("total_debt").desc_nulls_first(),
            F.col("series_code").asc_nulls_last(),
            F.col("series_name").asc_nulls_last(),
        ],
        1,
    )


def lowest_country(fact: DataFrame) -> DataFrame:
    """The economy name with the smallest total."""
    return top_k(
        country_totals(fact),
        [F.col("total_debt").asc_nulls_last(), F.col("country_name").asc_nulls_last()],
        1,
    )


def country_indicator_totals(fact: DataFrame) -> DataFrame:
    """Sum of value per (economy name, indicator name)."""
    return grouped_sum(fact, ["country_name", "series_name"], "value", "combined_debt")


def indicators_per_country(fact: DataFrame) -> DataFrame:
    """Distinct non-NULL indicator codes per economy name."""
    return fact.groupBy("country_name").agg(F.count_distinct("series_code").cast("long").alias("indicator_count"))


def countries_above_average(fact: DataFrame) -> DataFrame:
    """Economy names whose total exceeds the mean of the per-code totals.

    Names group the output; codes group the average, so two codes sharing a name are one
    output group but two terms of the mean. Both come from one aggregation by (name, code);
    the mean is an uncorrelated scalar subquery over it.
    """
    pairs = computed_once(grouped_sum(fact, ["country_name", "country_code"], "value", "pair_total"))
    per_code = pairs.groupBy("country_code").agg(F.sum("pair_total").alias("code_total"))
    mean_of_codes = per_code.select(F.avg("code_total")).scalar()
    per_name = pairs.groupBy("country_name").agg(F.sum("pair_total").alias("total_debt"))
    return per_name.where(F.col("total_debt") > mean_of_codes)


def country_rank(fact: DataFrame) -> DataFrame:
    """Dense rank of economy names by total, largest first; equal totals share a rank.

    The rank is a global window, so it runs over the aggregated totals (one row per name),
    never over fact rows.
    """
    totals = country_totals(fact)
    rank = F.dense_rank().over(Window.orderBy(F.col("total_debt").desc_nulls_first()))
    return totals.withColumn("debt_rank", rank.cast("long"))


# -- advanced ---------------------------------------------------------------------------------

def top_indicators(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` indicator names with the largest totals; codes sharing a name add together."""
    totals = grouped_sum(fact, ["series_name"], "value", "total_contribution")
    return top_k(totals, [F.col("total_contribution").desc_nulls_first(), F.col("series_name").asc_nulls_last()], n)


def country_shares(fact: DataFrame) -> DataFrame:
    """Each economy name's percentage of the grand total; NULL when the grand total is 0.

    The grand total is summed from the per-name totals, so the fact table is read once.
    """
    totals = computed_once(grouped_sum(fact, ["country_name"], "value", "country_debt"))
    grand = totals.select(F.sum("country_debt")).scalar()
    return totals.withColumn("percentage_contribution", share(F.col("country_debt"), grand, 100.0)).orderBy(
        F.col("percentage_contribution").desc_nulls_first()
    )


def top_rows_per_indicator(fact: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` largest single observations per indicator name; an economy may fill several places."""
    kept = top_k_per_group(
        largest_rows(fact.select("series_name", "country_name", "value"), "series_name", "value", n),
        ["series_name"],
        [F.col("value").desc_nulls_first(), F.col("country_name").asc_nulls_last()],
        n,
    )
    return kept.select("series_name", "country_name", "value")


def country_value_range(fact: DataFrame) -> DataFrame:
    """Largest minus smallest observation per economy name (a range, named as in the dashboard)."""
    return fact.groupBy("country_name").agg((F.max("value") - F.min("value")).alias("debt_variance"))


def top_countries_view(fact: DataFrame, name: str = "view_top_10_highest_debt_countries", n: int = 10) -> DataFrame:
    """Create or replace the temporary view ``name`` over the ``n`` largest economy totals."""
    top = top_countries(fact, n)
    top.createOrReplaceTempView(name)
    return fact.sparkSession.table(name)


def durable_top_countries_view(catalog: Catalog, table: str, name: str = "view_top_10_highest_debt_countries", n: int = 10) -> str:
    """Create or replace view ``name`` in the catalog over the ``n`` largest economy totals of a stored table.

    Returns the view's full name.
    """
    return catalog.create_view(
        name,
        f"SELECT country_name, sum(value) AS total_debt FROM {catalog.full_name(table)} GROUP BY country_name "
        f"ORDER BY total_debt DESC NULLS FIRST, country_name ASC NULLS LAST LIMIT {int(n)}",
    )


def country_bands(fact: DataFrame, low: float = 1e11, high: float = 5e11) -> DataFrame:
    """Band each economy total: 'High Debt' above ``high``, 'Medium Debt' from ``low`` to ``high``
    inclusive, otherwise (negative and NULL totals too) 'Low Debt'."""
    total = F.col("total_debt")
    band = (
        F.when(total > F.lit(high), "High Debt")
        .when(total.between(F.lit(low), F.lit(high)), "Medium Debt")
        .otherwise("Low Debt")
    )
    return country_totals(fact).withColumn("debt_category", band)


def cumulative_by_value(fact: DataFrame) -> DataFrame:
    """Running total per economy name in ascending value order (then indicator code), row by row.

    The order is by value, not year. Built as a distributed prefix sum, so a single economy
    holding a large share of the rows is spread over many tasks.
    """
    rows = fact.select("country_name", "series_code", "value")
    return running_total(rows, "country_name", ["value", "series_code"], "value", "cumulative_debt")


def indicators_above_average(fact: DataFrame) -> DataFrame:
    """Indicator names whose mean observation is above the mean of all rows (not of the means).

    Per-name sums and counts are aggregated once; the overall mean is their ratio.
    """
    groups = computed_once(fact.groupBy("series_name").agg(F.sum("value").alias("__sum"), F.count("value").alias("__n")))
    overall = groups.select(F.sum("__sum") / F.sum("__n")).scalar()
    return groups.select("series_name", (F.col("__sum") / F.col("__n")).alias("avg_indicator_debt")).where(
        F.col("avg_indicator_debt") > overall
    )


def major_contributors(fact: DataFrame, percent: float = 5.0) -> DataFrame:
    """Economy names holding strictly more than ``percent`` of the grand total."""
    totals = computed_once(country_totals(fact))
    grand = totals.select(F.sum("total_debt")).scalar()
    return totals.where(share(F.col("total_debt"), grand, 100.0) > F.lit(percent))


def dominant_indicator(fact: DataFrame) -> DataFrame:
    """Each economy name's indicator name with the largest total (ties: name ascending, NULL last).

    One aggregation picks the winner with ``min_by`` over an ordering struct, so there is no
    window and a hot economy is combined map-side.
    """
    sums = country_indicator_totals(fact)
    order_key = F.struct(
        (-F.col("combined_debt")).alias("neg_total"),
        F.col("series_name").isNull().alias("name_missing"),
        F.col("series_name").alias("name"),
    )
    picked = sums.groupBy("country_name").agg(
        F.min_by(F.struct("series_name", "combined_debt"), order_key).alias("pick")
    )
    return picked.select(
        "country_name",
        F.col("pick.series_name").alias("series_name"),
        F.col("pick.combined_debt").alias("dominant_debt_value"),
    )


# -- reference SQL (DuckDB) ---------------------------------------------------------------------

DISTINCT_COUNTRIES_SQL = FACT_SQL + "SELECT DISTINCT country_name FROM fact"
COUNTRY_COUNT_SQL = FACT_SQL + "SELECT count(DISTINCT country_code)::BIGINT AS total_countries FROM fact"
INDICATOR_COUNT_SQL = FACT_SQL + "SELECT count(DISTINCT series_code)::BIGINT AS total_indicators FROM fact"
GLOBAL_TOTAL_SQL = FACT_SQL + "SELECT sum(value) AS total_global_debt FROM fact"
DISTINCT_INDICATORS_SQL = FACT_SQL + "SELECT DISTINCT series_name FROM fact"
RECORDS_PER_COUNTRY_SQL = FACT_SQL + (
    "SELECT country_name, count(*)::BIGINT AS record_count FROM fact GROUP BY country_name"
)
ROWS_ABOVE_THRESHOLD_SQL = FACT_SQL + "SELECT * FROM fact WHERE value > 1000000000"
VALUE_SUMMARY_SQL = FACT_SQL + (
    "SELECT min(value) AS min_debt, max(value) AS max_debt, avg(value) AS avg_debt FROM fact"
)
RECORD_COUNT_SQL = FACT_SQL + "SELECT count(*)::BIGINT AS total_records FROM fact"
COUNTRY_TOTALS_SQL = FACT_SQL + "SELECT country_name, sum(value) AS total_debt FROM fact GROUP BY country_name"
TOP_COUNTRIES_SQL = FACT_SQL + (
    "SELECT country_name, sum(value) AS total_debt FROM fact GROUP BY country_name "
    "ORDER BY total_debt DESC NULLS FIRST, country_name ASC NULLS LAST LIMIT 10"
)
TOP_COUNTRIES_VIEW_SQL = TOP_COUNTRIES_SQL
COUNTRY_AVERAGES_SQL = FACT_SQL + "SELECT country_name, avg(value) AS average_debt FROM fact GROUP BY country_name"
INDICATOR_TOTALS_SQL = FACT_SQL + (
    "SELECT series_code, series_name, sum(value) AS total_debt FROM fact GROUP BY series_code, series_name"
)
TOP_INDICATOR_SQL = FACT_SQL + (
    "SELECT series_code, series_name, sum(value) AS total_debt FROM fact GROUP BY series_code, series_name "
    "ORDER BY total_debt DESC NULLS FIRST, series_code ASC NULLS LAST, series_name ASC NULLS LAST LIMIT 1"
)
LOWEST_COUNTRY_SQL = FACT_SQL + (
    "SELECT country_name, sum(value) AS total_debt FROM fact GROUP BY country_name "
    "ORDER BY total_debt ASC NULLS LAST, country_name ASC NULLS LAST LIMIT 1"
)
COUNTRY_INDICATOR_TOTALS_SQL = FACT_SQL + (
    "SELECT country_name, series_name, sum(value) AS combined_debt FROM fact GROUP BY country_name, series_name"
)
INDICATORS_PER_COUNTRY_SQL = FACT_SQL + (
    "SELECT country_name, count(DISTINCT series_code)::BIGINT AS indicator_count FROM fact GROUP BY country_name"
)
COUNTRIES_ABOVE_AVERAGE_SQL = FACT_SQL + """
SELECT country_name, sum(value) AS total_debt FROM fact GROUP BY country_name
HAVING sum(value) > (SELECT avg(s) FROM (SELECT sum(value) AS s FROM fact GROUP BY country_code))
"""
COUNTRY_RANK_SQL = FACT_SQL + """
SELECT country_name, sum(value) AS total_debt,
       dense_rank() OVER (ORDER BY sum(value) DESC NULLS FIRST)::BIGINT AS debt_rank
FROM fact GROUP BY country_name
"""
TOP_INDICATORS_SQL = FACT_SQL + (
    "SELECT series_name, sum(value) AS total_contribution FROM fact GROUP BY series_name "
    "ORDER BY total_contribution DESC NULLS FIRST, series_name ASC NULLS LAST LIMIT 5"
)
COUNTRY_SHARES_SQL = FACT_SQL + """
SELECT country_name, sum(value) AS country_debt,
       CASE WHEN (SELECT sum(value) FROM fact) = 0 THEN NULL
            ELSE sum(value) / (SELECT sum(value) FROM fact) * 100 END AS percentage_contribution
FROM fact GROUP BY country_name
"""
TOP_ROWS_PER_INDICATOR_SQL = FACT_SQL + """
SELECT series_name, country_name, value FROM (
  SELECT series_name, country_name, value,
         row_number() OVER (PARTITION BY series_name
                            ORDER BY value DESC NULLS FIRST, country_name ASC NULLS LAST) AS rn
  FROM fact) WHERE rn <= 3
"""
COUNTRY_VALUE_RANGE_SQL = FACT_SQL + (
    "SELECT country_name, max(value) - min(value) AS debt_variance FROM fact GROUP BY country_name"
)
COUNTRY_BANDS_SQL = FACT_SQL + """
SELECT country_name, sum(value) AS total_debt,
       CASE WHEN sum(value) > 500000000000 THEN 'High Debt'
            WHEN sum(value) BETWEEN 100000000000 AND 500000000000 THEN 'Medium Debt'
            ELSE 'Low Debt' END AS debt_category
FROM fact GROUP BY country_name
"""
CUMULATIVE_BY_VALUE_SQL = FACT_SQL + """
SELECT country_name, series_code, value,
       sum(value) OVER (PARTITION BY country_name ORDER BY value ASC, series_code ASC NULLS LAST
                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_debt
FROM fact
"""
INDICATORS_ABOVE_AVERAGE_SQL = FACT_SQL + """
SELECT series_name, avg(value) AS avg_indicator_debt FROM fact GROUP BY series_name
HAVING avg(value) > (SELECT avg(value) FROM fact)
"""
MAJOR_CONTRIBUTORS_SQL = FACT_SQL + """
SELECT country_name, sum(value) AS total_debt FROM fact GROUP BY country_name
HAVING (SELECT sum(value) FROM fact) <> 0 AND sum(value) / (SELECT sum(value) FROM fact) * 100 > 5.0
"""
DOMINANT_INDICATOR_SQL = FACT_SQL + """
SELECT country_name, series_name, s AS dominant_debt_value FROM (
  SELECT country_name, series_name, sum(value) AS s,
         row_number() OVER (PARTITION BY country_name
                            ORDER BY sum(value) DESC, series_name ASC NULLS LAST) AS rn
  FROM fact GROUP BY country_name, series_name) WHERE rn = 1
"""
