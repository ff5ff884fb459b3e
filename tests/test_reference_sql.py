"""Every query against an independent SQL statement of what it returns, run by DuckDB over the
same extract tables: at sf0.01 and on the small tables with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir, duck
from debtscope.plans import dashboard, jobs, loads, quality

# Checks with a selection: every economy name starting with 'S' and the default indicators.
SELECTION_SQL = dashboard.POS_SQL + dashboard.DEFAULT_INDICATORS_BODY_SQL + """,
sel AS (SELECT country_name, series_name, year, value FROM pos
        WHERE starts_with(country_name, 'S') AND series_name IN (SELECT series_name FROM defaults))
"""
SELECTION_CASES = {
    "filter_selection": (jobs.filter_selection, SELECTION_SQL + "SELECT * FROM sel"),
    "indicator_breakdown": (
        jobs.indicator_breakdown,
        SELECTION_SQL + "SELECT country_name, series_name, sum(value) FROM sel GROUP BY ALL",
    ),
    "kpi_summary": (
        jobs.kpi_summary,
        SELECTION_SQL
        + """, ct AS (SELECT country_name, sum(value) AS total FROM sel GROUP BY country_name)
        SELECT sum(total), '$' || format('{:,.0f}', sum(total)),
               arg_min(country_name, (-total, country_name)), arg_min(country_name, (total, country_name))
        FROM ct HAVING count(*) > 0""",
    ),
    "yoy_growth": (
        jobs.yoy_growth,
        SELECTION_SQL
        + """, y AS (SELECT country_name, year, sum(value) AS value FROM sel GROUP BY ALL)
        SELECT year, country_name, value,
               (value / nullif(lag(value) OVER (PARTITION BY country_name ORDER BY year), 0) - 1) * 100 FROM y""",
    ),
    "composition_shares": (
        jobs.composition_shares,
        SELECTION_SQL
        + """, leaf AS (SELECT country_name, series_name, sum(value) AS value FROM sel GROUP BY ALL),
        ctry AS (SELECT country_name, sum(value) AS value FROM sel GROUP BY ALL)
        SELECT 'country', country_name, NULL, value, value / nullif(sum(value) OVER (), 0) FROM ctry
        UNION ALL SELECT 'indicator', country_name, series_name, value,
               value / nullif(sum(value) OVER (PARTITION BY country_name), 0) FROM leaf""",
    ),
}

FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(SELECTION_CASES))
def test_selection_query_matches_reference_sql(spark, folder, name):
    job, sql = SELECTION_CASES[name]
    folder_path = data_dir(folder)
    actual = job(spark, folder_path, countries=F.col("country_name").startswith("S")).collect()
    expected = duck(folder_path).execute(sql).fetchall()
    assert_same_rows(actual, expected)
