"""Queries that compare groups with all rows read the observations once."""

import pytest

from debtscope.plans import analyses, dashboard, panel

# Made up for the tests.
ROWS = [("A", "a", "stocks, total", "s", 2020, 60.0), ("B", "b", "Interest payments", "i", 2020, 39.0), ("C", "c", "other", "o", 2021, 1.0)]
SCHEMA = "country_name string, country_code string, series_name string, series_code string, year long, value double"


@pytest.mark.parametrize(
    "query, rows",
    [
        (analyses.major_contributors, 2),
        (analyses.country_shares, 3),
        (analyses.countries_above_average, 2),
        (analyses.indicators_above_average, 2),
        (dashboard.default_indicators, 2),
    ],
)
def test_observations_are_read_once(spark, query, rows):
    read = spark.sparkContext.accumulator(0)

    def counted(row):
        read.add(1)
        return row

    fact = spark.createDataFrame(spark.sparkContext.parallelize(ROWS, 2).map(counted), SCHEMA)
    assert len(query(fact).collect()) == rows
    assert read.value == len(ROWS)


@pytest.mark.parametrize("query", [panel.yoy_growth_panel, panel.gap_interpolation])
def test_cells_of_a_series_are_moved_once(spark, query):
    cells = spark.range(100).selectExpr("string(id % 2) AS country_code", "string(id % 3) AS counterpart_area_code", "string(id % 5) AS series_code", "int(id) AS year", "double(id) AS value")
    plan = query(cells)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
