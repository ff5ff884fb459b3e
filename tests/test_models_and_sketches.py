"""Queries without an exact SQL statement: accuracy bounds and held-out forecast quality."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from debtscope.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_quantiles_within_rank_bound(spark, folder):
    fact = jobs.fact_table(spark, data_dir(folder))
    values = {}
    for r in fact.select("series_code", "value").collect():
        values.setdefault(r.series_code, []).append(r.value)
    for r in jobs.approx_value_quantiles(spark, data_dir(folder)).collect():
        v = sorted(values[r.series_code])
        n = len(v)
        assert r.n == n
        bound = max(1, 0.01 * n)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact = math.ceil(q * n)
            positions = [i + 1 for i, x in enumerate(v) if x == got]
            assert positions and min(abs(p - exact) for p in positions) <= bound


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_tolerance(spark, folder):
    exact = {
        r.country_name: r.n
        for r in jobs.fact_table(spark, data_dir(folder))
        .groupBy("country_name")
        .agg(F.count_distinct("series_code").alias("n"))
        .collect()
    }
    for r in jobs.approx_distinct_series(spark, data_dir(folder)).collect():
        e = exact[r.country_name]
        assert abs(r.approx_series - e) <= (1 if e < 20 else 0.05 * e)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_forecast_beats_last_value(spark, folder):
    rows = jobs.series_value_forecast(spark, data_dir(folder)).collect()
    assert rows
    assert all(math.isfinite(r.predicted) and r.predicted >= 0 for r in rows)
    cells = jobs._cells(spark, data_dir(folder))
    last = {
        (r.country_code, r.series_code): r.v
        for r in cells.where((F.col("counterpart_area_code") == "WLD") & (F.col("value") > 0) & (F.col("year") < 2023))
        .groupBy("country_code", "series_code", "year")
        .agg(F.sum("value").alias("value"))
        .groupBy("country_code", "series_code")
        .agg(F.max_by("value", "year").alias("v"))
        .collect()
    }
    model = np.median([abs(r.predicted - r.actual) / r.actual for r in rows])
    naive = np.median([abs(last[(r.country_code, r.series_code)] - r.actual) / r.actual for r in rows])
    assert model <= naive


def test_network_rank_sums_to_one(spark):
    rows = jobs.creditor_network_rank(spark, data_dir("sf0.01")).collect()
    assert rows and sum(r.rank for r in rows) == pytest.approx(1.0)
    assert len({r.country_code for r in rows}) == len(rows)
