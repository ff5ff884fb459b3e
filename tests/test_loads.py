"""The end-to-end load replaces its tables whole: a rerun leaves exactly the same tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows, data_dir
from debtscope.operators.integrity import key_constraint_violations, purge_orphans
from debtscope.plans import jobs, loads, panel, quality
from debtscope.sources.warehouse import Warehouse


def test_rebuild_is_idempotent(spark):
    folder = data_dir("odd")
    first = jobs.rebuild_warehouse(spark, folder).collect()
    wh = jobs.warehouse(spark, folder)
    before = {name: wh.read(name).collect() for name in (loads.COUNTRIES, loads.INDICATORS, loads.WIDE, loads.FACT)}
    violations = wh.read(loads.VIOLATIONS).collect()
    again = jobs.rebuild_warehouse(spark, folder).collect()
    assert_same_rows(again, first)
    for name, rows in before.items():
        assert_same_rows(wh.read(name).collect(), rows)
    assert_same_rows(wh.read(loads.VIOLATIONS).collect(), violations)
    assert {r.check for r in violations} <= {"country_key", "series_key", "fact_country", "fact_series"}


def test_purge_leaves_no_foreign_key_violations(spark):
    folder = data_dir("odd")
    purged = jobs.purge_orphan_facts(spark, folder)
    checks = key_constraint_violations(jobs._countries(spark, folder), jobs._indicators(spark, folder), purged)
    assert checks.where("check in ('fact_country', 'fact_series')").count() == 0
    countries, indicators = jobs._countries(spark, folder), jobs._indicators(spark, folder)
    twice = purge_orphans(purged, countries, indicators)
    assert twice.count() == purged.count()


def test_tables_can_be_read_while_they_are_replaced(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        wh.read("t")
    old = wh.replace(spark.range(5), "t")
    new = wh.replace(old.where("id > 2"), "t")  # reads the table that it replaces
    assert (old.count(), new.count(), wh.read("t").count()) == (5, 2, 2)
    # A write that stopped half way leaves files but no mark, and changes nothing.
    broken = f"{tmp_path}/t/version-9{'0' * 30}"
    spark.range(9).write.parquet(broken)
    os.remove(f"{broken}/_SUCCESS")
    assert wh.read("t").count() == 2


def test_missing_names_are_no_conflict(spark):
    rows = [("A", None), ("B", None), ("A", "x"), ("A", "y"), ("C", "x")]
    found = quality.country_name_conflicts(spark.createDataFrame(rows, "country_code string, country_name string"))
    assert_same_rows(found.collect(), [("code", "A", ["x", "y"], 2), ("name", "x", ["A", "C"], 2)])


def test_forecasts_do_not_use_the_target_year(spark):
    schema = "country_code string, series_code string, counterpart_area_code string, year int, value double"
    rows = [(c, "S", "WLD", y, float(10 + i) ** (y - 2010)) for i, c in enumerate("ABC") for y in range(2011, 2023)]
    predict = lambda actual: {
        r.country_code: r.predicted
        for r in panel.series_value_forecast(spark.createDataFrame(rows + [(c, "S", "WLD", 2023, actual) for c in "ABC"], schema)).collect()
    }
    assert predict(1.0) == predict(1e15)


def test_building_a_panel_query_runs_nothing(spark):
    tracker = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("planning", "planning")
    jobs.panel_coverage(spark, data_dir("odd")).groupBy("n_years").agg(F.count("*"))
    started = [j for j in tracker.getJobIdsForGroup("planning") if len(tracker.getJobInfo(j).stageIds) > 1]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert started == []
