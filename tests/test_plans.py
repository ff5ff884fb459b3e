"""Physical plans: pruned scans, no row-at-a-time Python, no nested-loop joins against facts,
partial aggregation before shuffles, and group limits for top-k per group."""

from __future__ import annotations

from conftest import data_dir
from debtscope.plans import jobs


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark):
    text = plan(jobs.country_totals(spark, data_dir("sf0.01")))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "counterpart_area_name" not in scan and "series_name" not in scan


def test_aggregations_combine_map_side(spark):
    text = plan(jobs.country_totals(spark, data_dir("sf0.01")))
    assert text.count("HashAggregate") >= 2 and "BatchEvalPython" not in text


def test_top_rows_per_group_limit_before_shuffle(spark):
    text = plan(jobs.top_rows_per_indicator(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text


def test_no_nested_loop_join_against_fact(spark):
    for job in (jobs.purge_orphan_facts, jobs.key_constraint_check, jobs.region_composition,
                jobs.countries_above_average, jobs.country_shares):
        df = job(spark, data_dir("sf0.01"))
        assert "NestedLoopJoin" not in plan(df), job.__name__
