"""Decisions on ties, NULLs, boundaries and empty inputs, on small rows built here."""

from __future__ import annotations

import pytest

from debtscope.functions.numbers import parse_number
from debtscope.functions.text import strip_text
from debtscope.operators.integrity import cascade_delete, primary_key_violations, purge_orphans
from debtscope.operators.reshape import unpivot_years
from debtscope.plans import analyses, dashboard

FACT_SCHEMA = (
    "country_name string, country_code string, counterpart_area_name string, counterpart_area_code string, "
    "series_name string, series_code string, year string, value double"
)


def fact_of(spark, rows):
    full = [(c, code, "World", "WLD", s, scode, y, v) for c, code, s, scode, y, v in rows]
    return spark.createDataFrame(full, FACT_SCHEMA)


def test_strip_removes_unicode_white_space(spark):
    df = spark.createDataFrame([("\t a \n",), ("　b ",), (None,), ("  ",)], "s string")
    assert [r[0] for r in df.select(strip_text("s")).collect()] == ["a", "b", None, ""]


@pytest.mark.parametrize(
    "text,expected",
    [("..", None), ("1,000", None), ("1d", None), ("0x1p3", None), ("NaN", None), ("", None), ("inf", None),
     ("1e3", 1000.0), ("-5", -5.0), (" 12 ", 12.0), ("\t880", 880.0), (".5", 0.5), ("+2.", 2.0), (None, None)],
)
def test_number_parsing(spark, text, expected):
    df = spark.createDataFrame([(text,)], "s string")
    assert df.select(parse_number("s")).first()[0] == expected


def test_unpivot_rejects_bad_input(spark):
    df = spark.createDataFrame([("A", "1")], "name string, `2000 [YR2000]` string")
    with pytest.raises(ValueError):
        unpivot_years(df, r"^(\d+)$")
    clash = spark.createDataFrame([("A", "1", "x")], "name string, yr_2000 string, value string")
    with pytest.raises(ValueError):
        unpivot_years(clash)


def test_dense_rank_ties(spark):
    fact = fact_of(spark, [("A", "A", "s", "S", "2000", 9.0), ("B", "B", "s", "S", "2000", 9.0), ("C", "C", "s", "S", "2000", 5.0)])
    ranks = {r.country_name: r.debt_rank for r in analyses.country_rank(fact).collect()}
    assert ranks == {"A": 1, "B": 1, "C": 2}


def test_top_rows_may_repeat_an_economy(spark):
    fact = fact_of(spark, [("A", "A", "s", "S", y, v) for y, v in [("2000", 5.0), ("2001", 6.0), ("2002", 7.0)]]
                   + [("B", "B", "s", "S", "2000", 1.0)])
    rows = analyses.top_rows_per_indicator(fact).collect()
    assert [r.country_name for r in rows] == ["A", "A", "A"]


def test_band_boundaries(spark):
    totals = [1e11 - 1, 1e11, 5e11, 5e11 + 1]
    fact = fact_of(spark, [(f"C{i}", f"C{i}", "s", "S", "2000", t) for i, t in enumerate(totals)])
    bands = {r.country_name: r.debt_category for r in analyses.country_bands(fact).collect()}
    assert bands == {"C0": "Low Debt", "C1": "Medium Debt", "C2": "Medium Debt", "C3": "High Debt"}


def test_running_total_counts_equal_rows_one_by_one(spark):
    fact = fact_of(spark, [("A", "A", "s", "S", "2000", 5.0), ("A", "A", "s", "S", "2000", 5.0)])
    assert sorted(r.cumulative_debt for r in analyses.cumulative_by_value(fact).collect()) == [5.0, 10.0]


def test_zero_grand_total(spark):
    fact = fact_of(spark, [("A", "A", "s", "S", "2000", 5.0), ("B", "B", "s", "S", "2000", -5.0)])
    assert all(r.percentage_contribution is None for r in analyses.country_shares(fact).collect())
    assert analyses.major_contributors(fact).count() == 0


def test_above_average_mixes_names_and_codes(spark):
    # Two codes share name X: one output group, two terms of the average.
    fact = fact_of(spark, [("X", "X1", "s", "S", "2000", 10.0), ("X", "X2", "s", "S", "2000", 10.0),
                           ("Y", "Y", "s", "S", "2000", 12.0)])
    got = {r.country_name for r in analyses.countries_above_average(fact).collect()}
    assert got == {"X", "Y"}


def test_default_indicators_fall_back_to_first_names(spark):
    pos = spark.createDataFrame([("A", n, 2000, 1.0) for n in ["d", "c", "b", "a"]],
                                "country_name string, series_name string, year bigint, value double")
    got = [r.series_name for r in dashboard.default_indicators(pos).orderBy("position").collect()]
    assert got == ["a", "b", "c"]


def test_empty_selection_keeps_schema(spark):
    pos = spark.createDataFrame([("A", "s", 2000, 1.0)], "country_name string, series_name string, year bigint, value double")
    sel = dashboard.filter_selection(pos, [], ["s"])
    assert sel.count() == 0
    for fn in (dashboard.kpi_summary, dashboard.trend_series, dashboard.indicator_breakdown,
               dashboard.yoy_growth, dashboard.composition_shares, dashboard.detail_rows):
        out = fn(sel)
        assert out.count() == 0 and len(out.columns) >= 3


def test_null_keys_and_empty_parents(spark):
    fact = fact_of(spark, [("A", None, "s", "S", "2000", 1.0), ("B", "B", "s", "S", "2000", 2.0)])
    countries = spark.createDataFrame([("B",)], "country_code string")
    indicators = spark.createDataFrame([("S",)], "series_code string")
    assert purge_orphans(fact, countries, indicators).count() == 2
    empty = spark.createDataFrame([], "country_code string")
    assert purge_orphans(fact, empty, indicators).count() == 0
    _, kept = cascade_delete(countries, fact, "country_code", ["B"])
    assert [r.country_name for r in kept.collect()] == ["A"]


def test_duplicate_dimension_keys_are_reported(spark):
    dim = spark.createDataFrame([("C1", "x"), ("C1", "y"), (None, "z"), ("C2", "w")], "country_code string, region string")
    got = {(r.key_value, r.row_count) for r in primary_key_violations(dim, "country_code").collect()}
    assert got == {("C1", 2), (None, 1)}
