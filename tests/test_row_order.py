"""Rows and their order, where a report shows them as they come."""

from collections import Counter

import pytest

from debtscope.plans import analyses, dashboard

ROWS = [("B", "s", 2001, 1.0), ("A", "t", 2001, 2.0), ("A", "s", 2003, 3.0), ("A", "s", 2001, 4.0), ("B", "s", 2003, 5.0), ("A", "s", 2002, 6.0)]


@pytest.fixture
def selection(spark):
    return spark.createDataFrame(ROWS, "country_name string, series_name string, year long, value double").repartition(4)


def test_trend_lines_run_by_year(selection):
    assert [tuple(r) for r in dashboard.trend_series(selection).collect()] == sorted(ROWS)


def test_detail_grid_starts_with_the_newest_year(selection):
    rows = [tuple(r) for r in dashboard.detail_rows(selection).collect()]
    assert [(r[2], r[0]) for r in rows] == [(2003, "A"), (2003, "B"), (2002, "A"), (2001, "A"), (2001, "A"), (2001, "B")]
    assert Counter(rows) == Counter(ROWS)


def test_preview_shows_rows_of_the_table(selection):
    shown = Counter(tuple(r) for r in analyses.preview_rows(selection.union(selection), 10).collect())
    assert shown.total() == 10 and not shown - Counter(2 * ROWS)
    assert Counter(tuple(r) for r in analyses.preview_rows(selection, 10).collect()) == Counter(ROWS)
