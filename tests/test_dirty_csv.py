"""The load pipeline and dashboard over a small dirty CSV extract with hand-worked answers.

The CSV below is made up for the test: padded headers and codes, a repeated row, missing
markers, a row without a country code and a footer line, written as ISO-8859-1.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from debtscope.operators.clean import drop_duplicate_rows, drop_missing, trim_headers, trim_strings
from debtscope.operators.integrity import cascade_delete, foreign_key_violations, purge_orphans
from debtscope.operators.reshape import CSV_YEAR_HEADER, unpivot_years
from debtscope.plans import dashboard, loads
from debtscope.plans.facts import long_fact
from debtscope.sources.csv import read_csv
from debtscope.sources.warehouse import Warehouse

DIRTY = """Country Name, Country Code ,Counterpart Area Code,Series Name,Series Code,2018,2019,2020
Aland,ALD,WLD,"Debt stocks, total",STK,100,150,300
Aland,ALD,WLD,Interest payments,INT,10,..,30
Bôra,BOR,WLD,"Debt stocks, total",STK,200,,390
Bôra,BOR,WLD,Interest payments,INT,0,-5,NA
Ceto,CET,WLD,Interest payments,INT,20,,
Ceto,CET,WLD,Interest payments,INT,20,,
Ceto, CET ,WLD,"Debt stocks, total",STK,,40,
Dune,DUN,WLD,Interest payments,INT,7,,
Aland,ALD,,Other flows,OTH,,,1
Nokey,,WLD,Interest payments,INT,9,9,9
Last updated: 2021
"""

SNAKE = {
    "Country Name": "country_name",
    "Country Code": "country_code",
    "Counterpart Area Code": "counterpart_area_code",
    "Series Name": "series_name",
    "Series Code": "series_code",
}


@pytest.fixture(scope="module")
def raw(spark):
    folder = tempfile.mkdtemp(prefix="dirty-csv-")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w", encoding="iso-8859-1") as fh:
        fh.write(DIRTY)
    df = read_csv(spark, path, encoding="latin-1")
    df = trim_headers(df)
    return df.toDF(*[SNAKE.get(c, c) for c in df.columns])


@pytest.fixture(scope="module")
def fact(raw):
    return long_fact(raw, CSV_YEAR_HEADER)


def total(df):
    return df.agg(F.sum("value")).first()[0]


def test_scan_keeps_accents_and_pads_footer(raw):
    rows = raw.collect()
    assert len(rows) == 11
    assert "Bôra" in {r.country_name for r in rows}
    footer = rows[-1]
    assert footer.country_name == "Last updated: 2021" and footer.country_code is None


def test_wide_load_drops_keyless_and_repeats(raw):
    wide = drop_duplicate_rows(drop_missing(trim_strings(raw), ["country_code", "counterpart_area_code", "series_code"]))
    assert wide.count() == 7


def test_unpivot_and_long_load(raw, fact):
    assert unpivot_years(raw, CSV_YEAR_HEADER).count() == 33
    assert fact.count() == 14
    assert total(fact) == 1263


def test_foreign_keys_and_purge(spark, fact):
    countries = spark.createDataFrame([("ALD",), ("BOR",), ("CET",)], "country_code string")
    indicators = spark.createDataFrame([("STK",), ("INT",)], "series_code string")
    bad_country = {(r.key_value, r.row_count) for r in foreign_key_violations(fact, countries, "country_code").collect()}
    assert {k for k, _ in bad_country} == {" CET ", "DUN"}
    bad_series = {r.key_value for r in foreign_key_violations(fact, indicators, "series_code").collect()}
    assert bad_series == {"OTH"}
    purged = purge_orphans(fact, countries, indicators)
    assert purged.count() == 11 and total(purged) == 1215
    assert purge_orphans(purged, countries, indicators).count() == 11
    _, after = cascade_delete(countries, purged, "country_code", ["BOR"])
    assert after.count() == 7


@pytest.fixture(scope="module")
def sel(fact):
    pos = dashboard.dashboard_dataset(fact)
    return dashboard.filter_selection(pos, ["Aland", "Bôra", "Ceto"], dashboard.default_indicators(pos))


def test_dashboard_defaults_and_selection(fact, sel):
    pos = dashboard.dashboard_dataset(fact)
    assert pos.count() == 12
    picks = [r.series_name for r in dashboard.default_indicators(pos).orderBy("position").collect()]
    assert picks == ["Debt stocks, total", "Interest payments"]
    assert sel.count() == 10


def test_kpis(sel):
    row = dashboard.kpi_summary(sel).first()
    assert row.total_debt == 1260 and row.total_label == "$1,260"
    assert row.highest_country == "Aland" and row.lowest_country == "Ceto"


def test_growth_from_previous_available_year(sel):
    got = {(r.country_name, r.year): r.yoy_growth_pct for r in dashboard.yoy_growth(sel).collect()}
    assert got[("Aland", 2018)] is None
    assert got[("Aland", 2019)] == pytest.approx(36.363636, rel=1e-6)
    assert got[("Aland", 2020)] == pytest.approx(120.0)
    assert got[("Bôra", 2020)] == pytest.approx(95.0)
    assert got[("Ceto", 2018)] is None and got[("Ceto", 2019)] == pytest.approx(0.0)


def test_composition_shares_add_up(sel):
    rows = dashboard.composition_shares(sel).collect()
    # 3 economies and 5 leaves: Bôra has no positive interest payments.
    assert len(rows) == 8
    ceto = [r for r in rows if r.country_name == "Ceto"]
    country = [r for r in ceto if r.level == "country"][0]
    assert country.share_of_parent == pytest.approx(80 / 1260)
    assert all(r.share_of_parent == pytest.approx(0.5) for r in ceto if r.level == "indicator")
    assert sum(r.share_of_parent for r in rows if r.level == "country") == pytest.approx(1.0)


def test_export_round_trip(spark, sel):
    out = os.path.join(tempfile.mkdtemp(prefix="export-"), "download")
    back = dashboard.dashboard_export(sel, out)
    assert sorted(back.collect()) == sorted(sel.collect())
    header_lines = [
        open(os.path.join(out, f), encoding="utf-8").readline().strip()
        for f in os.listdir(out)
        if f.endswith(".csv")
    ]
    assert header_lines and all(h == "Country Name,Series Name,Year,Value" for h in header_lines)


def test_csv_extract_pipeline(spark, raw):
    folder = tempfile.mkdtemp(prefix="dirty-csv-pipeline-")
    path = os.path.join(folder, "extract.csv")
    with open(path, "w", encoding="iso-8859-1") as fh:
        fh.write(DIRTY)
    fact = loads.load_csv_extract(spark, path)
    assert fact.columns[:5] == ["country_name", "country_code", "counterpart_area_code", "series_name", "series_code"]
    assert fact.count() == 14 and total(fact) == 1263


def test_warehouse_scan_prunes_and_filters(spark, fact):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    wh.replace(fact, "debt_data")
    scanned = wh.scan("debt_data", ["country_name", "value"], F.col("value") > 100)
    assert scanned.columns == ["country_name", "value"]
    assert sorted(r.value for r in scanned.collect()) == [150.0, 200.0, 300.0, 390.0]
    plan_text = scanned._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(value), GreaterThan(value,100.0)]" in plan_text
