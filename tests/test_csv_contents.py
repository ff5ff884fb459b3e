"""CSV files held as bytes: loading, comparing editions, and the labels of the composition chart."""

from __future__ import annotations

from conftest import assert_same_rows, data_dir
from debtscope.functions.labels import amount_label, percent_label
from debtscope.plans import jobs, loads, panel


def _file(text: str, encoding: str = "latin-1"):
    return (bytearray(text.encode(encoding)),)


def test_wide_files_with_their_own_years(spark):
    names = "Country Name,Country Code,Counterpart Area Name,Counterpart Area Code,Series Name,Series Code"
    files = spark.createDataFrame([
        _file(f'{names}, 2001 ,2002\r\n"Côte, ""X""", CIV,World,WLD,Debt,D.1,5.0,..\r\nA,AAA,,,S,D.1,NA\r\n\r\nLast Updated: now\r\n'),
        _file(f"{names},2003\nA,AAA,World,WLD,S,D.1, 7 \nA,NA,World,WLD,S,D.1,8\n"),
        _file(""),
    ], "content binary")
    assert_same_rows(loads.csv_long_fact(files).collect(), [
        ('Côte, "X"', " CIV", "World", "WLD", "Debt", "D.1", "2001", 5.0),
        ("A", "AAA", "World", "WLD", "S", "D.1", "2003", 7.0),
    ])


def test_metadata_files_with_line_breaks(spark):
    files = spark.createDataFrame([_file('Code,Name,Notes\n" A ",n/a,"two\nlines ""é"""\n,x,y\n A,,"two\nlines ""é"""\n', "utf-8")], "content binary")
    assert_same_rows(loads.csv_dimension(files, {"code": "Code", "name": "Name", "notes": "Notes"}).collect(), [("A", None, 'two\nlines "é"')])


def test_changes_between_editions(spark):
    schema = "country_code string, counterpart_area_code string, series_code string, year string, value double"
    old = spark.createDataFrame([("A", None, "S", "2001", 1.0), ("A", None, "S", "2002", 2.0), ("B", "W", "S", "2001", 3.0),
                                 ("A", None, "S", "2003", 9.0)], schema)
    new = spark.createDataFrame([(" A", None, "S", "2001", 1.0), ("A", None, "S", "2002", 5.0), ("A", None, "S", "2003", None),
                                 ("C", "W", "S", "2001", 4.0), ("C", "W", "S", "2001", 4.0)], schema)
    assert_same_rows(panel.edition_changes(new, old).collect(), [
        ("A", None, "S", 2002, 5.0, "added"), ("A", None, "S", 2002, 2.0, "removed"),
        ("A", None, "S", 2003, 9.0, "removed"), ("C", "W", "S", 2001, 4.0, "added"),
    ])
    assert panel.edition_changes(old, old).collect() == []


def test_delivered_files_load(spark):
    folder = data_dir("sf0.001")
    fact = jobs.csv_extract_load(spark, folder)
    assert fact.count() > 0 and fact.where("value IS NULL OR country_code IS NULL").count() == 0
    kinds = {r.dimension for r in jobs.metadata_csv_load(spark, folder).select("dimension").distinct().collect()}
    assert kinds == {"country", "series"}
    assert {r.change for r in jobs.edition_changes(spark, folder).select("change").distinct().collect()} <= {"added", "removed"}


def test_labels(spark):
    df = spark.createDataFrame([(0.0625, 1259.5), (1.0, 0.0), (None, None), (0.0004, 1234567.4)], "s double, v double")
    assert_same_rows(df.select(percent_label("s"), amount_label("v")).collect(),
                     [("6.3%", "$1,260"), ("100.0%", "$0"), (None, None), ("0.0%", "$1,234,567")])
