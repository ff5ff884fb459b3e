"""Column types of CSV files, against the types worked out cell by cell."""

import pytest

from conftest import assert_same_rows, data_dir
from debtscope.plans import jobs, loads
from debtscope.plans.csv_types import csv_column_types, read_typed

SCHEMA = "file_id long, kind string, content binary"
# Made-up files: odd cells, a column that one file lacks, a file without lines, an unknown footer.
FILES = [
    (1, "data", "Country Code,1990,1991,1992, Note \nA, 12 ,1,9223372036854775808,..\nB,-3,,1,\n"),
    (2, "data", "Country Code,1991,1990,1992\nA,2.5,7,1\nC\n"),
    (3, "data", "Country Code,1990,1993\n"),
    (4, "data", "Country Code,1990\nLast updated,n/a\nD, \n"),
    (5, "country", "Country Code,Größe\nA,1e3\n"),
]


@pytest.fixture
def files(spark):
    return spark.createDataFrame([(i, k, bytearray(c.encode("latin-1" if k == "data" else "utf-8"))) for i, k, c in FILES], SCHEMA)


def test_types_and_conflicts(files):
    expected = [
        ("data", "Country Code", "string", []),
        ("data", "1990", "string", [1, 2]),  # file 4 has a blank, which is text; file 3 has no lines
        ("data", "1991", "double", [1]),
        ("data", "1992", "double", [2]),  # one cell is beyond 64 bits
        ("data", "1993", "string", []),
        ("data", "Note", "string", []),
        ("country", "Country Code", "string", []),
        ("country", "Größe", "double", []),
    ]
    assert_same_rows(csv_column_types(files).collect(), expected)
    assert_same_rows(csv_column_types(files.orderBy("content").repartition(3)).collect(), expected)
    assert csv_column_types(files.limit(0)).collect() == []


def test_files_are_read_with_their_types(files):
    table = read_typed(files, "data", {"1990": "bigint", "1991": "double", "Country Code": "string", "country code": "string"})
    assert table.dtypes == [("file_id", "bigint"), ("1990", "bigint"), ("1991", "double"), ("Country Code", "string"), ("country code_4", "string")]
    rows = [(1, 12, 1.0, "A", None), (1, -3, None, "B", None), (2, 7, 2.5, "A", None), (2, None, None, "C", None),
            (4, None, None, "Last updated", None), (4, None, None, "D", None)]
    assert_same_rows(table.collect(), rows)


def test_stored_tables_have_the_types_found(spark):
    found = jobs.csv_column_types(spark, data_dir("odd")).collect()
    stored = dict(jobs.warehouse(spark, data_dir("odd")).read("csv_data").dtypes)
    assert {r.column_name: r.column_type for r in found if r.kind == "data"} == {n: t for n, t in stored.items() if n != "file_id"}


def test_metadata_columns_are_found_by_header(spark):
    content = "Topic, Indicator Name ,Series Code\nDebt,Stocks,S.1\nDebt,No code,\n"
    row = loads.csv_dimension(spark.createDataFrame([(bytearray(content.encode()),)], "content binary"), loads.INDICATOR_COLUMNS).collect()
    assert [(r.series_code, r.indicator_name, r.topic, r.source_note) for r in row] == [("S.1", "Stocks", "Debt", None)]
