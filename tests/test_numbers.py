from pyspark.sql import functions as F

from debtscope.functions.numbers import is_number, number_value, parse_number
from debtscope.operators.reshape import numeric_cells

NUMBERS = {"12": 12, " 4375 ": 4375, "12\n": 12, "12\x85": 12, " -.5e1\t": -5, "+3.": 3}
OTHERS = ["7d", "NaN", "inf", "0x1p3", "1\n2", "..", ".", "", " ", "1,250", None]


def test_padded_cells_are_numbers_and_special_words_are_not(spark):
    rows = spark.createDataFrame([(c,) for c in [*NUMBERS, *OTHERS]], "cell string")
    found = rows.select("cell", is_number("cell"), parse_number("cell"), F.when(is_number("cell"), number_value("cell"))).collect()
    assert [tuple(r) for r in found] == [(c, True, v, v) for c, v in NUMBERS.items()] + [(c, False, None, None) for c in OTHERS]


def test_each_cell_is_parsed_once(spark):
    wide = spark.createDataFrame([("a", "1")], "code string, yr_2000 string")
    plan = numeric_cells(wide)._jdf.queryExecution().optimizedPlan().toString()
    condition = plan[plan.index("Filter") :]
    assert "RLIKE" in condition and "cast(" not in condition
