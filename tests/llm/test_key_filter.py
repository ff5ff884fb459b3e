from pyspark.sql import functions as F

from debtscope.llm.key_filter import key_filter, select_keys


def test_no_key_is_missed_and_few_others_pass(spark):
    rows = spark.range(-20_000, 20_000).select(F.when(F.col("id") != 0, F.col("id")).alias("doc"))
    keys = key_filter(rows.where("doc IS NULL OR doc % 10 = 0"), "doc")
    passed = [r.doc for r in select_keys(rows, keys, "doc").collect()]
    rest = [r.doc for r in select_keys(rows, keys, "doc", others=True).collect()]
    assert {None, *range(-20_000, 0, 10), *range(10, 20_000, 10)} <= set(passed)
    assert len(passed) < 4_100 and len(passed) + len(rest) == 40_000
    assert not set(passed) & set(rest)
