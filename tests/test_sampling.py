"""Weighted samples: the same whatever the partitioning, whole if small, and right on average."""

import pytest
from pyspark.sql import functions as F

from conftest import assert_same_rows
from debtscope.operators.sampling import estimated_totals, weighted_sample

SIZE = 400


@pytest.fixture(scope="module")
def rows(spark):
    """20,000 rows in five groups of very different size, a third of them the same row."""
    ids = spark.range(20_000)
    group = F.when(F.col("id") % 3 == 0, "same").otherwise(F.concat(F.lit("g"), F.floor(F.log2(F.col("id") % 16 + 1))))
    value = F.when(F.col("id") % 3 == 0, 5.0).otherwise(F.pow(F.col("id") % 997 + 1, F.lit(1.5)))
    return ids.select(F.when(group != "g0", group).alias("name"), value.alias("value"))


def test_same_sample_under_any_partitioning(rows):
    sample = weighted_sample(rows, "value", SIZE).collect()
    assert len(sample) == SIZE and min(r.weight for r in sample) >= 1
    assert_same_rows(weighted_sample(rows.repartition(13).orderBy("value"), "value", SIZE).collect(), sample)


def test_totals_lie_within_their_bounds(rows):
    exact = {r.name: r.total for r in rows.groupBy("name").agg(F.sum("value").alias("total")).collect()}
    everything = sum(exact.values())
    estimates = {r.name: r for r in estimated_totals(weighted_sample(rows, "value", SIZE), "name", "value").collect()}
    for name, total in exact.items():
        allowed = 4 * ((total * everything / SIZE) ** 0.5 + everything / SIZE)
        assert abs((estimates[name].total if name in estimates else 0) - total) <= allowed
        if name in estimates:
            assert estimates[name].low <= total <= estimates[name].high
    assert abs(sum(e.total for e in estimates.values()) - everything) <= 4 * (everything / SIZE**0.5 + everything / SIZE)


def test_small_tables_are_returned_whole(spark):
    few = spark.createDataFrame([("a", 1.0), ("a", 1.0), (None, 3.0)], "name string, value double")
    assert_same_rows(weighted_sample(few, "value", 3).collect(), [("a", 1.0, 1.0), ("a", 1.0, 1.0), (None, 3.0, 1.0)])
    assert weighted_sample(few.limit(0), "value", 3).collect() == []
