"""Loads with enforced keys: readers see sound tables of one load, or those of the load before."""

import pytest

from conftest import assert_same_rows
from debtscope.operators.integrity import key_constraint_violations
from debtscope.plans import loads
from debtscope.sources.warehouse import Edition, Warehouse


def tables(spark, facts):
    countries = spark.createDataFrame([("A", "x"), ("B", "y"), ("B", "z")], "country_code string, region string")
    indicators = spark.createDataFrame([("S",), ("T",)], "series_code string")
    return countries, indicators, spark.createDataFrame(facts, "country_code string, series_code string, value double")


FACTS = [("A", "S", 1.0), ("A", "S", 1.0), ("B", "S", 2.0), ("a", "U", 3.0), ("A", "T ", 4.0), (None, "T", 5.0)]


def test_only_sound_rows_are_published(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    result = loads.load_sound_tables(wh, *tables(spark, FACTS))
    assert_same_rows(result.collect(), [(*f, r) for f, r in zip(FACTS, [None, None, "country", "both", "series", "country"])])
    sound, rejected = loads.sound_tables(wh), loads.rejected_rows(wh)
    assert_same_rows(sound[loads.FACT].collect(), FACTS[:2])
    assert_same_rows(rejected[loads.COUNTRIES].collect(), [("B", "y", "repeated key"), ("B", "z", "repeated key")])
    assert key_constraint_violations(sound[loads.COUNTRIES], sound[loads.INDICATORS], sound[loads.FACT]).collect() == []


@pytest.mark.parametrize("stop", ["write", "publish"])
def test_a_load_that_stops_changes_nothing(spark, tmp_path, monkeypatch, stop):
    wh = Warehouse(spark, str(tmp_path))
    loads.load_sound_tables(wh, *tables(spark, FACTS))
    whole = Edition.write

    def fail(self, *args):
        if stop == "publish" or args[1] == loads.FACT:
            raise RuntimeError("stopped")
        return whole(self, *args)

    with monkeypatch.context() as patch:
        patch.setattr(Edition, stop, fail)
        with pytest.raises(RuntimeError):
            loads.load_sound_tables(wh, *tables(spark, FACTS[:1]))
    assert loads.sound_tables(wh)[loads.FACT].count() == 2
    loads.load_sound_tables(wh, *tables(spark, []))  # tables without rows can be published and read too
    assert loads.sound_tables(wh)[loads.FACT].collect() == []


def test_rows_are_not_sorted_into_folders(spark, tmp_path):
    loads.load_sound_tables(Warehouse(spark, str(tmp_path)), *tables(spark, FACTS))
    assert not list(tmp_path.rglob("published=*"))
