"""Tables and views in the catalog: the view follows its table, and readers are not disturbed."""

import uuid

import pytest

from conftest import assert_same_rows, data_dir, duck
from debtscope.plans import analyses, jobs, loads
from debtscope.sources.catalog import Catalog
from debtscope.sources.warehouse import Warehouse


def test_a_view_follows_its_table_into_new_sessions(spark, tmp_path):
    catalog = Catalog(Warehouse(spark, str(tmp_path)), f"test-{uuid.uuid4().hex}")
    make = lambda rows: spark.createDataFrame(rows, "country_name string, value double")
    fact = catalog.publish(make([("A", 1.0), ("A", 2.0), ("B", 3.0), (None, 9.0), ("C", 1.0)]), "fact")
    view = analyses.durable_top_countries_view(catalog, "fact", "top", 3)
    top = lambda: [tuple(r) for r in spark.newSession().table(view).collect()]
    assert top() == [(None, 9.0), ("A", 3.0), ("B", 3.0)]
    reader = catalog.publish(fact.where("country_name <> 'A'"), "fact")
    assert top() == [("B", 3.0), ("C", 1.0)]
    catalog.publish(make([]), "fact")
    assert top() == [] and reader.count() == 2
    assert analyses.durable_top_countries_view(catalog, "fact", "top", 3) == view and top() == []
    with pytest.raises(ValueError):
        catalog.publish(spark.range(3), "fact")
    assert top() == []


def test_the_view_shows_the_purged_table(spark):
    folder = data_dir("odd")
    for _ in range(2):
        rows = jobs.durable_top_countries_view(spark, folder).collect()
        assert_same_rows(rows, duck(folder).execute(loads.DURABLE_TOP_COUNTRIES_VIEW_SQL).fetchall())
