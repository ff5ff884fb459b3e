import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from debtscope.llm import quality


def test_label_model_finds_which_rules_to_trust():
    rng = np.random.default_rng(0)
    truth = np.where(rng.random(4_000) < 0.8, 1, -1)
    accuracy = np.array([0.95, 0.9, 0.85, 0.6])
    cast = np.where(rng.random((4_000, 4)) < accuracy, truth[:, None], -truth[:, None]) * (rng.random((4_000, 4)) < 0.7)
    patterns, index, counts = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    likely, found = quality.label_model(patterns.astype(float), counts.astype(float))
    assert found == pytest.approx(accuracy, abs=0.06)
    assert np.mean((likely[index.ravel()] > 0.5) == (truth > 0)) > 0.93


def test_agrees_with_labels_it_never_saw(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = quality.judged_documents(spark, folder).join(labels, "doc_id").where("quality IS NOT NULL").collect()
    good = [r.keep for r in rows if r.quality == 1]
    junk = [r.keep for r in rows if r.quality == 0]
    assert np.mean(good) > 0.99
    assert np.mean(junk) < 0.05


def test_odd_texts_and_columns(spark):
    prose = "The report came out on Monday. It says little that is new, but it says it well."
    texts = [prose] * 30 + ["WIN!! NOW!! BUY!! " * 30] * 5 + [None, "", " \n", "ok", "word " * 40_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, quality_score string")
    kept = quality.remove_junk(spark, df, "")
    assert kept.columns == df.columns
    found = {r.doc_id for r in kept.collect()}
    assert set(range(30)) <= found and found.isdisjoint({*range(30, 38), 39})
    assert quality.remove_junk(spark, df.where(F.lit(False)), "").collect() == []


def test_repetition_late_in_a_text_counts():
    table = quality._class_table()
    fresh = " ".join(f"word{i}" for i in range(400))
    assert quality.describe(fresh, table)[1]["variety"] == 1
    assert quality.describe(fresh + " again and" * 400, table)[1]["variety"] < 0.01
