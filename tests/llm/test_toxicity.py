import os

import numpy as np
from pyspark.sql import functions as F

from debtscope.llm import toxicity


def made_up(rng, toxic):
    """Nonsense text; the insults are made up for the test and end in ways that training may not have seen."""
    words = [f"{rng.choice(['mo', 'ta', 'li', 're'])}{rng.choice(['ko', 'ne', 'su'])}{rng.integers(0, 99)}" for _ in range(rng.integers(5, 60))]
    if toxic:
        words[rng.integers(len(words))] = f"{rng.choice(['grubazo', 'wexil'])}{rng.choice(list('abcdefghijk'))}{rng.choice(list('xyz'))}"
    return " ".join(["the", *words])


def test_recognises_new_forms_of_known_insults(spark):
    rng = np.random.default_rng(8)
    rows = [(i, made_up(rng, i % 4 == 0), int(i % 4 == 0)) for i in range(1_200)]
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    tested = F.col("doc_id") >= 900
    model = toxicity.learn_toxicity(df.select("doc_id", "text"), df.where(~tested).select("doc_id", "toxic"))
    found = toxicity.score_toxicity(df.where(tested), model).collect()
    right = [(r.score >= 0.5) == (r.toxic == 1) for r in found]
    assert len(found) == 300 and np.mean(right) > 0.97


def test_held_out_documents_of_the_corpus(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic IS NOT NULL")
    rows = toxicity.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    false = [r.predicted for r in rows if r.toxic == 0]
    assert np.mean(caught) > 0.75 and np.mean(false) < 0.05


def test_long_texts_agree_with_their_parts():
    rng = np.random.default_rng(1)
    texts = [made_up(rng, i % 3 == 0) for i in range(120)]
    label, back = np.array([i % 3 == 0 for i in range(120)], int), np.arange(120) % 4 == 0
    network = toxicity.Network.unpack(toxicity.train(texts, label, np.ones(120), back).pack())
    assert np.allclose(network.judge(texts), [network.judge([text])[0] for text in texts])


def test_odd_texts_and_columns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, "", None), (3, " \n", "y"), (4, "word " * 60_000, "z")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, None), (9, 1)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(df, toxicity.learn_toxicity(df, labels)).collect()
    assert len(rows) == 4 and all(0 <= r.score <= 1 for r in rows)
    none = toxicity.learn_toxicity(df, labels.limit(0))
    assert toxicity.score_toxicity(df.limit(0), none).collect() == []


def test_all_labelled_texts_count(spark):
    """The thresholds and word counts are those of all labels, however many there are."""
    total = 30_000
    df = spark.range(total).select(F.col("id").alias("doc_id"), F.concat(F.lit("plain word"), F.col("id") % 7).alias("text"), (F.col("id") % 2).cast("int").alias("toxic"))
    seen = []
    begin = toxicity.Network.begin
    toxicity.Network.begin = lambda buckets, counts, totals: seen.append((counts.max(axis=1), totals)) or begin(buckets, counts, totals)
    try:
        toxicity.learn_toxicity(df, df)
    finally:
        toxicity.Network.begin = begin
    (most, totals), = seen
    assert most.tolist() == totals.tolist() and 0.7 * total < totals.sum() < 0.8 * total


def test_copies_learn_from_parts(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "PART", 200)
    test_recognises_new_forms_of_known_insults(spark)
