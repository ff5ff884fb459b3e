import collections
import zlib

import pytest

from debtscope.llm.sharding import number_within, rendezvous_shard, shard_documents
from pyspark.sql import functions as F


def test_growth_moves_records_only_to_the_new_shard(spark):
    keys = spark.range(20_000)
    rows = keys.select(rendezvous_shard(F.col("id"), [1.0] * 5), rendezvous_shard(F.col("id"), [1.0] * 6)).collect()
    assert all(new in (old, 5) for old, new in rows)
    assert sum(new == 5 for _, new in rows) == pytest.approx(20_000 / 6, rel=0.1)


def test_shards_fill_by_weight(spark):
    rows = spark.range(30_000).groupBy(rendezvous_shard(F.col("id"), [1.0, 2.0, 3.0]).alias("s")).count().collect()
    assert {r.s: r["count"] for r in rows} == pytest.approx({0: 5_000, 1: 10_000, 2: 15_000}, rel=0.1)


def test_weights_must_be_positive():
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), [1.0, 0.0])


def test_numbers_are_gapless_with_null_and_repeated_groups(spark):
    df = spark.createDataFrame([("a", 1)] * 7 + [(None, 2)] * 3 + [("b", None)], "g string, v int").repartition(4)
    numbers = collections.defaultdict(list)
    for r in number_within(df, "g", ["v"]).collect():
        numbers[r.g].append(r.slot)
    assert {g: sorted(n) for g, n in numbers.items()} == {"a": list(range(7)), None: [0, 1, 2], "b": [0]}


def test_documents_with_odd_texts(spark, tmp_path):
    texts = {1: "é", 2: None, 3: "", 4: "x" * 300_000, 5: "same", 6: "same"}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = shard_documents(spark, str(tmp_path)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32, r.law) == (len(raw) + 1, zlib.crc32(raw), "key")
        assert r.grown_shard in (r.shard, 16)
    slots = collections.defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert shard_documents(spark, str(tmp_path)).collect() == []
