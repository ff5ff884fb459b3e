import math

import numpy as np
import pytest

from debtscope.llm import nearest


def expected(rows):
    vectors = {
        i: np.array([math.floor(64 * float(x)) for x in v])
        for i, v in rows
        if v is not None and all(x is not None and math.isfinite(x) for x in v)
    }
    for query, vector in vectors.items():
        if query % 20 == 0:
            others = sorted((-int(vector @ other), i) for i, other in vectors.items() if i != query)
            for rank, (score, i) in enumerate(others[:20], start=1):
                yield query, rank, i, -score


@pytest.mark.parametrize("count, shard_rows", [(900, 4_096), (900, 100), (15, 4_096)])
def test_matches_brute_force(spark, tmp_path, monkeypatch, count, shard_rows):
    monkeypatch.setattr(nearest, "SHARD_ROWS", shard_rows)
    monkeypatch.setattr(nearest, "LEAF_ROWS", 8)
    monkeypatch.setattr(nearest, "QUERY_ROWS", 20)
    rng = np.random.default_rng(4)
    rows = [(i, rng.normal(0, 0.2, 6).astype(np.float32).tolist()) for i in range(count)]
    rows[3:9] = [(i, rows[0][1]) for i in range(3, 9)]  # ties
    rows += [(10_000, None), (10_020, [0.1, None, 0.0, 0.0, 0.0, 0.0]), (10_040, [float("nan")] * 6), (10_060, [float("inf"), 0.0, 0.0, 0.0, 0.0, 0.0])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, label int")
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    found = [tuple(r) for r in nearest.similar_vectors(spark, str(tmp_path)).collect()]
    assert sorted(found) == sorted(expected(rows))


def test_large_components_stay_exact():
    a = np.array([[2**31, 1], [3, -(2**30)]])
    assert nearest.products(a, a).tolist() == [[2**62 + 1, 3 * 2**31 - 2**30], [3 * 2**31 - 2**30, 9 + 2**60]]


def test_no_vectors(spark, tmp_path):
    spark.createDataFrame([], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert nearest.similar_vectors(spark, str(tmp_path)).collect() == []


def test_only_empty_vectors(spark):
    df = spark.createDataFrame([(20, []), (21, [])], "vec_id long, vector array<long>")
    assert nearest.top_products(df, df, 3).collect() == []
