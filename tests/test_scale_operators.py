"""Operators built for skew, checked against brute force on rows built here: a distributed
prefix scan with one group holding most rows, robust scores, weighted PageRank."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from debtscope.operators.measures import largest_rows, prefix_scan
from debtscope.operators.network import weighted_pagerank
from debtscope.operators.robust import robust_scores


@pytest.fixture(scope="module")
def skewed(spark):
    rng = np.random.default_rng(7)
    n = 6000
    # One hot group holds two thirds of the rows; values repeat so ties occur.
    groups = np.where(rng.random(n) < 0.66, "hot", rng.choice(["a", "b", "c", None], n))
    values = rng.integers(-5, 20, n).astype(float)
    codes = rng.choice(["x", "y", None], n)
    pdf = pd.DataFrame({"g": groups, "code": codes, "v": values})
    return spark.createDataFrame(pdf, "g string, code string, v double"), pdf


def _brute(pdf, op, exclusive):
    out = []
    ordered = pdf.assign(_k=pdf["code"].fillna("￿")).sort_values(["v", "_k"], kind="stable")
    for _, g in ordered.groupby(ordered["g"].fillna("<null>"), sort=False):
        run = g["v"].cumsum() if op == "sum" else g["v"].cummax()
        if exclusive:
            run = run.shift(1)
        out += list(zip(g["g"], g["code"], g["v"], run))
    return out


@pytest.mark.parametrize("op,exclusive", [("sum", False), ("max", True)])
def test_prefix_scan_matches_brute_force(spark, skewed, op, exclusive):
    df, pdf = skewed
    got = prefix_scan(df, ["g"], ["v", "code"], "v", "out", op=op, exclusive=exclusive, num_partitions=7).collect()

    def key(rows):
        return sorted(((g or "", c or "", v, None if o is None or o != o else round(o, 6)) for g, c, v, o in rows),
                      key=repr)

    assert key([tuple(r) for r in got]) == key(_brute(pdf, op, exclusive))


def test_prefix_scan_does_not_depend_on_partitioning(spark, skewed):
    df, _ = skewed
    a = prefix_scan(df, ["g"], ["v", "code"], "v", "out", num_partitions=3).groupBy("g").max("out").collect()
    b = prefix_scan(df.repartition(11), ["g"], ["v", "code"], "v", "out", num_partitions=13).groupBy("g").max("out").collect()
    assert sorted(map(tuple, a), key=repr) == sorted(map(tuple, b), key=repr)


def test_robust_scores_match_numpy(spark, skewed):
    df, pdf = skewed
    got = {(r["g"], r["v"]): r["score"] for r in robust_scores(df, ["g"], "v").collect()}
    for g, sub in pdf.groupby(pdf["g"].fillna("<null>")):
        off = (sub["v"] - sub["v"].median()).abs()
        for v, score in zip(sub["v"], off / (1.4826 * off.median())):
            assert got[(None if g == "<null>" else g, v)] == pytest.approx(score)


def test_identical_rows_are_numbered_one_by_one(spark):
    same = spark.range(2_000).selectExpr("'a' AS g", "1.0 AS v")
    got = sorted(r["n"] for r in prefix_scan(same, ["g"], ["v"], "v", "n", num_partitions=5).collect())
    assert got == [float(i) for i in range(1, 2_001)]


def _numpy_pagerank(edges, d=0.85):
    nodes = sorted({s for s, _, _ in edges} | {t for _, t, _ in edges})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    for s, t, w in edges:
        m[idx[s], idx[t]] += w
    out = m.sum(axis=1)
    r = np.full(n, 1 / n)
    for _ in range(2000):
        flow = (m[out > 0] / out[out > 0, None]).T @ r[out > 0]
        r = (1 - d) / n + d * (flow + r[out == 0].sum() / n)
    return dict(zip(nodes, r))


def test_pagerank_matches_dense_solution(spark):
    # A small made-up lending network with a dangling creditor (E) and a repeated pair.
    edges = [("A", "B", 2.0), ("A", "C", 1.0), ("B", "C", 3.0), ("C", "A", 1.0), ("D", "C", 5.0),
             ("D", "E", 1.0), ("A", "B", 1.0)]
    df = spark.createDataFrame(edges, "src string, dst string, weight double")
    expected = _numpy_pagerank(edges)
    got = {r["node"]: r["rank"] for r in weighted_pagerank(df).collect()}
    assert set(got) == set(expected)
    assert sum(got.values()) == pytest.approx(1.0)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-8)
    assert weighted_pagerank(df.limit(0)).collect() == []


def test_few_rows_are_left_for_the_largest_of_each_group(spark):
    df = spark.range(20_000).selectExpr("if(id % 2 = 0, 'x', null) AS name", "id", "double(id % 5000) AS value")
    df = df.union(spark.createDataFrame([("few", 1, 1.0), ("few", 2, None)], df.schema))
    left = largest_rows(df, "name", "value", 3)
    assert left.count() < 200
    top = lambda rows, name: sorted((r.value for r in rows.where(rows.name.eqNullSafe(name)).collect() if r.value is not None), reverse=True)[:3]
    for name in ("x", None, "few"):
        assert top(left, name) == top(df, name)
    assert left.where("value IS NULL").count() == 1
