"""Weighted link analysis (PageRank) over an edge table, as iterated DataFrame joins.

The rank equation r(v) = (1-d)/N + d·(Σ_{u→v} r(u)·w(u,v)/W(u) + Σ_{u without out-edges} r(u)/N) gives
every node the same share of all that does not flow along edges. So ranks are proportional to the
solution of x(v) = 1 + d·Σ_{u→v} x(u)·w(u,v)/W(u), which needs nothing but each node's neighbours:
an iteration is one join and one aggregation, and only the last step adds up all nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def weighted_pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    weight: str = "weight",
    damping: float = 0.85,
    tol: float = 1e-11,
    max_iter: int = 300,
    check_every: int = 12,
) -> DataFrame:
    """PageRank of every node of ``edges``: (node, rank), ranks summing to 1.

    ``edges`` may repeat a pair (weights add). Iterates until what further iterations could add is
    below ``tol`` of the total. Every ``check_every`` iterations, which run as one job, the values
    are checkpointed to the shared checkpoint folder; that keeps the plan short and lets a lost
    executor recompute only the last few steps.
    """
    pairs = edges.groupBy(F.col(src).alias("src"), F.col(dst).alias("dst")).agg(F.sum(weight).alias("w"))
    out = pairs.groupBy("src").agg(F.sum("w").alias("out"))
    flows = pairs.join(out, "src").select("src", "dst", (F.lit(damping) * F.col("w") / F.col("out")).alias("share"))
    flows = flows.checkpoint(eager=True)
    nodes = flows.select(F.explode(F.array("src", "dst")).alias("node")).distinct().checkpoint(eager=True)
    # Each node receives 1 from itself and its share of what its neighbours have.
    own = nodes.select(F.col("node").alias("dst"), F.lit(1.0).alias("part"))
    values = nodes.withColumn("x", F.lit(1.0))
    total = None
    for step in range(1, max_iter + 1):
        received = flows.join(values, flows["src"] == values["node"]).select("dst", (F.col("x") * F.col("share")).alias("part"))
        values = received.union(own).groupBy(F.col("dst").alias("node")).agg(F.sum("part").alias("x"))
        if step % check_every == 0 or step == max_iter:
            values = values.checkpoint(eager=True)
            before, total = total, values.agg(F.sum("x")).first()[0]
            # Values only grow, and by a factor of ``damping`` less each time.
            if total is None or (before is not None and total - before <= tol * total):
                break
    return values.select("node", (F.col("x") / F.lit(total)).alias("rank"))
