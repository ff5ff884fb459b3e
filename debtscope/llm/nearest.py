"""Exact search for the vectors with the largest inner products, with one KD-tree per shard.

Every shard of the vectors is split at medians into a tree whose nodes know the tight box around
their vectors. The box bounds the inner product that any vector in it can have with a query. A
search opens the most promising node first and stops once the best one left is below the k-th score
found. Queries start in one shard; the k-th score from there goes along to all the others, which
mostly need to look at what can still beat it.

Vectors are compared as whole numbers, so that scores are exact. Shorter vectors count as ending in
zeros.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debtscope.llm.storage import Workspace
from debtscope.sources.tables import read_table

SHARD_ROWS = 4_096
LEAF_ROWS = 128
QUERY_ROWS = 1_024  # queries that travel together


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of rows of whole numbers, by floating point where it is exact."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * max(1, a.shape[1])
    if most < 2**53:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


class Tree:
    """A KD-tree over ``rows``; node i has the children 2i+1 and 2i+2."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        depth = max(0, int(np.ceil(np.log2(max(1, len(ids)) / LEAF_ROWS))))
        self.inner = 2**depth - 1
        order, spans = np.arange(len(ids)), [(0, len(ids))]
        for node in range(self.inner):
            start, end = spans[node]
            part = order[start:end]
            middle = len(part) // 2
            if len(part) > 1:
                widest = int(np.argmax(rows[part].max(axis=0) - rows[part].min(axis=0))) if rows.shape[1] else 0
                order[start:end] = part[np.argpartition(rows[part, widest], middle)] if rows.shape[1] else part
            spans += [(start, start + middle), (start + middle, end)]
        self.ids, self.rows, self.spans = ids[order], rows[order], spans
        self.low = np.array([self.rows[s:e].min(axis=0) if e > s else np.zeros(rows.shape[1], np.int64) for s, e in spans])
        self.high = np.array([self.rows[s:e].max(axis=0) if e > s else np.zeros(rows.shape[1], np.int64) for s, e in spans])

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int, at_least: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each query the (ids, scores) of its k best rows with a score of ``at_least`` or more, best first."""
        bounds = products(np.maximum(queries, 0), self.high) + products(np.minimum(queries, 0), self.low)
        for number, query in enumerate(query_ids):
            ids, scores, bar = np.empty(0, np.int64), np.empty(0, np.int64), at_least[number]
            waiting = [(-bounds[number, 0], 0)]
            while waiting and -waiting[0][0] >= bar:
                _, node = heapq.heappop(waiting)
                if node < self.inner:
                    for child in (2 * node + 1, 2 * node + 2):
                        heapq.heappush(waiting, (-bounds[number, child], child))
                    continue
                start, end = self.spans[node]
                fresh = products(queries[number : number + 1], self.rows[start:end])[0]
                good = (fresh >= bar) & (self.ids[start:end] != query)
                ids = np.concatenate([ids, self.ids[start:end][good]])
                scores = np.concatenate([scores, fresh[good]])
                best = np.lexsort((ids, -scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    bar = scores[-1]
            yield ids, scores


def top_products(vectors: DataFrame, queries: DataFrame, k: int, key: str = "vec_id", vector: str = "vector") -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each row of ``queries``.

    Both hold (``key`` long, ``vector`` array<long>), with unique keys and no nulls; a row is not its
    own neighbour. Returns (query_id, rank from 1, ``key``, score), ties to the smaller key. Empty vectors
    take no part.
    """
    vectors, queries = vectors.where(F.size(vector) > 0), queries.where(F.size(vector) > 0)
    width = vectors.agg(F.max(F.size(vector)), F.count("*")).first()
    size, shards = width[0] or 0, width[1] // SHARD_ROWS + 1

    def packed(df: DataFrame, parts: int, name: str) -> DataFrame:
        def pack(group: pa.Table) -> pa.Table:
            rows = np.zeros((len(group), size), np.int64)
            for at, values in enumerate(group["vector"]):
                rows[at, : min(size, len(values))] = values.values.to_numpy(zero_copy_only=False)[:size]
            ids = group["id"].to_numpy().astype(np.int64)
            order = np.argsort(ids)
            return pa.table({name: group["part"][:1], "ids": [ids[order].tobytes()], "rows": [rows[order].tobytes()]})

        keyed = df.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
        keyed = keyed.withColumn("part", F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
        return keyed.groupBy("part").applyInArrow(pack, f"{name} int, ids binary, rows binary")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        as_rows = lambda raw: np.frombuffer(raw, np.int64).reshape(-1, size)
        shard, tree = None, None
        for batch in batches:
            for row in range(len(batch)):
                pair = {c: batch[c][row].as_py() for c in batch.schema.names}
                if shard != pair["shard"]:
                    shard, tree = pair["shard"], Tree(np.frombuffer(pair["ids"], np.int64), as_rows(pair["rows"]))
                asked = np.frombuffer(pair["query_ids"], np.int64)
                bars = np.frombuffer(pair["bars"], np.int64) if pair["bars"] else np.full(len(asked), np.iinfo(np.int64).min)
                found = list(tree.search(asked, as_rows(pair["query_rows"]), k, bars))
                reached = np.array([max(bar, scores[-1]) if len(scores) == k else bar for bar, (_, scores) in zip(bars, found)], np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([pair["block"]], pa.int32()),
                        pa.array([reached.tobytes()], pa.binary()),
                        pa.array([[{"query_id": q, "id": i, "score": s} for q, (ids, scores) in zip(asked.tolist(), found) for i, s in zip(ids.tolist(), scores.tolist())]], hits),
                    ],
                    ["block", "bars", "found"],
                )

    hits = pa.list_(pa.struct([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.int64())]))
    schema = "block int, bars binary, found array<struct<query_id:long,id:long,score:long>>"
    with Workspace(vectors.sparkSession) as work:
        trees = work.keep(packed(vectors, shards, "shard"))
        blocks = work.keep(packed(queries, queries.count() // QUERY_ROWS + 1, "block").toDF("block", "query_ids", "query_rows"))
        home = F.pmod("block", F.lit(shards)).cast("int")
        start = blocks.withColumn("shard", home).withColumn("bars", F.lit(None).cast("binary"))
        first = work.keep(start.join(trees, "shard").mapInArrow(search, schema))
        others = F.array_except(F.sequence(F.lit(0), F.lit(shards - 1)), F.array(home))
        # A shard may hold no rows; blocks whose first shard was empty go on without a bar.
        onward = blocks.withColumn("shard", F.explode(others)).join(first.select("block", "bars"), "block", "left")
        rest = onward.join(trees, "shard").sortWithinPartitions("shard").mapInArrow(search, schema)
        found = first.union(rest).select(F.explode("found").alias("hit")).select("hit.*")
        rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
        best = found.withColumn("rank", rank).where(F.col("rank") <= k)
        return work.outlive(best.select("query_id", "rank", F.col("id").alias(key), "score"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most similar vectors for every twentieth embedding, among all others.

    Components count as 64ths, rounded down. Embeddings that are null or have a null or non-finite
    component take no part. Returns query_id, rank, vec_id and score.
    """
    table = read_table(spark, data_dir, "embeddings").select("vec_id", F.col("embedding").cast("array<double>").alias("x"))
    finite = F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    vectors = table.where(finite).select("vec_id", F.transform("x", lambda v: F.floor(v * 64)).alias("vector"))
    return top_products(vectors, vectors.where(F.col("vec_id") % 20 == 0), 20)
