"""Whitening embeddings: their principal components, each scaled to variance one.

The components come from a QR factorisation of the centred vectors by shifted Cholesky steps. A pass
over the data multiplies the vectors with one another, which gives a small square matrix; its Cholesky
factor makes the vectors nearly orthogonal, and further passes finish the job. A shift of the matrix
keeps the first steps possible when dimensions depend on one another. The product of all factors is
R, whose singular values and vectors are those of the whole table. Only these small matrices reach
the driver, and the vectors themselves are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from debtscope.sources.tables import read_table

PASSES = 8  # at most; three are enough unless dimensions nearly depend on one another
ROUNDING = np.finfo(float).eps
ROWS = 4_096  # vectors that a task multiplies at once


def matrix_of(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a column without nulls, all of them ``width`` long, as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def usable(vectors: DataFrame, vector: str) -> DataFrame:
    """The rows whose vector is neither null nor empty, and holds neither nulls nor non-finite numbers."""
    bad = lambda c: c.isNull() | F.isnan(c.cast("double")) | (F.abs(c.cast("double")) == float("inf"))
    return vectors.where((F.size(vector) > 0) & ~F.exists(vector, bad))


def added_up(vectors: DataFrame, vector: str, width: int, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``part`` over all blocks of vectors, as a flat array.

    Each task adds up its own blocks; Spark adds up the tasks, cell by cell.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            rows = matrix_of(batch[0], width)
            for start in range(0, len(rows), ROWS):
                own = part(rows[start : start + ROWS]).ravel()
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    parts = vectors.select(vector).mapInArrow(run, f"cell long, value {kind}")
    cells = parts.groupBy("cell").agg(F.sum("value").alias("value")).orderBy("cell").toPandas()
    return cells["value"].to_numpy()


@dataclass
class Components:
    """What a table's vectors have in common: what ``whiten`` needs to know."""

    rows: int
    sums: np.ndarray  # of each dimension
    directions: np.ndarray  # one column for each component, scaled to give variance one
    explained: np.ndarray  # each component's share of the whole variance

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        """The vectors less their mean; whole numbers are subtracted before anything is rounded."""
        return (vectors * self.rows - self.sums) / max(1, self.rows)


def fit(vectors: DataFrame, vector: str = "embedding", components: int = 8) -> Components:
    """The ``components`` directions in which the vectors vary most, from all ``usable`` rows.

    Vectors must have the length of the longest; shorter ones take no part. There are fewer directions
    where the vectors vary in fewer. Each has its largest entry positive.
    """
    good = usable(vectors, vector).select(vector)
    count, width = good.groupBy(F.size(vector).alias("width")).count().orderBy(F.desc("width")).select("count", "width").first() or (0, 0)
    if not count:
        return Components(0, np.empty(0), np.empty((0, 0)), np.empty(0))
    good = good.where(F.size(vector) == width)
    whole = good.schema[vector].dataType.elementType.simpleString() in ("tinyint", "smallint", "int", "bigint")
    kind = ("bigint", np.int64) if whole else ("double", np.float64)
    sums = added_up(good, vector, width, lambda rows: rows.sum(axis=0, dtype=kind[1]), kind[0]).astype(kind[1])
    found = Components(count, sums, np.empty((width, 0)), np.empty(0))

    upper = np.eye(width)  # R: the centred vectors are orthogonal ones times R
    for step in range(PASSES):
        apart = np.linalg.inv(upper)

        def products(rows: np.ndarray) -> np.ndarray:
            rows = found.centred(rows) @ apart
            return rows.T @ rows

        square = added_up(good, vector, width, products, "double").reshape(width, width)
        square = (square + square.T) / 2
        size, axes = np.linalg.eigh(square)
        size = np.maximum(size, 0)
        # Orthogonal, apart from directions in which the vectors don't vary at all.
        if step and (np.minimum(size, np.abs(size - 1)) < 1e-8).all():
            break
        shift = 11 * width * (width + 1) * ROUNDING * size[-1] or 1.0
        upper = np.linalg.cholesky(square + shift * np.eye(width)).T @ upper
    _, spread, turned = np.linalg.svd(np.sqrt(size)[:, None] * (axes.T @ upper))
    spread = spread[spread > spread[0] * width * 1e-13]  # smaller ones are rounding errors
    used = turned[: min(components, len(spread))].T
    used = used * np.where(used[np.abs(used).argmax(axis=0), np.arange(used.shape[1])] < 0, -1, 1)
    found.directions = used * np.sqrt(count) / spread[: used.shape[1]]
    found.explained = (spread**2 / (spread**2).sum())[: used.shape[1]]
    return found


def whiten(vectors: DataFrame, found: Components, vector: str = "embedding", name: str = "whitened") -> DataFrame:
    """The rows that ``fit`` took into account, with the vector's value on each component as an array ``name``.

    A further column, ``deviation``, holds the squared distance from the mean times the square of the
    number of rows. It is exact for whole numbers, as long as it fits 64 bits.
    """
    kept = [c for c in vectors.columns if c not in (name, "deviation")]
    good = usable(vectors, vector).where(F.size(vector) == len(found.sums)).select(*kept)
    whole = found.sums.dtype == np.int64
    schema = good.select("*", F.array().cast("array<double>").alias(name), F.lit(0).cast("bigint" if whole else "double").alias("deviation")).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix_of(batch[vector], len(found.sums))
            apart = rows * found.rows - found.sums
            values = found.centred(rows) @ found.directions
            ends = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * values.shape[1])
            listed = pa.ListArray.from_arrays(ends, pa.array(values.ravel()))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), listed, pa.array((apart * apart).sum(axis=1))], [*kept, name, "deviation"])

    return good.mapInArrow(run, schema)


def identity_error(vectors: DataFrame, found: Components, vector: str = "embedding") -> float:
    """How far the covariance of the whitened vectors is from the identity: its largest difference in any entry."""
    size = found.directions.shape[1]
    if not size:
        return 0.0

    def products(rows: np.ndarray) -> np.ndarray:
        rows = np.column_stack([found.centred(rows) @ found.directions, np.ones(len(rows))])
        return rows.T @ rows / found.rows

    good = usable(vectors, vector).where(F.size(vector) == len(found.sums))
    moments = added_up(good, vector, len(found.sums), products, "double").reshape(size + 1, size + 1)
    mean = moments[:-1, -1]
    return float(np.abs(moments[:-1, :-1] - np.outer(mean, mean) - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's values on the eight main components of all embeddings, in fixed-point numbers.

    Returns vec_id, component from 1, n, deviation, whitened, explained and identity_error, with one row
    for each vector and component. Vectors that are null or hold null or non-finite numbers are left out.
    """
    vectors = usable(read_table(spark, data_dir, "embeddings"), "embedding").select(
        "vec_id", F.transform("embedding", lambda c: F.floor(1024 * c.cast("double")) + 100_000).alias("embedding")
    )
    found = fit(vectors)
    error = identity_error(vectors, found)
    explained = F.array(*map(F.lit, found.explained.tolist())).cast("array<double>")
    return (
        whiten(vectors, found)
        .select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
        .select(
            "vec_id",
            (F.col("place") + 1).alias("component"),
            F.lit(found.rows).cast("long").alias("n"),
            "deviation",
            "whitened",
            explained[F.col("place")].alias("explained"),
            F.lit(error).alias("identity_error"),
        )
    )
