"""Spreading records over weighted shards by rendezvous hashing.

Each shard draws a pseudo-random score for a record from the record's key and the shard's number;
the highest score wins. A record's shard therefore depends on its key and the shards alone, a
shard receives records in proportion to its weight, and a new shard takes over just those records
for which it now scores highest: nothing moves between the old shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from debtscope.llm.storage import shared_folder
from debtscope.sources.tables import read_table

SHARDS = 16


def _score(key: Column, shard: int, weight: float) -> Column:
    """-weight / ln(u), u uniform in (0, 1): the maximum falls to a shard in proportion to its weight."""
    draw = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return F.lit(-float(weight)) / F.log(draw)


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0, 1, ...) of ``key``, given each shard's weight; weights must be positive.

    Appending a weight moves records only to the new shard. A null key counts as one key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("every shard needs a positive weight")
    scores = [F.struct(_score(key, s, w).alias("score"), F.lit(s).alias("shard")) for s, w in enumerate(weights)]
    return F.array_max(F.array(*scores))["shard"]


def number_within(df: DataFrame, group: str, order: Sequence[str], name: str = "slot") -> DataFrame:
    """Add a gapless number from 0 within each ``group``, however large the group is.

    Rows are counted per group and input partition, so no task holds a group whole. The input is
    checkpointed, which fixes its partitions even if an executor is lost.
    """
    shared_folder(df.sparkSession)
    fixed = df.withColumn("__part", F.spark_partition_id()).checkpoint(eager=True)
    counts = fixed.groupBy(group, "__part").agg(F.count("*").alias("__n"))
    before = Window.partitionBy(group).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(
        F.col(group).alias("__group"),
        F.col("__part").alias("__of"),
        F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"),
    )
    within = F.row_number().over(Window.partitionBy(group, "__part").orderBy(*order))
    return (
        fixed.withColumn("__row", within)
        .join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__part") == F.col("__of")))
        .withColumn(name, F.col("__start") + F.col("__row") - 1)
        .drop("__group", "__of", "__part", "__row", "__start", "__n")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every document in one of 16 equal shards, by its id.

    Returns doc_id; size, the text's UTF-8 bytes plus one; text_crc32, its checksum; law, the
    rule that holds ('key': the id and the number of shards decide); shard; slot, the document's
    number within its shard; and grown_shard, where it lies once there are 17 shards. A null text
    has the size and checksum of an empty one.
    """
    text = F.coalesce("text", F.lit(""))
    placed = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"),
    )
    numbered = number_within(placed, "shard", ["doc_id", "text_crc32", "size"])
    return numbered.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
