"""Leaving most rows out of a join before their texts are moved.

A key filter is a bitmap of hashed keys, of the same size for any number of keys, that every task
gets. It never misses a key; a few others pass too, so an exact join of what is left has to follow.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 25  # 4 MB


def _place(key: str) -> Column:
    return F.pmod(F.xxhash64(F.col(key).cast("long")), F.lit(BITS))


def key_filter(keys: DataFrame, key: str) -> DataFrame:
    """The filter of all values of ``key``, a whole number; null is a value too."""
    places = keys.select(_place(key).alias("place")).withColumn("slice", F.bitmap_bucket_number("place"))
    return places.repartition("slice").groupBy("slice").agg(F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bits"))


def select_keys(df: DataFrame, keys: DataFrame, key: str, others: bool = False) -> DataFrame:
    """The rows of ``df`` whose ``key`` passes the filter ``keys``; with ``others``, the rest."""
    bit = F.bitmap_bit_position(_place(key))
    byte = F.conv(F.hex(F.substring("bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    passes = (F.bitmap_bucket_number(_place(key)) == F.col("slice")) & (F.getbit(byte, (bit % 8).cast("int")) == 1)
    return df.join(F.broadcast(keys), passes, "left_anti" if others else "left_semi")
