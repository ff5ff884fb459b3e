"""Streaming inputs with declared schemas."""

from __future__ import annotations

import glob as _glob
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The revision feed as delivered.
FEED_SCHEMA = StructType(
    [
        StructField("revision_id", LongType(), True),
        StructField("released_at", TimestampType(), True),
        StructField("received_at", TimestampType(), True),
        StructField("release_label", StringType(), True),
        StructField("country_code", StringType(), True),
        StructField("counterpart_area_code", StringType(), True),
        StructField("series_code", StringType(), True),
        StructField("year", IntegerType(), True),
        StructField("value", DoubleType(), True),
        StructField("op", StringType(), True),
        StructField("note", StringType(), True),
    ]
)


# Older than any file: a hundred years.
REMEMBER_FILES = "36500d"


def stream_path(path: str) -> str:
    """A path the streaming file source accepts: folders as they are; a single file as a glob
    that matches only it (the source watches folders, not files)."""
    if "://" in path or not os.path.isfile(path):
        return path
    head, tail = os.path.split(path)
    return os.path.join(head, _glob.escape(tail[:-1]) + f"[{tail[-1]}]")


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Parquet files under ``path`` as a stream, each file read once, whatever its date.

    The source remembers every file it has read, by name; by default it would forget files that are
    a week older than the newest, and pass over new files with such a date.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", REMEMBER_FILES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))
