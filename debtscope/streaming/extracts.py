"""Loading wide extract files into the long fact table as they arrive, each file exactly once.

The streaming file source records every file it has handed out in its checkpoint, so a file
is never read twice, and the Parquet sink commits each micro-batch atomically through its
metadata log, so readers never see a half-loaded file. A stop at any point and a restart end with
exactly the rows of one uninterrupted run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from debtscope.plans.facts import long_fact
from debtscope.streaming.sources import read_parquet_stream


def load_extracts(
    spark: SparkSession,
    extract_dir: str,
    fact_path: str,
    checkpoint: str,
    schema: StructType | None = None,
    files_per_batch: int | None = None,
    available_now: bool = True,
):
    """Start the load; returns the streaming query.

    ``schema`` defaults to the columns of all extracts together, since later ones may add years.
    """
    schema = schema or spark.read.option("mergeSchema", True).parquet(extract_dir).schema
    stream = read_parquet_stream(spark, extract_dir, schema, files_per_batch)
    tagged = stream.withColumn("source_file", F.col("_metadata.file_name"))
    fact = long_fact(tagged)
    writer = (
        fact.writeStream.format("parquet")
        .option("path", fact_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def loaded_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The committed rows of the incrementally loaded fact table."""
    return spark.read.parquet(fact_path)
