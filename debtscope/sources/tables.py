"""Parquet extracts as delivered: one table per name under a data folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Where extract ``name`` lives under ``data_dir`` (a file or folder named NAME.parquet)."""
    return os.path.join(data_dir, f"{name}.parquet") if "://" not in data_dir else f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one extract lazily. Column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))
