"""Intermediate tables in the folder that all executors share.

A job that needs a table several times, or whose lineage has to end, keeps it in a ``Workspace``:
Parquet files under ``spark.checkpoint.dir``. The folder is made by the workspace and removed when
the job that opened it is done with it.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; a temporary one where none is set (local runs)."""
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        folder = tempfile.mkdtemp(prefix="checkpoints-")
        spark.conf.set("spark.checkpoint.dir", folder)
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


class Workspace:
    """Tables that live as long as the ``with`` block.

    ``keep`` writes a table and returns it as read back, which tells Spark its size. ``outlive``
    turns a small one into a checkpoint, which Spark itself removes once nothing refers to it.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.root = f"{shared_folder(spark).rstrip('/')}/tables-{uuid.uuid4().hex}"
        self._count = 0

    def __enter__(self) -> "Workspace":
        return self

    def keep(self, df: DataFrame) -> DataFrame:
        self._count += 1
        path = f"{self.root}/{self._count}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def outlive(self, df: DataFrame) -> DataFrame:
        return self.keep(df).checkpoint(eager=True)

    def __exit__(self, *exc) -> None:
        self.close()

    def close(self) -> None:
        """Remove all tables."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.root)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
