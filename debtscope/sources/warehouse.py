"""Stored tables.

A ``Warehouse`` is a folder of Parquet tables, one sub-folder per table, under a root that
every executor can reach (HDFS, object storage, or a local folder in tests). Writing a table
replaces it whole, so a rerun after a stop leaves exactly the rows of one clean run.

Jobs that take only a session and a data folder place their warehouse under the session's
``spark.sql.warehouse.dir`` and their streaming checkpoints under ``spark.checkpoint.dir``,
in a sub-folder derived from the data folder so that different inputs never share state.
"""

from __future__ import annotations

import hashlib
import json
import os
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# How the folders of a table's versions begin.
VERSION = "version-"


def _join(root: str, *parts: str) -> str:
    if "://" in root:
        return "/".join([root.rstrip("/"), *parts])
    return os.path.join(root, *parts)


def source_tag(data_dir: str) -> str:
    """A short stable name for an input folder, used to keep its derived tables apart."""
    norm = data_dir.rstrip("/")
    if "://" not in norm:
        norm = os.path.abspath(norm)
    base = os.path.basename(norm) or "data"
    digest = hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]
    return f"{base}-{digest}"


def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    """The warehouse folder for tables derived from ``data_dir``."""
    root = spark.conf.get("spark.sql.warehouse.dir")
    return _join(root, "debtscope", source_tag(data_dir))


def checkpoint_root(spark: SparkSession, data_dir: str) -> str:
    """The shared checkpoint folder for jobs over ``data_dir``.

    Taken from ``spark.checkpoint.dir``; the session must name it (a cluster names a shared
    folder there). It is never replaced by a machine-local temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("spark.checkpoint.dir is not set; name a shared folder for checkpoints")
    return _join(root, "debtscope", source_tag(data_dir))


class Warehouse:
    """A folder of Parquet tables that are replaced whole on each write.

    Each write goes to a folder of its own, whose name sorts after those of earlier writes. Spark
    marks it once all files are there, and readers open the latest marked version. So a table can be
    read while it is replaced, even by the job that reads it, a write that stops half way changes
    nothing, and writers never touch each other's files. Earlier versions stay on disk for those who
    still read them; remove them as retention allows.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, name: str) -> str:
        return _join(self.root, name)

    def _new_version(self, name: str) -> str:
        return _join(self.path(name), f"{VERSION}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> str:
        """Write ``df`` as the new version of table ``name`` and return the version's folder."""
        version = self._new_version(name)
        writer = df.write
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(version)
        return version

    def replace(self, df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as the new version of table ``name`` and return the stored rows."""
        return self.spark.read.parquet(self.write(df, name, partition_by))

    def latest(self, name: str) -> str | None:
        """The folder of the latest complete version, or None if the table has none."""
        folder = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        complete = [
            str(entry.getPath())
            for entry in files.listStatus(folder)
            if entry.getPath().getName().startswith(VERSION)
            and files.exists(self.spark._jvm.org.apache.hadoop.fs.Path(entry.getPath(), "_SUCCESS"))
        ]
        return max(complete, default=None)

    def read(self, name: str) -> DataFrame:
        """The rows of the latest complete version."""
        version = self.latest(name)
        if version is None:
            raise FileNotFoundError(f"no complete version of table {name} under {self.root}")
        return self.spark.read.parquet(version)

    def edition(self, name: str) -> "Edition":
        """Begin a new edition of the tables that are published together as ``name``."""
        return Edition(self, self._new_version(name))

    def read_edition(self, name: str) -> dict[str, DataFrame]:
        """The tables of the latest published edition, by name; all from the same edition."""
        folder = self.latest(name)
        if folder is None:
            raise FileNotFoundError(f"no edition of {name} under {self.root}")
        mark = self.spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
        stream = mark.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(mark)
        try:
            schemas = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        return {table: self.spark.read.schema(StructType.fromJson(schema)).parquet(_join(folder, table)) for table, schema in schemas.items()}

    def scan(self, name: str, columns: list[str] | None = None, predicate=None) -> DataFrame:
        """Read table ``name`` with only ``columns`` and the rows matching ``predicate``.

        Both reach the Parquet scan: only the named columns are decoded and row groups whose
        statistics exclude the predicate are skipped.
        """
        df = self.read(name)
        if predicate is not None:
            df = df.where(predicate)
        return df.select(*columns) if columns else df


class Edition:
    """Tables that readers get to see together once ``publish`` is called, and not before.

    They lie in one folder, which one mark completes. The mark holds their schemas, so that tables
    without rows can be read too. An edition that is never published stays unseen.
    """

    def __init__(self, warehouse: Warehouse, folder: str):
        self.spark, self.folder = warehouse.spark, folder
        self._schemas: dict[str, StructType] = {}

    def write(self, df: DataFrame, table: str, partition_by: list[str] | None = None) -> DataFrame:
        """Write ``df`` as table ``table`` of this edition and return the stored rows."""
        df.write.partitionBy(*partition_by or []).parquet(_join(self.folder, table))
        self._schemas[table] = df.schema
        return self.spark.read.schema(df.schema).parquet(_join(self.folder, table))

    def publish(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        files = path(self.folder).getFileSystem(self.spark._jsc.hadoopConfiguration())
        draft = path(self.folder, "_schemas")
        stream = files.create(draft)
        stream.write(json.dumps({table: schema.jsonValue() for table, schema in self._schemas.items()}).encode())
        stream.close()
        if not files.rename(draft, path(self.folder, "_SUCCESS")):
            raise OSError(f"could not publish {self.folder}")
