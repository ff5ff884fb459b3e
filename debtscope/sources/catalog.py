"""Stored tables and views that later sessions find by name.

A ``Catalog`` is a database of the session's catalog over the tables of a ``Warehouse``. Publishing a
table writes a new version and then points the name at it, in one step: whoever reads meanwhile goes on
reading the version before. Views follow the name, so they show the current rows. Only a session that has read
the table before keeps to the rows it knows, until it calls ``spark.catalog.refreshTable``. With Hive
support the catalog also outlives the application; without, it lasts as long as that.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame

from debtscope.sources.warehouse import Warehouse


class Catalog:
    """The database ``name``, made if there is none; characters that names cannot hold become underscores."""

    def __init__(self, warehouse: Warehouse, name: str):
        self.warehouse, self.spark = warehouse, warehouse.spark
        self.name = re.sub(r"\W", "_", name)
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}`")

    def full_name(self, name: str) -> str:
        return f"`{self.name}`.`{name}`"

    def publish(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as the new rows of table ``name``, and return the table.

        ``df`` may read the table itself. Its columns must be those that the table has.
        """
        table, location = self.full_name(name), self.warehouse.write(df, name)
        rows = self.spark.read.parquet(location)
        if not self.spark.catalog.tableExists(table):
            self.spark.catalog.createTable(table, path=location, source="parquet", schema=rows.schema)
        elif self.spark.table(table).dtypes != rows.dtypes:
            raise ValueError(f"table {name} has other columns: {self.spark.table(table).dtypes}")
        else:
            self.spark.sql(f"ALTER TABLE {table} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(table)
        return self.spark.table(table)

    def create_view(self, name: str, query: str) -> str:
        """Create or replace view ``name`` over an SQL query of catalog tables; returns its full name."""
        self.spark.sql(f"CREATE OR REPLACE VIEW {self.full_name(name)} AS {query}")
        return self.full_name(name)
