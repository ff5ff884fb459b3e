"""Reading and writing tables: Parquet extracts, CSV files, and the warehouse of stored tables."""

from debtscope.sources.tables import read_table
from debtscope.sources.warehouse import Warehouse, checkpoint_root, warehouse_root
from debtscope.sources.csv import MISSING_TOKENS, export_csv, read_csv

__all__ = [
    "read_table",
    "Warehouse",
    "warehouse_root",
    "checkpoint_root",
    "read_csv",
    "export_csv",
    "MISSING_TOKENS",
]
