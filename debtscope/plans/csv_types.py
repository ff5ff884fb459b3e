"""Column types of delivered CSV files, found from all their cells, and the files read with them.

A column is bigint, double or string, in this order from narrow to wide. Each cell has the narrowest
type that holds it, and files and columns have the widest of their cells' types. That is a maximum,
so it can be taken in parts and in any order, and one more file can only widen a type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from debtscope.functions.numbers import is_number, parse_number
from debtscope.functions.text import strip_text
from debtscope.sources.csv import read_csv_contents

TYPES = ("bigint", "double", "string")
# Encodings of the kinds of files; others are UTF-8.
ENCODINGS = {"data": "latin-1"}
NO_VALUE = ".."  # stands for a missing value, beside the usual markers


def _whole_number(cell: Column) -> Column:
    """The cell as bigint, or NULL if it is no whole number or too large for one."""
    text = strip_text(cell)
    return F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint"))


def _width(cell: Column) -> Column:
    """The place of the cell's type in ``TYPES``, from 1; 0 for a missing value."""
    return (
        F.when(cell.isNull() | (cell == NO_VALUE), 0).when(_whole_number(cell).isNotNull(), 1).when(is_number(cell), 2).otherwise(3)
    )


def csv_lines(files: DataFrame, kind: str, headers: bool = False) -> DataFrame:
    """(file_id, header, cells) for the lines of all files of ``kind``."""
    return read_csv_contents(files.where(F.col("kind") == kind), ENCODINGS.get(kind, "UTF-8"), keep=["file_id"], headers=headers)


def csv_column_types(files: DataFrame, kinds: tuple[str, ...] = ("country", "series", "data")) -> DataFrame:
    """(kind, column_name, column_type, conflicts) for each column of the files of each kind.

    ``conflicts`` lists the files in which the column has a narrower type. Columns without any value are strings.
    """
    lines = None
    for kind in kinds:
        some = csv_lines(files, kind, headers=True).withColumn("kind", F.lit(kind))
        lines = some if lines is None else lines.unionByName(some)
    cells = lines.select("kind", "file_id", F.explode(F.arrays_zip("header", "cells")).alias("cell"))
    by_file = cells.groupBy("kind", "file_id", F.col("cell.header").alias("column_name")).agg(F.max(_width(F.col("cell.cells"))).alias("width"))
    found = by_file.groupBy("kind", "column_name").agg(F.max("width").alias("widest"), F.collect_list(F.struct("file_id", "width")).alias("files"))
    narrower = F.filter("files", lambda f: (f.width > 0) & (f.width < F.col("widest")))
    widest = F.when(F.col("widest") == 0, TYPES[-1]).otherwise(F.element_at(F.array(*map(F.lit, TYPES)), F.greatest("widest", F.lit(1))))
    return found.select(
        "kind", "column_name", widest.alias("column_type"), F.array_sort(F.transform(narrower, lambda f: f.file_id)).alias("conflicts")
    )


def read_typed(files: DataFrame, kind: str, types: dict[str, str]) -> DataFrame:
    """The lines of all files of ``kind`` as a table: file_id, and a column of its type for each of ``types``.

    Columns that a file lacks are NULL in its lines. Names that differ in case only, which tables cannot
    hold, get their number appended, as do empty ones.
    """
    convert = {"bigint": _whole_number, "double": parse_number, "string": lambda cell: cell}
    columns, taken = [], {"file_id"}
    for number, (name, type_name) in enumerate(sorted(types.items()), start=1):
        place = F.array_position("header", F.lit(name)).cast("int")
        cell = F.when(place > 0, F.try_element_at("cells", F.greatest(place, F.lit(1))))
        unique = name if name and name.lower() not in taken else f"{name}_{number}"
        taken.add(unique.lower())
        columns.append(convert[type_name](F.when(cell != NO_VALUE, cell)).alias(unique))
    return csv_lines(files, kind).select("file_id", *columns)
