"""Cleaning steps: headers, text cells, missing keys, repeated rows."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from debtscope.functions.text import WHITESPACE, strip_text


def trim_headers(df: DataFrame) -> DataFrame:
    """Strip white space from column names; two names becoming equal is an error."""
    names = [c.strip(WHITESPACE) for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide after stripping: {names}")
    return df.toDF(*names)


def snake_case_headers(df: DataFrame) -> DataFrame:
    """Rename display headers such as 'Country Code' to snake case ('country_code')."""
    names = [re.sub(r"[^0-9a-z]+", "_", c.strip(WHITESPACE).lower()).strip("_") for c in df.columns]
    if len(set(names)) != len(names):
        raise ValueError(f"column names collide in snake case: {names}")
    return df.toDF(*names)


def trim_strings(df: DataFrame) -> DataFrame:
    """Strip leading and trailing Unicode white space from every text cell, in one projection."""
    return df.select(
        *[
            strip_text(F.col(f"`{f.name}`")).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f"`{f.name}`")
            for f in df.schema.fields
        ]
    )


def drop_missing(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows where any of ``columns`` is NULL."""
    return df.dropna(how="any", subset=list(columns))


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Remove whole-row repeats (not key repeats). Hashes every column, so a hot key cannot skew it."""
    return df.distinct()
