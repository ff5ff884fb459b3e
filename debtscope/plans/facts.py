"""The long fact table and the cleaned panel cells, derived from the wide extract.

``long_fact`` is the table every analysis reads: one row per extract row and year whose cell
holds a number, identifiers exactly as delivered (untrimmed, repeats kept), year as text.
``clean_wide`` is the wide extract trimmed and without whole-row repeats, and ``panel_cells``
its numeric cells with an integer year; the panel-quality jobs read these.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtscope.functions.text import sql_whitespace_literal
from debtscope.operators.clean import drop_duplicate_rows, drop_missing, trim_strings
from debtscope.operators.reshape import EXTRACT_YEAR_HEADER, numeric_cells

IDENTIFIERS = [
    "country_name",
    "country_code",
    "counterpart_area_name",
    "counterpart_area_code",
    "series_name",
    "series_code",
]
FACT_COLUMNS = IDENTIFIERS + ["year", "value"]
# The three codes a wide row needs to be kept by the cleaned load.
WIDE_KEY_CODES = ["country_code", "counterpart_area_code", "series_code"]
CELL_KEY = ["country_code", "counterpart_area_code", "series_code"]


def long_fact(wide: DataFrame, header_pattern: str = EXTRACT_YEAR_HEADER) -> DataFrame:
    """Unpivot the raw wide extract into numeric observations.

    Rows without a country or series code are dropped before the unpivot; a NULL counterpart
    code is kept. Nothing is trimmed or deduplicated. Columns other than the identifiers and
    years (such as a source file name) are carried after ``value``.
    """
    keyed = wide.where(F.col("country_code").isNotNull() & F.col("series_code").isNotNull())
    ids = [c for c in IDENTIFIERS if c in wide.columns]
    carried = [c for c in wide.columns if c not in IDENTIFIERS and not re.match(header_pattern, c)]
    return numeric_cells(keyed, header_pattern).select(*ids, "year", "value", *carried)


def clean_wide(wide: DataFrame) -> DataFrame:
    """Trim every text cell, drop rows lacking any of the three codes, remove whole-row repeats."""
    return drop_duplicate_rows(drop_missing(trim_strings(wide), WIDE_KEY_CODES))


def panel_cells(cleaned_wide: DataFrame, header_pattern: str = EXTRACT_YEAR_HEADER) -> DataFrame:
    """Numeric cells of the cleaned wide table, year as int."""
    cells = numeric_cells(cleaned_wide, header_pattern)
    return cells.select(*IDENTIFIERS, F.col("year").cast("int").alias("year"), "value")


# Reference SQL (DuckDB) for the fact table, used as the opening of every analysis' reference
# query: the same unpivot, white-space set and number pattern, written independently.
_WS = sql_whitespace_literal()
FACT_SQL = f"""
WITH fact AS (
  SELECT country_name, country_code, counterpart_area_name, counterpart_area_code,
         series_name, series_code, substr(yr, 4) AS year,
         CAST(trim(cell, {_WS}) AS DOUBLE) AS value
  FROM debt_wide UNPIVOT (cell FOR yr IN (COLUMNS('^yr_[0-9]{{4}}$')))
  WHERE country_code IS NOT NULL AND series_code IS NOT NULL
    AND regexp_matches(trim(cell, {_WS}), '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
)
"""

CLEAN_WIDE_SQL = f"""
clean_wide AS (
  SELECT DISTINCT trim(COLUMNS(*), {_WS})
  FROM debt_wide
  WHERE trim(country_code, {_WS}) IS NOT NULL AND trim(counterpart_area_code, {_WS}) IS NOT NULL
    AND trim(series_code, {_WS}) IS NOT NULL
),
cells AS (
  SELECT country_name, country_code, counterpart_area_name, counterpart_area_code,
         series_name, series_code, CAST(substr(yr, 4) AS INTEGER) AS year,
         CAST(cell AS DOUBLE) AS value
  FROM clean_wide UNPIVOT (cell FOR yr IN (COLUMNS('^yr_[0-9]{{4}}$')))
  WHERE regexp_matches(cell, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
)
"""

