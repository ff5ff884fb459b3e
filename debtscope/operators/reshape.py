"""Wide to long and back.

An extract carries one text column per year. ``unpivot_years`` turns every year column into
rows in one pass (Spark's Expand), keeping the identifier columns; the number filter runs in
the same stage, so the full unpivot is never materialised.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from debtscope.functions.numbers import is_number, number_value

# Year columns of the Parquet extract: 'yr_' and four digits; the group is the year text.
EXTRACT_YEAR_HEADER = r"^yr_(\d{4})$"
# Year columns of a CSV extract: a header made only of digits.
CSV_YEAR_HEADER = r"^(\d+)$"


def year_columns(columns: Sequence[str], header_pattern: str = EXTRACT_YEAR_HEADER) -> dict[str, str]:
    """Map each year column name to its year text."""
    rx = re.compile(header_pattern)
    out = {}
    for c in columns:
        m = rx.match(c)
        if m:
            out[c] = m.group(1)
    return out


def unpivot_years(
    wide: DataFrame,
    header_pattern: str = EXTRACT_YEAR_HEADER,
    year_col: str = "year",
    value_col: str = "value",
) -> DataFrame:
    """One row per input row and year column: identifiers, ``year`` (text) and the raw ``value`` cell.

    NULL cells are kept; parsing and filtering are the caller's choice.
    """
    years = year_columns(wide.columns, header_pattern)
    if not years:
        raise ValueError("no year columns found to unpivot")
    ids = [c for c in wide.columns if c not in years]
    for reserved in (year_col, value_col):
        if reserved in ids:
            raise ValueError(f"input already has a '{reserved}' column")
    renamed = wide.select(
        *[F.col(f"`{c}`") for c in ids],
        *[F.col(f"`{c}`").cast("string").alias(y) for c, y in years.items()],
    )
    return renamed.unpivot(ids, list(years.values()), year_col, value_col)


def numeric_cells(
    wide: DataFrame,
    header_pattern: str = EXTRACT_YEAR_HEADER,
    year_col: str = "year",
    value_col: str = "value",
) -> DataFrame:
    """Unpivot and keep only the cells that hold a number, parsed to double."""
    long = unpivot_years(wide, header_pattern, year_col, value_col)
    # Filtering the text first keeps Spark from parsing each cell once for the filter and once more for the value.
    return long.where(is_number(F.col(value_col))).withColumn(value_col, number_value(F.col(value_col)))


def pivot_years(
    long: DataFrame,
    ids: Sequence[str],
    years: Sequence[str],
    year_col: str = "year",
    value_col: str = "value",
) -> DataFrame:
    """One row per identifier combination, one summed double column per year (NULL when absent).

    The year list is passed in (it is the schema), so Spark needs no extra job to find it. The
    aggregation is a conditional sum per year: one hash aggregate with map-side combine.
    """
    cols = [F.sum(F.when(F.col(year_col) == y, F.col(value_col))).alias(y) for y in years]
    return long.groupBy(*[F.col(f"`{c}`") for c in ids]).agg(*cols)
