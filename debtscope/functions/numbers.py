"""Parsing numbers out of cell text.

A cell is a number when, after stripping white space, it is an optional sign, digits with an
optional point and fraction (or a point and digits), and an optional exponent. Everything
else, such as '..', 'NA', '1,250', 'NaN', 'inf', '0x1p3' or '7d', is not a number. The pattern
guard matters: a bare cast would accept 'NaN', 'Infinity', '1d' and hexadecimal floats.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from debtscope.functions.text import strip_text

# Decimal number with optional sign and exponent; no thousands separators, no specials.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
UNPADDED_NUMBER = NUMBER_PATTERN[:-1] + r"\z"  # "$" would accept a line break at the end


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def is_number(col: Column | str) -> Column:
    """True when the stripped text is a decimal number, False otherwise (NULL gives False)."""
    cell = _col(col)
    # Most cells without a number hold '..'. Few are padded, and stripping costs more than matching.
    return F.coalesce((cell != "..") & (cell.rlike(UNPADDED_NUMBER) | strip_text(cell).rlike(NUMBER_PATTERN)), F.lit(False))


def number_value(col: Column | str) -> Column:
    """The double that a cell stands for which ``is_number`` accepts."""
    return F.coalesce(_col(col).try_cast("double"), strip_text(_col(col)).try_cast("double"))


def parse_number(col: Column | str) -> Column:
    """The number in the cell as a double, or NULL when the cell is not a number."""
    return F.when(is_number(col), number_value(col))
