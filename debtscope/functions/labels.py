"""Display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def dollar_label(col: Column | str) -> Column:
    """'$' and the amount rounded to a whole number, half to even, with thousands commas.

    ``format_number`` rounds half to even, as Python's ``f"{x:,.0f}"`` does; negative amounts
    print as '$-1,234'.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.concat(F.lit("$"), F.format_number(c, 0))


def percent_label(share: Column | str) -> Column:
    """A share of 1 as a percentage with exactly one decimal, such as '6.3%'; ties round up."""
    c = F.col(share) if isinstance(share, str) else share
    return F.concat(F.format_number(F.round(c * 100, 1), 1), F.lit("%"))


def amount_label(amount: Column | str) -> Column:
    """'$' and the amount rounded to a whole number, ties up, with thousands commas."""
    c = F.col(amount) if isinstance(amount, str) else amount
    return F.concat(F.lit("$"), F.format_number(F.round(c, 0), 0))
