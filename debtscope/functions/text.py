"""Text cleaning expressions.

Extracts pad codes and names with tabs, no-break spaces and other Unicode white space, which
Spark's plain ``trim`` (spaces only) would keep. ``btrim`` with an explicit character set strips
them all inside the JVM, without a regular expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII controls \t \n \v \f \r, the
# separators \x1c-\x1f, space, NEL, no-break space and the Unicode space separators.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(col: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; NULL stays NULL, '' stays ''."""
    c = F.col(col) if isinstance(col, str) else col
    return F.btrim(c, F.lit(WHITESPACE))


def normalise_code(col: Column | str) -> Column:
    """A code as the revision feed compares it: stripped and upper-cased."""
    return F.upper(strip_text(col))


def sql_whitespace_literal() -> str:
    """The white-space set as a SQL expression of chr() calls, for reference SQL."""
    return " || ".join(f"chr({ord(ch)})" for ch in WHITESPACE)
