"""Text normalisation expressions (JVM-side built-ins)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters removed by trim: space, tab, line feed, carriage return.
WHITESPACE = " \t\n\r"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c: str | Column) -> Column:
    """Strip leading and trailing white space; null stays null."""
    return F.btrim(col_of(c), F.lit(WHITESPACE))


def norm_lower(c: str | Column) -> Column:
    """Trimmed and lower-cased; null stays null."""
    return F.lower(trim_ws(c))


def norm_upper(c: str | Column) -> Column:
    """Trimmed and upper-cased; null stays null."""
    return F.upper(trim_ws(c))
