"""Text normalisation used for matching names, types and e-mails."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space (a Java regex property), tabs and line breaks included.
_WS = r"\p{IsWhite_Space}"


def trim_blanks(col: Column) -> Column:
    return F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")


def squeeze_blanks(col: Column) -> Column:
    """Trim both ends and turn every inner run of white space into one space."""
    return F.regexp_replace(trim_blanks(col), f"{_WS}+", " ")


def fold(col: Column) -> Column:
    """Trim and lower-case (Unicode) for case- and blank-insensitive matching."""
    return F.lower(trim_blanks(col))
