"""String helpers with the whitespace rules of the log format."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space, tab, newline, vertical tab, form feed and carriage return: the
# characters a log field may be padded with (plain trim() strips only spaces).
WHITESPACE = " \t\n\x0b\f\r"


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace (not only spaces)."""
    return F.btrim(col, F.lit(WHITESPACE))


def blank_to_dash(col: Column) -> Column:
    """Strip a field and replace an empty result with '-'."""
    s = strip(col)
    return F.when(s == "", F.lit("-")).otherwise(s)
