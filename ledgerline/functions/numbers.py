"""Reading numbers that arrive as free text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed decimal numeral, optionally surrounded by spaces: "12", "-1", " 2", "0.125".
DECIMAL_NUMERAL = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *\z"


def text_to_double(col: Column | str) -> Column:
    """The value of a decimal numeral as DOUBLE; NULL for anything else.

    Thousands separators, ``NaN``, empty text and junk such as ``x`` give NULL
    rather than an error, so one bad value never fails a job.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(DECIMAL_NUMERAL), F.trim(c).try_cast("double"))


def is_integer_zero(col: Column | str) -> Column:
    """True when the text is an integer numeral equal to zero (``0``, ``00``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(r"^[+-]?[0-9]+\z") & (c.try_cast("decimal(38,0)") == 0)


def numeric_equals(col: Column | str, value: int) -> Column:
    """True when the text, read as a number, equals ``value`` (``1``, `` 1``, ``1.0``)."""
    return F.coalesce(text_to_double(col) == F.lit(float(value)), F.lit(False))
