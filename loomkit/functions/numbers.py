"""Strict integer parsing: ASCII digits with an optional sign, no padding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign and ASCII digits, anchored at both ends (\z, not $, so a
# trailing newline is not accepted).
INTEGER_TEXT = r"\A[+-]?[0-9]+\z"


def strict_long(text: Column) -> Column:
    """The text as a bigint, or null unless it is a plain decimal in 64-bit range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("bigint"))


def strict_int(text: Column) -> Column:
    """The text as an int, or null unless it is a plain decimal in 32-bit range."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))
