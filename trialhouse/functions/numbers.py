"""Numeric texts of registry exports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a bare
# fraction), optional exponent.  No 'inf' or 'nan'.
DECIMAL_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_NUMBER = r"^[+-]?[0-9]+\z"


def round_half_away(col: Column | str) -> Column:
    """Whole number from numeric text or a number, halves away from zero.

    Goes through ``decimal(38,18)``, so ``'12.0'`` gives 12, ``'2.5'`` gives 3
    and ``'1e3'`` gives 1000.  Text that is not a number, or a result outside
    the 32-bit range, is an error.
    """
    c = F.col(col) if isinstance(col, str) else col
    whole = F.round(c.try_cast("decimal(38,18)"), 0)
    wrong = c.isNotNull() & (whole.isNull() | ~whole.between(-(2**31), 2**31 - 1))
    message = F.concat(F.lit("not a 32-bit number: "), c.cast("string"))
    return F.when(wrong, F.raise_error(message).cast("int")).otherwise(whole.try_cast("int"))


def is_decimal_number(col: Column | str) -> Column:
    """True when the text is a plain decimal number (see ``DECIMAL_NUMBER``)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.rlike(DECIMAL_NUMBER)


def first_number(col: Column | str) -> Column:
    """The first run of ASCII digits in a text, as text; NULL when there is none."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_substr(c, F.lit("[0-9]+"))
