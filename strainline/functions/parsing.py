"""Parse landed texts into typed values and round values to the stored type.

Values: a text is a number when, trimmed of white space at both ends, it is an optional
sign, digits with an optional point and decimals (or a point and digits), and an optional
exponent, and the number is finite. The missing marker ``"."``, ``""``, ``NaN``, ``inf``,
``1,000``, ``1d`` and ``0x1p3`` are not numbers. A plain cast would accept the last
three, so the pattern is checked first.

Dates: only the fixed ``YYYY-MM-DD`` form naming a real calendar day is a date.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from strainline.presets import VALUE_TYPE

# A plain decimal number with optional sign and exponent, white space allowed at both ends.
NUMBER_PATTERN = r"^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# Exactly four digits, hyphen, two digits, hyphen, two digits; year 0000 names no real
# calendar day (the calendar starts at year 1).
DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def coerce_number(text: Column | str) -> Column:
    """The double of a valid number text, else NULL (never zero, never an error).

    The pattern admits only white space around the number, which the cast to double
    trims itself, so the text is matched once and cast as it is. The pattern rules out
    NaN; the finiteness test drops texts like ``1e999`` that overflow to infinity.
    """
    t = _col(text)
    d = t.try_cast("double")
    return F.when(t.rlike(NUMBER_PATTERN) & (F.abs(d) < F.lit(float("inf"))), d)


def valid_number(text: Column | str) -> Column:
    """True when ``coerce_number`` gives a number; false (not NULL) otherwise."""
    return F.coalesce(coerce_number(text).isNotNull(), F.lit(False))


def coerce_date(text: Column | str) -> Column:
    """The date of an exact ``YYYY-MM-DD`` text naming a real day, else NULL.

    The pattern leaves nothing for a date format to decide, so the text is cast, which is
    several times faster.
    """
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), t.try_cast("date"))


def valid_date(text: Column | str) -> Column:
    return F.coalesce(coerce_date(text).isNotNull(), F.lit(False))


def quantize(value: Column | str) -> Column:
    """Round a double to the stored ``DECIMAL(12,4)``, halves away from zero.

    The conversion goes through the shortest decimal text of the double, so 1.00005
    gives 1.0001 and -1.00005 gives -1.0001. NULL, NaN, infinities and results of
    magnitude 100000000 or more give NULL.
    """
    return _col(value).try_cast(VALUE_TYPE)


def fits_value(value: Column | str) -> Column:
    """True when ``quantize`` stores the value; false for NULL, NaN, inf or overflow."""
    return quantize(value).isNotNull()
