"""Parsing of raw CSV cells held as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quantbeam.schemas import PRICE

# Cell texts that mean "no value", compared case-insensitively after trimming.
NULL_TOKENS = ("nan", "na", "n/a", "null", "none", "#n/a")

# A decimal number: optional sign, digits with an optional point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

ISO_DATE = "yyyy-MM-dd"


def clean_cell(col: Column | str) -> Column:
    """Trim a cell; blank cells and the null tokens become NULL."""
    c = F.trim(F.col(col) if isinstance(col, str) else col)
    return F.when((c == "") | F.lower(c).isin(*NULL_TOKENS), F.lit(None).cast("string")).otherwise(c)


def is_decimal_text(col: Column) -> Column:
    """True when a (cleaned) cell is a decimal number, NULL when it is NULL."""
    return col.rlike(DECIMAL_PATTERN)


def cell_is_bad(col: Column | str) -> Column:
    """Whether a raw cell holds text that is neither a number nor "no value".

    Nearly all cells are numbers, so that is tested first and settles them.
    """
    number = is_decimal_text(F.trim(F.col(col) if isinstance(col, str) else col))
    return ~F.coalesce(number, F.lit(True)) & clean_cell(col).isNotNull()


def to_price(col: Column, checked: bool = False) -> Column:
    """A cleaned numeric cell as decimal(18,6), rounded half up (the cast
    rounds half up).  ``checked`` skips the number test for cells already
    known to be numbers."""
    value = col.try_cast(PRICE)
    return value if checked else F.when(is_decimal_text(col), value)


def to_volume(col: Column, checked: bool = False) -> Column:
    """A cleaned numeric cell read as a float and truncated toward zero."""
    value = col.try_cast("double").try_cast("bigint")
    return value if checked else F.when(is_decimal_text(col), value)


def to_double(col: Column) -> Column:
    """A cleaned numeric cell as a double; other text is NULL."""
    return F.when(is_decimal_text(col), col.try_cast("double"))


def iso_date(col: Column) -> Column:
    """A yyyy-MM-dd text as a date, NULL when it is not a valid date."""
    return F.try_to_date(col, ISO_DATE)


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))
