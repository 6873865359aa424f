"""Small text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole numbers as text: digits with an optional zero fraction.  Spark's JSON
# reader renders an unquoted 12.0 read into a string field as "12.0" or in
# exponent form ("1.44017954E9"), so that form is accepted too.
_WHOLE_TEXT = r"^-?[0-9]+(\.0+)?\z"
_EXPONENT_TEXT = r"^-?[0-9]+(\.[0-9]{1,18})?[eE]\+?[0-9]+\z"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text_to_long(c: Column | str) -> Column:
    """Parse integer text to bigint: plain (12), or with a zero fraction (12.0, 1.2E1).

    Anything else, a non-zero fraction, words or values beyond bigint, is NULL.
    The value goes through an exact decimal, never a double.
    """
    c = col_of(c)
    exact = c.try_cast("decimal(38,18)")
    whole = c.rlike(_WHOLE_TEXT) | (c.rlike(_EXPONENT_TEXT) & (exact == F.floor(exact)))
    return F.when(whole, exact.try_cast("bigint"))


def strip_whitespace(c: Column | str) -> Column:
    """Remove leading and trailing white space of any ASCII kind, not only blanks."""
    return F.regexp_replace(col_of(c), r"^\s+|\s+$", "")


def normalized_email(c: Column | str) -> Column:
    """E-mail address trimmed of white space and lower-cased; NULL stays NULL."""
    return F.lower(strip_whitespace(c))
