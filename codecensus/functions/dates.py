"""Calendar parts of epoch seconds, computed in UTC with integer arithmetic.

The civil-date conversion follows the well-known days-to-civil algorithm, so
years before 1970 and far in the future are exact and independent of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from codecensus.functions.text import col_of

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 7 * SECONDS_PER_DAY


def epoch_day(c: Column | str) -> Column:
    """Whole UTC days since 1970-01-01, exact for any bigint; negative seconds round down."""
    seconds = col_of(c)
    whole = F.call_function("div", seconds, F.lit(SECONDS_PER_DAY))
    return whole - F.when(seconds % F.lit(SECONDS_PER_DAY) < 0, 1).otherwise(0)


def _civil(days: Column) -> tuple[Column, Column]:
    z = days + F.lit(719468)
    era = F.floor(z / F.lit(146097)).cast("bigint")
    doe = z - era * F.lit(146097)
    yoe = F.floor((doe - F.floor(doe / 1460) + F.floor(doe / 36524) - F.floor(doe / 146096)) / 365).cast("bigint")
    doy = doe - (F.lit(365) * yoe + F.floor(yoe / 4) - F.floor(yoe / 100))
    mp = F.floor((F.lit(5) * doy + 2) / 153).cast("bigint")
    month = F.when(mp < 10, mp + 3).otherwise(mp - 9)
    year = yoe + era * F.lit(400) + F.when(month <= 2, 1).otherwise(0)
    return year, month


def utc_year(c: Column | str) -> Column:
    """UTC calendar year of epoch seconds as int; NULL for years that an int can't hold."""
    year, _ = _civil(epoch_day(c))
    return year.try_cast("int")


def utc_month_text(c: Column | str) -> Column:
    """UTC calendar month of epoch seconds as ``YYYY-MM``; longer and negative years keep their digits."""
    year, month = _civil(epoch_day(c))
    digits = F.when(year.between(0, 999), F.lpad(year.cast("string"), 4, "0")).otherwise(year.cast("string"))
    return F.concat(digits, F.lit("-"), F.lpad(month.cast("string"), 2, "0"))


def utc_date(c: Column | str) -> Column:
    """UTC calendar day of epoch seconds as a DATE; NULL beyond the days that a DATE can hold."""
    return F.date_from_unix_date(epoch_day(c).try_cast("int"))


def weekday_hour(seconds: Column, offset_minutes: Column) -> tuple[Column, Column]:
    """ISO weekday (1 = Monday .. 7 = Sunday) and hour of epoch seconds on a clock ahead of UTC by some minutes.

    Both only matter within a week, so no date is too large.
    """
    week = F.lit(SECONDS_PER_WEEK)
    ahead = F.pmod(offset_minutes, F.lit(SECONDS_PER_WEEK // 60)) * 60
    # The first of January 1970 was a Thursday.
    local = F.pmod(F.pmod(seconds, week) + ahead + F.lit(3 * SECONDS_PER_DAY), week)
    weekday = (F.floor(local / SECONDS_PER_DAY) + 1).cast("int")
    hour = F.floor(F.pmod(local, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")
    return weekday, hour
