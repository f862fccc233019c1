"""Date expressions: integer ``yyyyMMdd`` parsing and plausibility guards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from layercake.functions.text import col


def parse_int_date(c: str | Column) -> Column:
    """Convert a ``yyyyMMdd`` integer to a date.

    NULL, zero, a value not 8 characters long when printed, or an impossible calendar
    date (such as 20230229) all give NULL rather than failing the load.

    Year, month and day are taken from the number itself, which costs far less than parsing text.
    """
    c = col(c)
    year, month, day = F.call_function("div", c, F.lit(10_000)).cast("int"), F.call_function("div", c % 10_000, F.lit(100)).cast("int"), (c % 100).cast("int")
    leap = (year % 4 == 0) & ((year % 100 != 0) | (year % 400 == 0))
    last = F.when(month == 2, F.when(leap, 29).otherwise(28)).when(month.isin(4, 6, 9, 11), 30).otherwise(31)
    real = c.between(10_000_000, 99_999_999) & month.between(1, 12) & day.between(1, last)
    return F.when(real, F.make_date(year, month, day))


def invalid_int_date(c: str | Column, lo: int = 19000101, hi: int = 20500101) -> Column:
    """True when a raw integer date is non-positive, not 8 long, or outside [lo, hi].

    NULL passes (gives False); an impossible day such as 20230229 also passes.
    """
    c = col(c)
    return F.coalesce(
        (c <= F.lit(0)) | (F.length(c.cast("string")) != F.lit(8)) | (c > F.lit(hi)) | (c < F.lit(lo)),
        F.lit(False),
    )


def as_of_date(as_of: dt.datetime | dt.date) -> Column:
    """The calendar date of a load time, as a literal."""
    day = as_of.date() if isinstance(as_of, dt.datetime) else as_of
    return F.lit(day)


def load_stamp(as_of: dt.datetime) -> Column:
    """The load time as a zone-less timestamp literal (one per run).

    Built from its text, so the session's time zone cannot shift it.
    """
    return F.lit(as_of.replace(tzinfo=None).isoformat(sep=" ")).cast("timestamp_ntz")


def null_future_dates(c: str | Column, as_of: dt.datetime | dt.date) -> Column:
    """Keep a date unless it lies after the date of ``as_of``; very old dates are kept."""
    return F.when(col(c) <= as_of_date(as_of), col(c))


def month_start(c: str | Column) -> Column:
    """First day of the date's month."""
    return F.trunc(col(c), "month")
