"""Date rules: integer ``yyyyMMdd`` parsing, date keys and date guards."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_yyyymmdd(c: Column | str) -> Column:
    """Turn an integer ``yyyyMMdd`` into a date.

    NULL when the value is NULL, zero or negative, when its decimal text is not
    exactly 8 characters long, or when it names no real calendar day (such as
    30 February).  Never fails.  The date is assembled arithmetically from the
    digits, which is several times cheaper than parsing text.
    """
    col = _col(c)
    year = (col / 10000).cast("int")
    month = ((col / 100).cast("int") % 100).cast("int")
    day = (col % 100).cast("int")
    plausible = (col >= 10000000) & (col <= 99999999) & (month >= 1) & (month <= 12) & (day >= 1)
    # The month is valid inside this branch, so its first day can be built safely.
    month_length = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    return F.when(plausible, F.when(day <= month_length, F.make_date(year, month, day)))


def valid_yyyymmdd(c: Column | str) -> Column:
    """True when ``parse_yyyymmdd`` yields a date."""
    return parse_yyyymmdd(c).isNotNull()


def date_key(c: Column | str) -> Column:
    """The ``yyyyMMdd`` integer key of a date; NULL stays NULL."""
    col = _col(c)
    return (F.year(col) * 10000 + F.month(col) * 100 + F.dayofmonth(col)).cast("int")


def null_after(c: Column | str, as_of: dt.date | dt.datetime | Column) -> Column:
    """NULL for dates later than ``as_of``; ``as_of`` itself is kept."""
    col = _col(c)
    limit = as_of if isinstance(as_of, Column) else F.lit(as_of).cast("date")
    return F.when(col > limit, F.lit(None)).otherwise(col)


def whole_years_between(start: Column | str, end: Column | str) -> Column:
    """Whole years completed from ``start`` to ``end`` (negative when ``end`` is earlier)."""
    s, e = _col(start), _col(end)
    years = F.year(e) - F.year(s)
    before_birthday = (F.month(e) < F.month(s)) | ((F.month(e) == F.month(s)) & (F.dayofmonth(e) < F.dayofmonth(s)))
    return (years - F.when(before_birthday, 1).otherwise(0)).cast("int")
