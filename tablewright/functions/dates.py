"""Date and time column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import strip_ws

DMY_PATTERN = r"^\d{1,2}\.\d{1,2}\.\d{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def blank_to_null(c) -> Column:
    """Trimmed text, with empty strings turned into null."""
    t = strip_ws(c)
    return F.when(t != "", t)


def parse_dmy(c) -> Column:
    """Parse ``day.month.yyyy`` text into a date; anything else (including
    impossible days such as 31.02.2019 or 00.00.0000) becomes null."""
    t = strip_ws(c)
    return F.when(t.rlike(DMY_PATTERN), F.try_to_date(t, "d.M.yyyy"))


def is_leap(year: Column) -> Column:
    return ((year % 4 == 0) & (year % 100 != 0)) | (year % 400 == 0)


def move_to_year(d: Column, year: Column) -> Column:
    """The same day and month as ``d`` in ``year``; null when that day does not
    exist (29 February of a common year)."""
    bad = (F.month(d) == 2) & (F.dayofmonth(d) == 29) & ~is_leap(year)
    return F.when(~bad, F.make_date(year, F.month(d), F.dayofmonth(d)))


def repaired_start(start: Column, finished: Column, limit: int = 250) -> Column:
    """Start date after the year repair: when start and finish are both known and
    lie more than ``limit`` days apart, the start is moved into the finish year."""
    gap = F.abs(F.datediff(finished, start))
    return F.when(start.isNotNull() & finished.isNotNull() & (gap > limit),
                  move_to_year(start, F.year(finished))).otherwise(start)


def year_repair_applies(start: Column, finished: Column, limit: int = 250) -> Column:
    return (start.isNotNull() & finished.isNotNull()
            & (F.abs(F.datediff(finished, start)) > limit))


def clock_parts_valid(hhmm: Column) -> Column:
    """A clock value ``hhmm`` is valid when it is a non-negative whole number
    with minutes (``hhmm mod 100``) at most 59 and hours at most 24."""
    h = F.floor(hhmm / 100)
    m = hhmm - h * 100
    return (hhmm == F.floor(hhmm)) & (hhmm >= 0) & (m <= 59) & (h <= 24)


def clock_timestamp(year, month, day, hhmm) -> Column:
    """Zoneless timestamp of a calendar day plus an ``hhmm`` clock value, the
    hours and minutes added to midnight (so 2400 is midnight of the next day).
    Invalid clock values give null."""
    hhmm = _col(hhmm)
    h = F.floor(hhmm / 100).cast("int")
    m = (hhmm - F.floor(hhmm / 100) * 100).cast("int")
    base = F.make_timestamp_ntz(_col(year), _col(month), _col(day),
                                F.lit(0), F.lit(0), F.lit(0))
    ts = base + F.make_dt_interval(F.lit(0), h, m, F.lit(0))
    return F.when(clock_parts_valid(hhmm), ts)


def epoch_to_ntz(seconds) -> Column:
    """Epoch seconds as a zoneless (UTC wall clock) timestamp, independent of the
    session time zone."""
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return epoch + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), _col(seconds).cast("decimal(18,6)"))


def weekday_monday0(ts) -> Column:
    """Day of week with Monday = 0."""
    return F.weekday(_col(ts))
