"""UTC calendar parts of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_wall_clock(ts: Column) -> Column:
    """The UTC wall-clock reading of an instant, as ``timestamp_ntz``.

    It is counted from the epoch: local time doesn't tell the two hours apart
    that a change from summer time repeats.
    """
    seconds = F.unix_micros(ts).cast("decimal(20,0)") / F.lit(1_000_000)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds.cast("decimal(18,6)"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of ``ts`` (a date)."""
    return F.trunc(F.to_date(utc_wall_clock(ts)), "month")


def utc_year(ts: Column) -> Column:
    return F.year(utc_wall_clock(ts))


def utc_text(ts: Column) -> Column:
    """``YYYY-MM-DD HH:MM:SS`` in UTC."""
    return F.substring(utc_wall_clock(ts).cast("string"), 1, 19)  # date_format would go through local time


def parse_utc(text: Column) -> Column:
    """Parse ``YYYY-MM-DD HH:MM:SS`` read as UTC; NULL when it is not a valid instant."""
    return F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))


def utc_midnight(day: Column) -> Column:
    """The first instant of a date in UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("long") * 86_400)


def utc_month_start(ts: Column) -> Column:
    """First instant of the UTC calendar month of ``ts``."""
    return utc_midnight(utc_month(ts))


def utc_month_close(ts: Column, grace_days: int) -> Column:
    """``grace_days`` after the first instant of the UTC month following ``ts``."""
    return utc_midnight(F.date_add(F.add_months(utc_month(ts), 1), grace_days))
