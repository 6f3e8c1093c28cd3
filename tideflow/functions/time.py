"""UTC calendar fields computed from epoch microseconds.

These do not depend on ``spark.sql.session.timeZone``: a job gives the same
days, months and hour folders whatever zone the session is set to.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def floor_div(value: Column, unit: int) -> Column:
    """Integer division of a long rounding down, exact also for negative values."""
    multiple = value - F.pmod(value, F.lit(unit))
    return (multiple.cast("decimal(20,0)") / F.lit(unit).cast("decimal(20,0)")).cast("long")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC."""
    return F.date_from_unix_date(floor_div(F.unix_micros(ts), MICROS_PER_DAY).cast("int"))


def utc_month_text(ts: Column) -> Column:
    """'yyyyMM' of a timestamp in UTC."""
    return F.date_format(utc_date(ts), "yyyyMM")


def utc_day_of_month(ts: Column) -> Column:
    return F.dayofmonth(utc_date(ts))


def utc_hour_text(ts: Column) -> Column:
    """'yyyy-MM-dd HH' of a timestamp in UTC."""
    hour = F.pmod(floor_div(F.unix_micros(ts), MICROS_PER_HOUR), F.lit(24))
    return F.concat(utc_date(ts).cast("string"), F.lit(" "), F.lpad(hour.cast("string"), 2, "0"))


def epoch_millis(ts: Column) -> Column:
    return F.unix_millis(ts)


def plus_micros(ts: Column, micros: int) -> Column:
    """Shift a timestamp by a fixed number of microseconds."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(micros))
