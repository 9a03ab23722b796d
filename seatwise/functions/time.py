"""Clock and date expressions.  Every job runs with the session zone set to UTC."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MDY = "MM-dd-yyyy"
MDY_TIME = "MM-dd-yyyy HH:mm:ss 'UTC'"
ISO_DATE = "yyyy-MM-dd"


def utc(ts: str | dt.datetime) -> dt.datetime:
    """Parse an ISO instant (``Z`` allowed) into an aware UTC datetime."""
    if isinstance(ts, str):
        ts = dt.datetime.fromisoformat(ts.replace("Z", "+00:00"))
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def instant(ts: str | dt.datetime) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(utc(ts)).cast("timestamp")


def utc_date(ts: Column) -> Column:
    return F.to_date(ts)


def mdy(ts: Column) -> Column:
    return F.date_format(ts, MDY)


def mdy_time(ts: Column) -> Column:
    return F.date_format(ts, MDY_TIME)


def iso_date(ts: Column) -> Column:
    return F.date_format(ts, ISO_DATE)


def iso_instant(ts: Column) -> Column:
    """ISO-8601 with a ``+00:00`` offset; six fraction digits only when non-zero."""
    whole = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss'+00:00'")
    frac = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'")
    return F.when(F.unix_micros(ts) % 1_000_000 == 0, whole).otherwise(frac)


def time_distance_ms(a: Column, b: Column) -> Column:
    """Absolute distance of two instants in whole milliseconds, truncated."""
    return F.floor(F.abs(F.unix_micros(a) - F.unix_micros(b)) / 1000).cast("long")


def days_between(earlier: Column, later_date: Column) -> Column:
    """Whole days from a date to a later date; NULL when either is NULL."""
    return F.datediff(later_date, earlier)


def valid_iso_day(text: Column) -> Column:
    """The calendar day a ``YYYY-MM-DD`` text names; NULL for anything else."""
    return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, ISO_DATE))


def report_path(root: str, as_of: str | dt.datetime, name: str = "usage_audit.csv") -> str:
    """``<root>/YYYY/MM/DD/HH-MM/<name>`` for a run at ``as_of``."""
    return f"{root.rstrip('/')}/{utc(as_of):%Y/%m/%d/%H-%M}/{name}"


def report_path_col(root: str, ts: Column, name: str = "usage_audit.csv") -> Column:
    """Column form of :func:`report_path`, for per-window outputs."""
    return F.concat_ws("/", F.lit(root.rstrip("/")), F.date_format(ts, "yyyy/MM/dd/HH-mm"), F.lit(name))
