"""Time helpers: 15-minute buckets, UTC days and the windows the scheduled jobs look at.

Buckets are computed with integer arithmetic on epoch seconds rather than
``window()``, which keeps them a plain projection (no struct, no Expand) that
Parquet filter pushdown and codegen handle well.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

BUCKET_SECONDS = 15 * 60
BUCKET = dt.timedelta(seconds=BUCKET_SECONDS)
DAY = dt.timedelta(days=1)

# Events stamped before this instant are clock errors (the epoch shows up in the logs).
VALID_SINCE = dt.datetime(2000, 1, 1)


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def floor_seconds(col: str | Column, seconds: int) -> Column:
    """Timestamp rounded down to a multiple of ``seconds`` since the epoch (UTC)."""
    secs = F.unix_seconds(_c(col))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(seconds)))


def bucket_15m(col: str | Column = "time") -> Column:
    return floor_seconds(col, BUCKET_SECONDS)


def hour_of(col: str | Column = "time") -> Column:
    return F.date_trunc("hour", _c(col))


def hm(col: str | Column = "ts") -> Column:
    """'HH:mm' label of a bucket start."""
    return F.date_format(_c(col), "HH:mm")


def as_timestamp(value) -> dt.datetime:
    """A naive UTC time; values with a zone are converted, others are taken as UTC."""
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        return dt.datetime(value.year, value.month, value.day)
    time = value if isinstance(value, dt.datetime) else dt.datetime.fromisoformat(str(value))
    return time.astimezone(dt.timezone.utc).replace(tzinfo=None) if time.tzinfo else time


def as_date(value) -> dt.date:
    return as_timestamp(value).date()


def day_start(day) -> dt.datetime:
    d = as_date(day)
    return dt.datetime(d.year, d.month, d.day)


def floor_bucket(ts) -> dt.datetime:
    t = as_timestamp(ts)
    epoch = dt.datetime(1970, 1, 1)
    secs = int((t - epoch).total_seconds())
    return epoch + dt.timedelta(seconds=secs - secs % BUCKET_SECONDS)


def alert_window(as_of) -> tuple[dt.datetime, dt.datetime]:
    """[00:00 of the day before as_of's date, as_of rounded down to 15 minutes).

    The open bucket is left out, so every bucket a run sees is complete.
    """
    t = as_timestamp(as_of)
    return day_start(t.date() - DAY), floor_bucket(t)


def day_range(first_day, last_day) -> tuple[dt.datetime, dt.datetime]:
    """Half-open timestamp range covering whole UTC days first_day..last_day."""
    return day_start(first_day), day_start(as_date(last_day) + DAY)


def ts_lit(value) -> Column:
    """Timestamp literal read in the session time zone (UTC for every job here).

    Built from text so that the Python process's own time zone never matters.
    """
    return F.lit(as_timestamp(value).isoformat(sep=" ")).cast("timestamp")


def date_lit(value) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def in_range(col: str | Column, lo, hi) -> Column:
    """lo <= col < hi with timestamp literals, which Parquet scans take as pushed filters."""
    c = _c(col)
    return (c >= ts_lit(lo)) & (c < ts_lit(hi))


def utc_day(col: str | Column = "time") -> Column:
    return F.to_date(_c(col))
