"""Run parameters a scheduled job uses when the caller does not give them.

A scheduler passes ``run_date`` / ``as_of`` / a day range explicitly; without
them a job runs for the newest data in the logs: the run date is the day after
the last event day, ``as_of`` closes the newest 15-minute bucket, and ranges
span every valid day of the logs.  The span is one small aggregate (min and
max of ``time``) over both logs.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.timeparts import BUCKET, VALID_SINCE, floor_bucket, ts_lit
from pulseboard.sources import sinks, tables

LOGS = ("feed_actions", "message_actions")
#: Events arrive this long after their time at most.
LATENESS = dt.timedelta(days=3)


@dataclass(frozen=True)
class LogSpan:
    first_time: dt.datetime
    last_time: dt.datetime
    #: No log can still receive events from before this time.
    complete_until: dt.datetime

    @property
    def first_day(self) -> dt.date:
        return self.first_time.date()

    @property
    def last_day(self) -> dt.date:
        return self.last_time.date()

    @property
    def run_date(self) -> dt.date:
        """Run date of the nightly job that describes the last event day."""
        return self.last_day + dt.timedelta(days=1)

    @property
    def as_of(self) -> dt.datetime:
        """A check time just after the newest bucket closed."""
        return floor_bucket(self.last_time) + BUCKET


_SPANS: dict[tuple, LogSpan] = {}


def fingerprint(spark: SparkSession, data_dir: str, logs=LOGS) -> tuple:
    """Identifies the logs' current content without reading it: paths, file counts, bytes and modification times."""
    stamps = []
    for name in logs:
        p, fs = sinks._hadoop_path(spark, tables.table_path(data_dir, name))
        files = fs.getContentSummary(p)
        stamps.append((p.toString(), files.getFileCount(), files.getLength(), fs.getFileStatus(p).getModificationTime()))
    return (spark.sparkContext.applicationId, *stamps)


def log_span(spark: SparkSession, data_dir: str, logs=LOGS) -> LogSpan:
    """Earliest and latest valid event time over a feed and a message log.

    Remembered per session while the logs have the same files, so a series of
    jobs over the same logs computes it once.
    """
    key = fingerprint(spark, data_dir, logs)
    if key not in _SPANS:
        _SPANS[key] = _scan_span(spark, data_dir, logs)
    return _SPANS[key]


def _scan_span(spark: SparkSession, data_dir: str, names) -> LogSpan:
    logs = [tables.read_table(spark, data_dir, name).select(F.lit(name).alias("log"), "time") for name in names]
    text = lambda time: F.date_format(time, "yyyy-MM-dd HH:mm:ss")
    rows = (
        logs[0].unionByName(logs[1]).where(F.col("time") >= ts_lit(VALID_SINCE))
        .groupBy("log").agg(text(F.min("time")).alias("lo"), text(F.max("time")).alias("hi")).collect()
    )
    lows, highs = ([dt.datetime.fromisoformat(r[c]) for r in rows] for c in ("lo", "hi"))
    if not rows:
        raise ValueError(f"No events in the logs of {data_dir}.")
    return LogSpan(min(lows), max(highs), min(highs) - LATENESS if len(rows) == len(names) else VALID_SINCE)
