"""Late arrivals, from the logs of deliveries that carry the time of arrival.

A 15-minute bucket is reported at the moment it ends.  What is received from
then on is missing in that report, however little it is late.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.labels import is_feed_action
from pulseboard.functions.timeparts import BUCKET_SECONDS, DAY, VALID_SINCE, bucket_15m, day_start, ts_lit


def late_arrival_report(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per log and event day: deliveries, those received after their bucket's end, and how late these were in seconds.

    Only views and likes of the feed count; events before 2000 are clock errors.
    Both logs go through one aggregation; the median is exact.
    """
    common = lambda df, log: df.select(F.lit(log).alias("log"), "time", "received_at")
    both = common(feed.where(is_feed_action("action")), "feed").unionByName(common(messages, "messages"))
    after = (F.unix_micros("received_at") - F.unix_micros(bucket_15m("time"))) / 1e6 - BUCKET_SECONDS
    rows = both.where(F.col("time") >= ts_lit(VALID_SINCE)).select("log", F.to_date("time").alias("event_date"), F.when(after >= 0, after).alias("delay"))
    return rows.groupBy("log", "event_date").agg(
        F.count("*").alias("events"), F.count("delay").alias("late_events"),
        F.percentile("delay", 0.5).alias("median_delay"), F.max("delay").alias("max_delay"),
    )


def stale_days(feed: DataFrame, messages: DataFrame, since, last_day) -> list[dt.date]:
    """The days up to ``last_day`` of which a view, a like or a message was received from ``since`` on, in order."""
    valid = (F.col("time") >= ts_lit(VALID_SINCE)) & (F.col("time") < ts_lit(day_start(last_day) + DAY))
    late = [df.where((F.col("received_at") >= ts_lit(since)) & valid) for df in (feed.where(is_feed_action("action")), messages)]
    day = F.to_date("time").alias("day")
    return sorted(r["day"] for r in late[0].select(day).unionByName(late[1].select(day)).distinct().collect())
