"""Exact active users of any period, from a stored set of users per day.

A day's users are kept as bitmaps: one bit per user id, in pieces of 32,768 ids.
Unlike counts, the sets of several days merge exactly, so a month's active users
come from 28 small rows per piece and not from a month of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.labels import is_feed_action
from pulseboard.functions.timeparts import DAY, VALID_SINCE, as_date, date_lit, ts_lit
from pulseboard.operators.engagement import _days

PERIODS = (1, 7, 28)
SERVICES = ("feed", "messages", "any")


def activity(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``event_day, service, user_id`` for each view, like and sent message; events before 2000 are clock errors."""
    rows = lambda df, service: df.where(F.col("time") >= ts_lit(VALID_SINCE)).select(F.to_date("time").alias("event_day"), F.lit(service).alias("service"), "user_id")
    return rows(feed.where(is_feed_action("action")), "feed").unionByName(rows(messages, "messages"))


def user_sets(active: DataFrame) -> DataFrame:
    """``event_day, service, piece, users``: the users of a day and service as bitmaps."""
    placed = active.select("event_day", "service", F.bitmap_bucket_number("user_id").alias("piece"), F.bitmap_bit_position("user_id").alias("bit"))
    return placed.groupBy("event_day", "service", "piece").agg(F.bitmap_construct_agg("bit").alias("users"))


def active_users(sets: DataFrame, first_day, last_day, periods=PERIODS) -> DataFrame:
    """Users active on at least one of the ``period_days`` days that end with ``event_day``, per service and for both together.

    Each day's sets are offered to the days whose period covers them and merged
    there.  Days without activity have 0 users.
    """
    near = sets.where(F.col("event_day").between(date_lit(as_date(first_day) - (max(periods) - 1) * DAY), date_lit(last_day)))
    offered = near.select(
        "event_day", "piece", "users", F.explode(F.array("service", F.lit("any"))).alias("service")
    ).select("event_day", "service", "piece", "users", F.explode(F.array(*[F.lit(p) for p in periods])).alias("period_days"))
    until = F.explode(F.sequence("event_day", F.date_add("event_day", F.col("period_days") - 1)))
    merged = (
        offered.select(until.alias("event_day"), "period_days", "service", "piece", "users")
        .groupBy("event_day", "period_days", "service", "piece").agg(F.bitmap_count(F.bitmap_or_agg("users")).alias("n"))
        .groupBy("event_day", "period_days", "service").agg(F.sum("n").alias("users"))
    )
    every = _days(sets.sparkSession, first_day, last_day).select(
        "event_day", F.explode(F.array(*[F.lit(p) for p in periods])).alias("period_days")
    ).select("event_day", "period_days", F.explode(F.array(*[F.lit(s) for s in SERVICES])).alias("service"))
    return every.join(merged, ["event_day", "period_days", "service"], "left").select(
        "event_day", "period_days", "service", F.coalesce("users", F.lit(0)).cast("long").alias("users")
    )
