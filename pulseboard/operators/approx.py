"""Cheaper distinct counts for frequent runs and long ranges, built on HyperLogLog.

Views, likes and CTR stay exact; only distinct users are estimated.  Daily
activity keeps one mergeable sketch per day, so a seven-day count merges seven
small sketches instead of re-reading seven days of events.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.labels import is_feed_action
from pulseboard.functions.timeparts import DAY, alert_window, as_date, day_range, in_range
from pulseboard.operators.buckets import feed_buckets
from pulseboard.operators.engagement import _days

# Relative standard deviation asked of HyperLogLog++ (approx_count_distinct).
RSD = 0.005
# Sketch size of the day sketches: 2^14 registers, about 0.8% standard error.
SKETCH_LG_K = 14


def approx_feed_15m(feed: DataFrame, as_of) -> DataFrame:
    """feed_15m with users_feed estimated (never below 1 for a bucket with rows)."""
    lo, hi = alert_window(as_of)
    users = F.greatest(F.lit(1).cast("long"), F.approx_count_distinct("user_id", RSD))
    return feed_buckets(feed, lo, hi, distinct_users=users).select("ts", "users_feed", "views", "likes", "ctr")


def approx_daily_active_users(feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """Estimated feed, messenger and combined daily active users per day with events."""
    lo, hi = day_range(first_day, last_day)
    feed_users = feed.where(in_range("time", lo, hi) & is_feed_action("action")).select(
        F.to_date("time").alias("event_day"), "user_id", F.lit(True).alias("in_feed")
    )
    senders = messages.where(in_range("time", lo, hi)).select(
        F.to_date("time").alias("event_day"), "user_id", F.lit(False).alias("in_feed")
    )
    both = feed_users.unionByName(senders)
    return both.groupBy("event_day").agg(
        F.approx_count_distinct(F.when(F.col("in_feed"), F.col("user_id")), RSD).alias("feed_dau"),
        F.approx_count_distinct(F.when(~F.col("in_feed"), F.col("user_id")), RSD).alias("message_dau"),
        F.approx_count_distinct("user_id", RSD).alias("any_dau"),
    )


def approx_weekly_active_users(feed: DataFrame, first_day, last_day, window_days: int = 7) -> DataFrame:
    """Estimated daily and rolling seven-day active users from one HLL sketch per day.

    Each day's sketch is offered to the seven days whose window contains it
    and merged there; sketches are a few kB, so the copies are cheap.
    """
    start = as_date(first_day) - (window_days - 1) * DAY
    lo, hi = day_range(start, last_day)
    sketches = (
        feed.where(in_range("time", lo, hi) & is_feed_action("action"))
        .groupBy(F.to_date("time").alias("day"))
        .agg(F.hll_sketch_agg("user_id", SKETCH_LG_K).alias("sketch"))
    )
    offered = sketches.select(
        F.explode(F.sequence(F.col("day"), F.date_add("day", window_days - 1))).alias("event_day"),
        "sketch",
        "day",
    )
    weekly = offered.groupBy("event_day").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("wau"),
        F.max(F.when(F.col("day") == F.col("event_day"), F.hll_sketch_estimate("sketch"))).alias("dau"),
    )
    days = _days(feed.sparkSession, first_day, last_day)
    out = days.join(weekly, "event_day", "left").select(
        "event_day",
        F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("wau", F.lit(0)).cast("long").alias("wau"),
    )
    return out.withColumn("stickiness", F.try_divide(F.col("dau").cast("double"), F.col("wau").cast("double")))
