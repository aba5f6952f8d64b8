"""Visits and weekly life cycle: what each user did in one go, and who came, stayed and left.

Both windows run over a user's half hours or weeks, not over events, so an
account that holds a large part of a log adds no more rows to its task than
anyone who is always there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.labels import is_feed_action, is_like, is_view
from pulseboard.functions.timeparts import VALID_SINCE, floor_seconds, ts_lit
from pulseboard.operators.engagement import active_feed_user_days

GAP = dt.timedelta(minutes=30)


def user_sessions(feed: DataFrame, messages: DataFrame, gap: dt.timedelta = GAP) -> DataFrame:
    """One row per visit: a user's feed and messenger events with pauses shorter than ``gap`` (whole seconds)."""
    valid = F.col("time") >= ts_lit(VALID_SINCE)
    flag = lambda cond: F.when(cond, 1).otherwise(0)
    none = F.lit(0)
    events = feed.where(valid & is_feed_action("action")).select(
        "user_id", "time", flag(is_view("action")).alias("views"), flag(is_like("action")).alias("likes"), none.alias("messages")
    ).unionByName(
        messages.where(valid).select("user_id", "time", none.alias("views"), none.alias("likes"), F.lit(1).alias("messages"))
    )
    totals = [F.sum(c).alias(c) for c in ("views", "likes", "messages")]
    # Events of one slot are less than a gap apart, so a slot never spans two visits.
    slots = events.groupBy("user_id", floor_seconds("time", int(gap.total_seconds())).alias("slot")).agg(
        F.min("time").alias("session_start"), F.max("time").alias("session_end"), *totals
    )
    by_time = Window.partitionBy("user_id").orderBy("slot")
    pause = F.col("session_start") - F.lag("session_end").over(by_time)
    begins = flag(F.coalesce(pause >= F.lit(gap), F.lit(True)))
    return (
        slots.withColumn("begins", begins)
        .withColumn("visit", F.sum("begins").over(by_time))
        .groupBy("user_id", "visit")
        .agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), *totals)
        .drop("visit")
    )


def weekly_user_lifecycle(feed: DataFrame) -> DataFrame:
    """Per week from Monday: active feed users, split into new, retained and won back; and those lost since the week before."""
    weeks = active_feed_user_days(feed).select("user_id", F.to_date(F.date_trunc("week", "event_day")).alias("week_start")).distinct()
    by_week = Window.partitionBy("user_id").orderBy("week_start")
    before, after = F.lag("week_start").over(by_week), F.lead("week_start").over(by_week)
    marked = weeks.select(
        "week_start", before.isNull().alias("new"), (F.datediff("week_start", before) == 7).alias("stayed"),
        F.coalesce(F.datediff(after, "week_start") > 7, F.lit(True)).alias("leaves"),
    )
    counts = marked.groupBy("week_start").agg(
        F.count("*").alias("active"), F.count_if("new").alias("new_users"), F.count_if("stayed").alias("retained"), F.count_if("leaves").alias("leaving")
    )
    # Rows per week from here on: a week's leavers are lost in the next one, and weeks without users are filled in.
    span = counts.agg(F.min("week_start").alias("first"), F.max("week_start").alias("last")).where("first IS NOT NULL")
    calendar = span.select(F.explode(F.expr("sequence(first, last, interval 7 days)")).alias("week_start"))
    lost = counts.select(F.date_add("week_start", 7).alias("week_start"), F.col("leaving").alias("lost"))
    filled = calendar.join(counts, "week_start", "left").join(lost, "week_start", "left").na.fill(0)
    return filled.select(
        "week_start", "active", "new_users", "retained", (F.col("active") - F.col("new_users") - F.col("retained")).alias("won_back"), "lost"
    )
