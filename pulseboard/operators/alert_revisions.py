"""What each alert check saw when it ran, against what it would see today.

A check runs the moment a bucket ends, so events that arrive later are missing
in the newest bucket and in those before it.  From the logs of deliveries, each
bucket's counts are split by the first check that can see them.  Their running
sums are the bucket as every later check saw it.  After that split the work
depends on the number of buckets only: a bucket is part of at most 191 checks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.labels import is_feed_action, is_like, is_view, ratio
from pulseboard.functions.timeparts import BUCKET_SECONDS, bucket_15m, date_lit, in_range
from pulseboard.operators.alerts import (
    FEED_N,
    TOUCH,
    feed_alert_history,
    history_range,
    message_alert_history,
)
from pulseboard.operators.bands import alert_rows, iqr_bands, sigma_bands
from pulseboard.operators.buckets import FEED_SERIES, MESSAGE_SERIES, metrics_long

def _step() -> Column:
    return F.expr(f"INTERVAL {BUCKET_SECONDS} SECONDS")


def _as_seen(deliveries: DataFrame, first_day, last_day, counts: dict[str, Column]) -> DataFrame:
    """``as_of, ts, users`` and the counts: each bucket as the check at ``as_of`` saw it, for the checks of a range of days."""
    seen_from = F.greatest(bucket_15m("received_at"), bucket_15m("time")) + _step()
    per_user = (
        deliveries.where(in_range("time", *history_range(first_day, last_day)))
        .groupBy(bucket_15m("time").alias("ts"), "user_id", seen_from.alias("as_of"))
        .agg(F.count("*").alias("rows"), *[c.alias(name) for name, c in counts.items()])
    )
    names = ["users", "rows", *counts]
    first = F.min("as_of").over(Window.partitionBy("ts", "user_id"))
    added = (
        per_user.withColumn("users", F.when(F.col("as_of") == first, 1).otherwise(0))
        .groupBy("ts", "as_of").agg(*[F.sum(name).alias(name) for name in names])
    )
    # A bucket belongs to the checks of its own day and the next.
    checks = F.sequence(F.col("ts") + _step(), F.date_add(F.to_date("ts"), 2).cast("timestamp") - _step(), _step())
    so_far = Window.partitionBy("ts").orderBy("as_of").rowsBetween(Window.unboundedPreceding, 0)
    grid = added.select("ts").distinct().select("ts", F.explode(checks).alias("as_of"))
    totals = grid.join(added, ["ts", "as_of"], "left").select("as_of", "ts", *[F.sum(name).over(so_far).alias(name) for name in names])
    checked = F.to_date(F.col("as_of") - _step())
    return totals.where((F.col("rows") > 0) & checked.between(date_lit(first_day), date_lit(last_day)))


def _outside() -> Column:
    """1 if the value is outside its band by more than rounding."""
    return F.when((F.col("current") > F.col("up") + TOUCH) | (F.col("current") < F.col("low") - TOUCH), 1).otherwise(0)


def _newest(bands: DataFrame) -> DataFrame:
    """The result of each check, if it is for the bucket that had just ended."""
    rows = alert_rows(bands, keys=("as_of",)).where(F.col("ts") + _step() == F.col("as_of"))
    return rows.select("metric", "ts", _outside().alias("alert_seen"), F.col("current").alias("current_seen"))


def feed_checks_seen(feed: DataFrame, first_day, last_day) -> DataFrame:
    """``metric, ts, alert_seen, current_seen`` of each feed check that ran over the deliveries received by then."""
    rows = _as_seen(feed.where(is_feed_action("action")), first_day, last_day, {"views": F.count_if(is_view("action")), "likes": F.count_if(is_like("action"))})
    # The newest band rests on this many buckets.
    newest = Window.partitionBy("as_of").orderBy(F.desc("ts"))
    rows = rows.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= FEED_N + FEED_N // 2 + 1)
    series = rows.withColumnRenamed("users", "users_feed").withColumn("ctr", ratio("likes", "views"))
    return _newest(iqr_bands(metrics_long(series, FEED_SERIES, keys=("as_of",)), keys=("as_of",)))


def message_checks_seen(messages: DataFrame, first_day, last_day) -> DataFrame:
    """``metric, ts, alert_seen, current_seen`` of each message check that ran over the deliveries received by then."""
    rows = _as_seen(messages, first_day, last_day, {"sent_messages": F.count("reciever_id")}).withColumnRenamed("users", "users_mess")
    return _newest(sigma_bands(metrics_long(rows, MESSAGE_SERIES, keys=("as_of",)), keys=("as_of",)))


def alert_revisions(feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """For every bucket and metric: the alert and value that its check saw, and those from all deliveries.

    A check whose newest bucket was still empty has no value and no alert.
    """
    full = feed_alert_history(feed, first_day, last_day).unionByName(message_alert_history(messages, first_day, last_day))
    full = full.select("metric", "ts", _outside().alias("alert_full"), F.col("current").alias("current_full"))
    seen = feed_checks_seen(feed, first_day, last_day).unionByName(message_checks_seen(messages, first_day, last_day))
    return full.join(seen, ["metric", "ts"], "left").select(
        "metric", "ts", F.coalesce("alert_seen", F.lit(0)).alias("alert_seen"), "alert_full", "current_seen", "current_full"
    )
