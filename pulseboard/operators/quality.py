"""Validation, normalisation and de-duplication of the raw logs, and delivery checks.

Invalid rows are never dropped silently: each rejected row keeps all its input
columns and the first reason it fails.  De-duplication groups on every output
column (nulls equal to nulls), a shuffle that spreads a hot account's rows over
all tasks because its rows differ in ``time``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.labels import action_norm, is_feed_action, os_clean, source_clean
from pulseboard.functions.timeparts import VALID_SINCE, ts_lit

FEED_COLUMNS = ("user_id", "time", "action", "gender", "age", "os", "source")
MESSAGE_COLUMNS = ("user_id", "reciever_id", "time", "gender", "age", "os")


def _too_early():
    return F.col("time") < ts_lit(VALID_SINCE)


def feed_reject_reason():
    """'time' for clock errors, else 'action' for anything but a view or like, else null."""
    return F.when(_too_early(), F.lit("time")).when(~is_feed_action("action"), F.lit("action"))


def normalise_feed(feed: DataFrame) -> DataFrame:
    return feed.select(
        "user_id",
        "time",
        action_norm("action").alias("action"),
        "gender",
        "age",
        os_clean("os").alias("os"),
        source_clean("source").alias("source"),
    )


def feed_clean(feed: DataFrame) -> DataFrame:
    """Valid feed events, normalised, each distinct row once."""
    return normalise_feed(feed.where(feed_reject_reason().isNull())).distinct()


def feed_rejects(feed: DataFrame) -> DataFrame:
    """Every invalid feed row (repeats included) with its first failing reason."""
    reason = feed_reject_reason()
    return feed.where(reason.isNotNull()).select(reason.alias("reason"), *FEED_COLUMNS)


def message_reject_reason():
    return F.when(_too_early(), F.lit("time")).when(F.col("reciever_id").isNull(), F.lit("receiver"))


def message_clean(messages: DataFrame) -> DataFrame:
    """Valid messages (known receiver, sane time) with normalised os, each distinct row once."""
    valid = messages.where(message_reject_reason().isNull())
    return valid.select(
        "user_id", "reciever_id", "time", "gender", "age", os_clean("os").alias("os")
    ).distinct()


def message_rejects(messages: DataFrame) -> DataFrame:
    reason = message_reject_reason()
    return messages.where(reason.isNotNull()).select(reason.alias("reason"), *MESSAGE_COLUMNS)


def duplicate_delivery_report(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Rows, distinct rows and extra copies per log and UTC day of event time."""

    def per_log(df: DataFrame, log: str, cols) -> DataFrame:
        copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
        return copies.groupBy(F.to_date("time").alias("event_date")).agg(
            F.sum("_n").cast("long").alias("rows"),
            F.count(F.lit(1)).alias("distinct_rows"),
        ).select(F.lit(log).alias("log"), "event_date", "rows", "distinct_rows")

    both = per_log(feed, "feed", FEED_COLUMNS).unionByName(per_log(messages, "messages", MESSAGE_COLUMNS))
    return both.withColumn("extra_copies", F.col("rows") - F.col("distinct_rows"))
