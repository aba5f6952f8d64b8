"""Per-user daily metrics of the nightly load: feed activity, messages sent and received.

Each side is aggregated to user-day grain *before* any join, so the joins that
follow see one small row per user and profile; a hot sender or receiver is
collapsed by the map-side partial aggregation and never skews a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.labels import age_band, gender_label, is_feed_action, is_like, is_view, os_label
from pulseboard.functions.timeparts import DAY, as_date, day_range, in_range

PROFILE = ("gender_label", "age_band", "os")
USER_DAY_KEY = ("user_id", "event_date") + PROFILE


def report_day(run_date):
    """The day a nightly run describes: the day before its run date."""
    return as_date(run_date) - DAY


def _days(df: DataFrame, first_day, last_day) -> DataFrame:
    lo, hi = day_range(first_day, last_day)
    return df.where(in_range("time", lo, hi))


def _with_profile(df: DataFrame, *extra) -> DataFrame:
    return df.select(
        "user_id",
        F.to_date("time").alias("event_date"),
        gender_label("gender").alias("gender_label"),
        age_band("age").alias("age_band"),
        os_label("os").alias("os"),
        *extra,
    )


def feed_user_days(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Views and likes per user, day and profile for every day of first_day..last_day."""
    rows = _days(feed, first_day, last_day).where(is_feed_action("action"))
    return (
        _with_profile(rows, "action")
        .groupBy(*USER_DAY_KEY)
        .agg(
            F.count(F.when(is_view("action"), 1)).alias("views"),
            F.count(F.when(is_like("action"), 1)).alias("likes"),
        )
    )


def message_sent_user_days(messages: DataFrame, first_day, last_day) -> DataFrame:
    """Messages sent (non-null receiver, repeats count) and distinct receivers per sender profile and day."""
    return (
        _with_profile(_days(messages, first_day, last_day), "reciever_id")
        .groupBy(*USER_DAY_KEY)
        .agg(
            F.count("reciever_id").alias("messages_sent"),
            F.count_distinct("reciever_id").alias("users_sent"),
        )
    )


def message_received_user_days(messages: DataFrame, first_day, last_day) -> DataFrame:
    """Messages received and distinct senders per receiver and day."""
    return (
        _days(messages, first_day, last_day)
        .where(F.col("reciever_id").isNotNull())
        .groupBy(F.col("reciever_id").alias("user_id"), F.to_date("time").alias("event_date"))
        .agg(
            F.count(F.lit(1)).alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )


def attach_received(sent: DataFrame, received: DataFrame) -> DataFrame:
    """The nightly load's own join: sender rows with the sender's received totals (0 when none).

    Users who only received have no row, and a sender with several profiles
    carries the same received totals on each of them.
    """
    return sent.join(received, ["user_id", "event_date"], "left").select(
        *USER_DAY_KEY,
        "messages_sent",
        "users_sent",
        F.coalesce("messages_received", F.lit(0)).alias("messages_received"),
        F.coalesce("users_received", F.lit(0)).alias("users_received"),
    )


def attach_received_once(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Message metrics that keep receiver-only users and count each received message once.

    A sender's received totals go on one of its profile rows only: the profile
    with most messages sent, ties to the smallest (gender_label, age_band, os).
    Receiver-only users get one row with null profile columns.
    """
    primary = Window.partitionBy("user_id", "event_date").orderBy(F.col("messages_sent").desc(), *PROFILE)
    ranked = sent.withColumn("_primary", F.row_number().over(primary) == 1)
    joined = ranked.join(received, ["user_id", "event_date"], "full")
    takes_received = F.coalesce(F.col("_primary"), F.lit(True))
    return joined.select(
        *USER_DAY_KEY,
        F.coalesce("messages_sent", F.lit(0)).alias("messages_sent"),
        F.coalesce("users_sent", F.lit(0)).alias("users_sent"),
        F.when(takes_received, F.coalesce("messages_received", F.lit(0))).otherwise(0).alias("messages_received"),
        F.when(takes_received, F.coalesce("users_received", F.lit(0))).otherwise(0).alias("users_received"),
    )


def message_user_days(messages: DataFrame, first_day, last_day) -> DataFrame:
    return attach_received(
        message_sent_user_days(messages, first_day, last_day),
        message_received_user_days(messages, first_day, last_day),
    )


def message_user_days_full(messages: DataFrame, first_day, last_day) -> DataFrame:
    return attach_received_once(
        message_sent_user_days(messages, first_day, last_day),
        message_received_user_days(messages, first_day, last_day),
    )


# One-day forms, as the nightly run computes them for run_date - 1.


def feed_user_day(feed: DataFrame, run_date) -> DataFrame:
    """Views and likes per user and profile on the day before ``run_date``."""
    day = report_day(run_date)
    return feed_user_days(feed, day, day)


def message_sent_user_day(messages: DataFrame, run_date) -> DataFrame:
    day = report_day(run_date)
    return message_sent_user_days(messages, day, day)


def message_received_user_day(messages: DataFrame, run_date) -> DataFrame:
    day = report_day(run_date)
    return message_received_user_days(messages, day, day)


def message_user_day(messages: DataFrame, run_date) -> DataFrame:
    day = report_day(run_date)
    return message_user_days(messages, day, day)


def message_user_day_full(messages: DataFrame, run_date) -> DataFrame:
    day = report_day(run_date)
    return message_user_days_full(messages, day, day)
