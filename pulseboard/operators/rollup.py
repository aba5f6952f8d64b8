"""Merge of one day's feed and message metrics, and totals per age band, gender and os.

The three per-dimension totals are computed in one pass: the merged rows are
unpivoted to (dimension, dimension_value) and summed, so the day is scanned
once and the aggregation shuffles at most a handful of groups per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.labels import AGE_BANDS, UNKNOWN
from pulseboard.operators.user_day import (
    PROFILE,
    USER_DAY_KEY,
    feed_user_days,
    message_user_days,
    message_user_days_full,
    report_day,
)
from pulseboard.sources.tables import METRICS

DIMENSIONS = {"age": "age_band", "gender": "gender_label", "os": "os"}

# Profile given to a receiver-only user whose feed profile on the day is not unique.
DEFAULT_PROFILE = {"gender_label": "female", "age_band": AGE_BANDS[2], "os": UNKNOWN}

FEED_METRICS = ("views", "likes")
MESSAGE_METRICS = ("messages_received", "messages_sent", "users_received", "users_sent")


def merge_user_day(feed_side: DataFrame, message_side: DataFrame) -> DataFrame:
    """Full merge on (user_id, event_date, profile); metrics missing on one side are 0.

    Profile labels are never null (unknown values have their own label), so a
    plain equi-join is exact: no null key can fail to match itself.
    """
    joined = feed_side.join(message_side, list(USER_DAY_KEY), "full")
    return joined.select(
        *USER_DAY_KEY,
        *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in METRICS],
    )


def user_day_cubes(feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """Feed and message metrics merged per user, day and profile for first_day..last_day."""
    return merge_user_day(
        feed_user_days(feed, first_day, last_day), message_user_days(messages, first_day, last_day)
    )


def user_day_cube(feed: DataFrame, messages: DataFrame, run_date) -> DataFrame:
    """Feed and message metrics of the day before ``run_date`` merged per user and profile."""
    day = report_day(run_date)
    return user_day_cubes(feed, messages, day, day)


def stack_dimensions(cube: DataFrame, dimensions=("age", "gender", "os")) -> DataFrame:
    """Sum the six metrics per (event_date, dimension, dimension_value), one pass for all dimensions."""
    long = cube.select(
        "event_date",
        *[F.col(DIMENSIONS[d]).alias(d) for d in dimensions],
        *METRICS,
    ).unpivot(["event_date", *METRICS], list(dimensions), "dimension", "dimension_value")
    return long.groupBy("event_date", "dimension", "dimension_value").agg(
        *[F.sum(m).cast("long").alias(m) for m in METRICS]
    )


def dimension_rollup(feed: DataFrame, messages: DataFrame, run_date) -> DataFrame:
    """Rows of the per-dimension target table for the day before ``run_date``."""
    return stack_dimensions(user_day_cube(feed, messages, run_date))


def dimension_rollup_days(feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """Target-table rows of every day first_day..last_day in one pass over the logs."""
    return stack_dimensions(user_day_cubes(feed, messages, first_day, last_day))


def rollup_by_dimension(feed: DataFrame, messages: DataFrame, run_date, dimension: str) -> DataFrame:
    """One dimension's totals ('age', 'os' or 'gender') for the day before ``run_date``."""
    if dimension not in DIMENSIONS:
        raise ValueError(f"dimension must be one of {sorted(DIMENSIONS)}, got {dimension!r}")
    return stack_dimensions(user_day_cube(feed, messages, run_date), (dimension,))


def user_day_cube_full(feed: DataFrame, messages: DataFrame, run_date) -> DataFrame:
    """Merged user-day metrics built on message metrics that lose no receiver.

    A receiver-only user takes the user's feed profile of the day when it is
    unique, else the default profile, and then merges like any other row.
    """
    day = report_day(run_date)
    feed_side = feed_user_days(feed, day, day)
    message_side = message_user_days_full(messages, day, day)
    profiles = feed_side.groupBy("user_id", "event_date").agg(
        F.count(F.lit(1)).alias("_profiles"),
        *[F.min(p).alias(f"_feed_{p}") for p in PROFILE],
    )
    receiver_only = F.col("gender_label").isNull()
    resolved = message_side.join(profiles, ["user_id", "event_date"], "left").select(
        "user_id",
        "event_date",
        *[
            F.when(
                receiver_only,
                F.when(F.col("_profiles") == 1, F.col(f"_feed_{p}")).otherwise(F.lit(DEFAULT_PROFILE[p])),
            )
            .otherwise(F.col(p))
            .alias(p)
            for p in PROFILE
        ],
        *MESSAGE_METRICS,
    )
    return merge_user_day(feed_side, resolved)


def dimension_rollup_full(feed: DataFrame, messages: DataFrame, run_date) -> DataFrame:
    """Per-dimension totals whose messages_received counts every received message once."""
    return stack_dimensions(user_day_cube_full(feed, messages, run_date))
