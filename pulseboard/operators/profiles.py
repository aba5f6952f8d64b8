"""The user table: latest known profile and lifetime totals of everyone who acted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.labels import is_like, is_view, os_clean
from pulseboard.functions.timeparts import VALID_SINCE, ts_lit
from pulseboard.operators.quality import feed_reject_reason, normalise_feed

PROFILE = ("gender", "age", "os", "source")


def _latest(name: str):
    """The newest non-null value; of several at one time the smallest."""
    value = F.struct((-F.unix_micros("last_seen")).alias("age_of_row"), F.col(name).alias("value"))
    return F.min(F.when(F.col(name).isNotNull(), value))["value"].alias(name)


def user_profiles(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per user who viewed, liked or sent.

    Events are first counted per user and profile, which needs no sort and leaves
    few rows per user; the newest values are then chosen among these.
    """
    seen = normalise_feed(feed.where(feed_reject_reason().isNull())).withColumn("sent", F.lit(False))
    sent = messages.where(F.col("time") >= ts_lit(VALID_SINCE)).select(
        "user_id", "time", "gender", "age", os_clean("os").alias("os"), F.col("reciever_id").isNotNull().alias("sent")
    )
    profiles = seen.unionByName(sent, allowMissingColumns=True).groupBy("user_id", *PROFILE).agg(
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
        F.count_if(is_view("action")).alias("views"),
        F.count_if(is_like("action")).alias("likes"),
        F.count_if("sent").alias("messages"),
    )
    return profiles.groupBy("user_id").agg(
        *[_latest(name) for name in PROFILE],
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *[F.sum(name).alias(name) for name in ("views", "likes", "messages")],
    )
