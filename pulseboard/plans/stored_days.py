"""Answers for any range of days from small tables that are stored once per day.

A run first renews the days whose events have changed since they were stored,
then answers from the stored days alone.  If the log files are the same as in
the last run, no event is read at all.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.timeparts import day_range, in_range
from pulseboard.operators import active_users, day_sketches
from pulseboard.plans.defaults import fingerprint, log_span
from pulseboard.session import checkpoint_dir, configure, output_root
from pulseboard.sources import sinks, tables

ACTIVE_USERS = "active_user_days"
AUDIENCES = "audience_days"
CLICK_RATES = "click_rate_days"


def day_marks(events: DataFrame) -> DataFrame:
    """``event_day, mark``: a text that changes whenever a day's events do, whatever their order.

    Every task sums up its rows by day, so hardly anything is shuffled.
    """
    total = F.sum(F.xxhash64(*[c for c in events.columns if c != "event_day"]).cast("decimal(20,0)"))
    return events.groupBy("event_day").agg(F.concat_ws("/", F.count("*"), total.cast("string")).alias("mark"))


def renewed_days(spark: SparkSession, data_dir: str, name: str, events_of: Callable, build: Callable) -> DataFrame:
    """The stored days of a table, after those whose events have changed were built anew.

    ``events_of`` makes events with an ``event_day`` from the two logs, ``build``
    the rows to store from these.  Each stored day has one more row that holds
    only its mark, so a day that has lost all its events is renewed as well.
    The state of the log files is stored last: a run that was cut short is repeated.
    """
    configure(spark)
    checkpoint_dir(spark)
    path = os.path.join(output_root(spark, data_dir), name)
    days, state = os.path.join(path, "days"), os.path.join(path, "log_files")
    now = json.dumps(fingerprint(spark, data_dir)[1:])
    if not sinks.table_exists(spark, state) or spark.read.text(state).first()[0] != now:
        logs = tables.feed(spark, data_dir), tables.messages(spark, data_dir)
        marks = day_marks(events_of(*logs))
        if sinks.table_exists_any(spark, days):
            before = spark.read.parquet(days).where("mark IS NOT NULL").select("event_day", F.col("mark").alias("before"))
            marks = marks.join(before, "event_day", "full").where("NOT (mark <=> before)")
        changed = marks.select("event_day", F.coalesce("mark", F.lit("")).alias("mark")).checkpoint()
        first, last = changed.agg(F.min("event_day").cast("string"), F.max("event_day").cast("string")).first()
        if first:
            near = [log.where(in_range("time", *day_range(first, last))) for log in logs]
            fresh = build(events_of(*near).join(F.broadcast(changed.select("event_day")), "event_day"))
            sinks.replace_partitions(fresh.unionByName(changed, allowMissingColumns=True), days, ("event_day",))
        spark.createDataFrame([(now,)], "files string").coalesce(1).write.mode("overwrite").text(state)
    return spark.read.parquet(days).where("mark IS NULL").drop("mark")


def _range(spark: SparkSession, data_dir: str, first_day, last_day) -> tuple:
    if first_day is None or last_day is None:
        span = log_span(spark, data_dir)
        return first_day or span.first_day, last_day or span.last_day
    return first_day, last_day


def active_users_by_period(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Exact daily, weekly and four-week active users of the feed, the messenger and both."""
    sets = renewed_days(spark, data_dir, ACTIVE_USERS, active_users.activity, active_users.user_sets)
    return active_users.active_users(sets, *_range(spark, data_dir, first_day, last_day))


def audience_overlap(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    """How many users every two audiences share over a range of days (estimates)."""
    sketches = renewed_days(spark, data_dir, AUDIENCES, day_sketches.memberships, day_sketches.audience_sketches)
    return day_sketches.audience_overlap(sketches, *_range(spark, data_dir, first_day, last_day))


def channel_ctr_distribution(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Seven-day distribution of the users' click rates per channel (estimates)."""
    sketches = renewed_days(spark, data_dir, CLICK_RATES, lambda feed, _: day_sketches.channel_events(feed), day_sketches.rate_sketches)
    return day_sketches.channel_ctr_distribution(sketches, *_range(spark, data_dir, first_day, last_day))
