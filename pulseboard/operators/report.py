"""Morning feed report: daily DAU, views, likes and CTR, its text and its chart data.

CTR of a day is total likes over total views (not a mean of user ratios), and
null on a day without views.  Only the days the report shows are scanned: the
date range is pushed to the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.labels import is_feed_action, is_like, is_view, os_label, ratio, source_label
from pulseboard.functions.timeparts import DAY, as_date, date_lit, day_range, in_range

REPORT_DAYS = 7
PANELS = ("dau", "views", "likes", "ctr")


def _feed_rows(feed: DataFrame, first_day, last_day) -> DataFrame:
    lo, hi = day_range(first_day, last_day)
    return feed.where(in_range("time", lo, hi) & is_feed_action("action"))


def daily_activity(feed: DataFrame, first_day, last_day, keys: dict | None = None) -> DataFrame:
    """DAU, views, likes and CTR per UTC day (and each ``keys`` name -> expression) over first_day..last_day."""
    keys = keys or {}
    rows = _feed_rows(feed, first_day, last_day)
    return (
        rows.select(
            F.to_date("time").alias("event_day"),
            *[expr.alias(name) for name, expr in keys.items()],
            "user_id",
            "action",
        )
        .groupBy("event_day", *keys)
        .agg(
            F.count_distinct("user_id").alias("dau"),
            F.count(F.when(is_view("action"), 1)).alias("views"),
            F.count(F.when(is_like("action"), 1)).alias("likes"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def daily_report(feed: DataFrame, run_date) -> DataFrame:
    """The seven full days before ``run_date``, always seven rows (zeros on empty days)."""
    last = as_date(run_date) - DAY
    first = last - (REPORT_DAYS - 1) * DAY
    spark = feed.sparkSession
    days = spark.range(REPORT_DAYS).select(F.date_add(date_lit(first), F.col("id").cast("int")).alias("event_day"))
    stats = daily_activity(feed, first, last)
    return days.join(stats, "event_day", "left").select(
        "event_day",
        F.date_format("event_day", "MM-dd").alias("day_label"),
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("dau", "views", "likes")],
        "ctr",
    )


def report_message(report: DataFrame, run_date) -> DataFrame:
    """One row for the day before ``run_date``: its numbers and the report text."""
    day = as_date(run_date) - DAY
    row = report.where(F.col("event_day") == date_lit(day)).select(
        F.col("event_day").alias("report_day"), "dau", "views", "likes", F.round("ctr", 3).alias("ctr")
    )
    text = F.concat_ws(
        "\n",
        F.format_string("Feed report for %s", F.date_format("report_day", "yyyy-MM-dd")),
        F.format_string("DAU: %d", F.col("dau")),
        F.format_string("Views: %d", F.col("views")),
        F.format_string("Likes: %d", F.col("likes")),
        F.when(F.col("ctr").isNull(), "CTR: n/a").otherwise(F.format_string("CTR: %.3f", F.col("ctr"))),
    )
    return row.withColumn("message", text)


def report_chart_series(report: DataFrame) -> DataFrame:
    """The four seven-day panels in long form: (event_day, day_label, panel, y)."""
    wide = report.select("event_day", "day_label", *[F.col(p).cast("double").alias(p) for p in PANELS])
    return wide.unpivot(["event_day", "day_label"], list(PANELS), "panel", "y")


def feed_user_source_day(feed: DataFrame) -> DataFrame:
    """Views, likes and CTR per user, UTC day and stored source over the whole history."""
    return (
        feed.where(is_feed_action("action"))
        .groupBy("user_id", F.to_date("time").alias("event_date"), "source")
        .agg(
            F.count(F.when(is_view("action"), 1)).alias("views"),
            F.count(F.when(is_like("action"), 1)).alias("likes"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def daily_report_by_source(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Daily DAU, views, likes and CTR per acquisition channel ('organic', 'ads', 'unknown')."""
    out = daily_activity(feed, first_day, last_day, keys={"source": source_label("source")})
    return out.select("event_day", "source", "dau", "views", "likes", "ctr")


def daily_report_by_os(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Daily DAU, views, likes and CTR per device platform ('Android', 'iOS', 'unknown')."""
    out = daily_activity(feed, first_day, last_day, keys={"os": os_label("os")})
    return out.select("event_day", "os", "dau", "views", "likes", "ctr")
