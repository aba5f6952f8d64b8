"""User engagement views over the logs: new and returning users, retention, weekly
actives, heavy accounts, per-user CTR spread, feed/messenger overlap, top
receivers, daily messenger totals and profile conflicts.

Every one of them first reduces the logs to a small grain (user-day,
day-receiver, day-pair) with a shuffle aggregation whose map side collapses hot
accounts, and only then applies windows or joins.  Windows that need a whole
day are replaced by aggregates (``max`` of a struct for a top row, exact
``percentile`` whose buffer is a value -> count map) or by a top-k filter that
Spark turns into a per-task group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.labels import is_feed_action, is_like, is_view, ratio
from pulseboard.functions.timeparts import (
    DAY,
    VALID_SINCE,
    as_date,
    date_lit,
    day_range,
    in_range,
    ts_lit,
)


def _all_rows() -> Window:
    return Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _days(spark, first_day, last_day) -> DataFrame:
    """One row per day of the range (a calendar built from the parameters)."""
    n = (as_date(last_day) - as_date(first_day)).days + 1
    return spark.range(n).select(F.date_add(date_lit(first_day), F.col("id").cast("int")).alias("event_day"))


def active_feed_user_days(feed: DataFrame, lo=None, hi=None) -> DataFrame:
    """Distinct (user_id, event_day) with a view or like, optionally within [lo, hi)."""
    cond = is_feed_action("action") & (F.col("time") >= ts_lit(VALID_SINCE))
    if lo is not None:
        cond = cond & in_range("time", lo, hi)
    return feed.where(cond).select("user_id", F.to_date("time").alias("event_day")).distinct()


def _with_first_day(user_days: DataFrame) -> DataFrame:
    first = Window.partitionBy("user_id")
    return user_days.withColumn("first_day", F.min("event_day").over(first))


def new_users_daily(feed: DataFrame) -> DataFrame:
    """Active, new (first day ever) and returning feed users per day."""
    marked = _with_first_day(active_feed_user_days(feed))
    return (
        marked.groupBy("event_day")
        .agg(
            F.count(F.lit(1)).alias("active"),
            F.count(F.when(F.col("event_day") == F.col("first_day"), 1)).alias("new_users"),
        )
        .withColumn("returning", F.col("active") - F.col("new_users"))
    )


def retention_by_cohort(feed: DataFrame) -> DataFrame:
    """Share of each first-day cohort active k days later, k up to the last day with rows."""
    marked = _with_first_day(active_feed_user_days(feed)).withColumn(
        "k", F.datediff("event_day", "first_day")
    )
    retained = marked.groupBy(F.col("first_day").alias("cohort_day"), "k").agg(
        F.count(F.lit(1)).alias("retained")
    )
    per_day = marked.groupBy("event_day").agg(
        F.count(F.when(F.col("k") == 0, 1)).alias("cohort_size")
    )
    # per_day has one row per active day, so the whole-table window below is small.
    cohorts = per_day.select(
        F.col("event_day").alias("cohort_day"),
        "cohort_size",
        F.max("event_day").over(_all_rows()).alias("_last"),
    ).where(F.col("cohort_size") > 0)
    grid = cohorts.select(
        "cohort_day",
        "cohort_size",
        F.explode(F.sequence(F.lit(0), F.datediff("_last", "cohort_day"))).alias("k"),
    )
    return grid.join(retained, ["cohort_day", "k"], "left").select(
        "cohort_day",
        F.col("k").cast("int").alias("k"),
        "cohort_size",
        F.coalesce("retained", F.lit(0)).cast("long").alias("retained"),
        ratio(F.coalesce("retained", F.lit(0)), "cohort_size").alias("retention"),
    )


def weekly_active_users(feed: DataFrame, first_day, last_day, window_days: int = 7) -> DataFrame:
    """Daily and rolling seven-day distinct active feed users for each day of the range.

    Each user's active days become disjoint coverage intervals (a day covers
    itself and the next six, minus what the user's previous active day already
    covers); wau is then a running sum of interval starts and ends per day.
    No user-day row is copied seven times.
    """
    calendar_start = as_date(first_day) - (window_days - 1) * DAY
    lo, hi = day_range(calendar_start, last_day)
    user_days = active_feed_user_days(feed, lo, hi)
    per_user = Window.partitionBy("user_id").orderBy("event_day")
    prev = F.lag("event_day").over(per_user)
    cover = user_days.select(
        "event_day",
        F.when(prev.isNull(), F.col("event_day"))
        .otherwise(F.greatest(F.col("event_day"), F.date_add(prev, window_days)))
        .alias("_start"),
        F.date_add("event_day", window_days).alias("_end"),
    )

    def mark(day: str, delta: int, active: int):
        return F.struct(F.col(day).alias("d"), F.lit(delta).alias("delta"), F.lit(active).alias("active"))

    # One pass: +1 where a coverage interval starts, -1 after it ends, and a count of actives per day.
    marks = (
        cover.select(F.explode(F.array(mark("_start", 1, 0), mark("_end", -1, 0), mark("event_day", 0, 1))).alias("m"))
        .groupBy(F.col("m.d").alias("d"))
        .agg(F.sum("m.delta").alias("delta"), F.sum("m.active").alias("dau"))
    )
    # The calendar has one row per day of the range, so this unpartitioned running sum is small.
    days = _days(feed.sparkSession, calendar_start, last_day)
    running = (
        days.join(marks, days["event_day"] == marks["d"], "left")
        .select("event_day", F.coalesce("delta", F.lit(0)).alias("delta"), F.coalesce("dau", F.lit(0)).alias("dau"))
        .withColumn(
            "wau",
            F.sum("delta").over(Window.orderBy("event_day").rowsBetween(Window.unboundedPreceding, 0)),
        )
    )
    return running.where(F.col("event_day") >= date_lit(first_day)).select(
        "event_day",
        F.col("dau").cast("long").alias("dau"),
        F.col("wau").cast("long").alias("wau"),
        ratio("dau", "wau").alias("stickiness"),
    )


def heavy_user_share(feed: DataFrame) -> DataFrame:
    """Per day the most active feed account (ties to the smaller id) and its share of all rows."""
    per_user = feed.groupBy(F.to_date("time").alias("event_day"), "user_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(is_like("action"), 1)).alias("likes"),
    )
    top = per_user.groupBy("event_day").agg(
        F.max(F.struct(F.col("rows"), (-F.col("user_id")).alias("neg_id"), F.col("likes"))).alias("_top"),
        F.sum("rows").alias("total_rows"),
    )
    return top.select(
        "event_day",
        (-F.col("_top.neg_id")).alias("top_user"),
        F.col("_top.rows").alias("top_rows"),
        F.col("total_rows").cast("long").alias("total_rows"),
        ratio("_top.rows", "total_rows").alias("share"),
        ratio("_top.likes", "_top.rows").alias("top_like_rate"),
    )


def user_ctr_quantiles(feed: DataFrame) -> DataFrame:
    """Median, upper quartile and 90th percentile of per-user CTR per day (users with views).

    The exact percentile keeps a map of CTR value to count, merged per task
    before the day shuffle, so a day's state grows with its distinct CTR values
    (small fractions of small counts), not with its users.  Counting per
    (day, CTR) first was measured slower: it only adds a stage.
    """
    per_user = (
        feed.where(is_feed_action("action"))
        .groupBy(F.to_date("time").alias("event_day"), "user_id")
        .agg(
            F.count(F.when(is_view("action"), 1)).alias("views"),
            F.count(F.when(is_like("action"), 1)).alias("likes"),
        )
        .where(F.col("views") > 0)
        .select("event_day", ratio("likes", "views").alias("ctr"))
    )
    q = per_user.groupBy("event_day").agg(
        F.count(F.lit(1)).alias("users"), F.percentile("ctr", [0.5, 0.75, 0.9]).alias("_q")
    )
    return q.select("event_day", "users", *[F.col("_q")[i].alias(n) for i, n in enumerate(("p50", "p75", "p90"))])


def service_overlap_daily(feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """Users per day of the feed only, the messenger only (senders) or both."""
    lo, hi = day_range(first_day, last_day)
    feed_users = active_feed_user_days(feed, lo, hi).withColumn("_feed", F.lit(True))
    senders = (
        messages.where(in_range("time", lo, hi))
        .select("user_id", F.to_date("time").alias("event_day"))
        .distinct()
        .withColumn("_mess", F.lit(True))
    )
    both = feed_users.join(senders, ["user_id", "event_day"], "full")
    return (
        both.groupBy("event_day")
        .agg(
            F.count(F.when(F.col("_feed") & F.col("_mess").isNull(), 1)).alias("feed_only"),
            F.count(F.when(F.col("_mess") & F.col("_feed").isNull(), 1)).alias("messages_only"),
            F.count(F.when(F.col("_feed") & F.col("_mess"), 1)).alias("both"),
        )
        .withColumn("total", F.col("feed_only") + F.col("messages_only") + F.col("both"))
    )


def top_receivers_daily(messages: DataFrame, first_day, last_day, top: int = 10) -> DataFrame:
    """The ``top`` receivers of each day by messages received, ties to the smaller id.

    The rank filter lets Spark keep only ``top`` rows per day in each task
    before the day shuffle (a window group limit), so no task sorts a whole day.
    """
    lo, hi = day_range(first_day, last_day)
    per_receiver = (
        messages.where(in_range("time", lo, hi) & F.col("reciever_id").isNotNull())
        .groupBy(F.to_date("time").alias("event_day"), F.col("reciever_id").alias("user_id"))
        .agg(
            F.count(F.lit(1)).alias("messages_received"),
            F.count_distinct("user_id").alias("users_received"),
        )
    )
    order = Window.partitionBy("event_day").orderBy(F.col("messages_received").desc(), F.col("user_id"))
    return (
        per_receiver.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top)
        .select("event_day", F.col("rank").cast("int").alias("rank"), "user_id", "messages_received", "users_received")
    )


def message_daily_summary(messages: DataFrame) -> DataFrame:
    """Daily messages, senders, receivers, distinct and mutual pairs, self messages and null receivers."""
    # One row per day, sender and receiver: the distinct counts never see the raw rows.
    rows = messages.groupBy("user_id", "reciever_id", F.to_date("time").alias("event_day")).agg(F.count("*").alias("n"))
    total = lambda rows_of: F.coalesce(F.sum(F.when(rows_of, F.col("n"))), F.lit(0)).cast("long")
    totals = rows.groupBy("event_day").agg(
        total(F.col("reciever_id").isNotNull()).alias("messages"),
        F.count_distinct("user_id").alias("senders"),
        F.count_distinct("reciever_id").alias("receivers"),
        total(F.col("reciever_id") == F.col("user_id")).alias("self_messages"),
        total(F.col("reciever_id").isNull()).alias("null_receivers"),
    )
    directed = (
        rows.where(F.col("reciever_id").isNotNull() & (F.col("reciever_id") != F.col("user_id")))
        .select(
            "event_day",
            F.least("user_id", "reciever_id").alias("lo_id"),
            F.greatest("user_id", "reciever_id").alias("hi_id"),
        )
    )
    pairs = (
        directed.groupBy("event_day", "lo_id", "hi_id")
        .agg(F.count(F.lit(1)).alias("directions"))
        .groupBy("event_day")
        .agg(
            F.sum("directions").alias("pairs"),
            F.count(F.when(F.col("directions") == 2, 1)).alias("mutual_pairs"),
        )
    )
    return totals.join(pairs, "event_day", "left").select(
        "event_day",
        "messages",
        "senders",
        "receivers",
        F.coalesce("pairs", F.lit(0)).cast("long").alias("pairs"),
        F.coalesce("mutual_pairs", F.lit(0)).cast("long").alias("mutual_pairs"),
        "self_messages",
        "null_receivers",
    )


def profile_conflicts(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Users whose non-null gender or age takes more than one value across both logs."""
    actors = feed.select("user_id", "gender", "age").unionByName(messages.select("user_id", "gender", "age"))
    profiles = actors.groupBy("user_id", "gender", "age").agg(F.count(F.lit(1)).alias("n"))
    return (
        profiles.groupBy("user_id")
        .agg(
            F.count_distinct("gender").alias("genders"),
            F.count_distinct("age").alias("ages"),
            F.sum("n").alias("rows"),
        )
        .where((F.col("genders") > 1) | (F.col("ages") > 1))
    )
