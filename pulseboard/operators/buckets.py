"""15-minute and hourly activity series of the feed and the messenger.

A scheduled run looks at the closed buckets since 00:00 of the previous day;
the time range is a pair of timestamp literals, so the Parquet scan prunes row
groups by ``time`` before any row reaches Spark.  Distinct users per bucket
are exact (``count_distinct``): Spark first de-duplicates (bucket, user) pairs
map-side, so a hot account adds one pair per task, not one per event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.labels import age_band, gender_label, is_feed_action, is_like, is_view, os_label, ratio, source_label
from pulseboard.functions.timeparts import BUCKET_SECONDS, alert_window, as_timestamp, bucket_15m, hm, in_range

EPOCH = as_timestamp("1970-01-01 00:00:00")

FEED_SERIES = ("users_feed", "views", "likes", "ctr")
MESSAGE_SERIES = ("users_mess", "sent_messages")


def feed_buckets(feed: DataFrame, lo, hi, keys=(), distinct_users=None) -> DataFrame:
    """Feed users, views, likes and CTR per 15-minute bucket (and extra ``keys``) over [lo, hi).

    ``distinct_users`` replaces the exact distinct count when given (an
    aggregate over ``user_id``, e.g. an approximate one).
    """
    users = distinct_users if distinct_users is not None else F.count_distinct("user_id")
    rows = feed.where(in_range("time", lo, hi) & is_feed_action("action"))
    return (
        rows.select(*keys, bucket_15m("time").alias("ts"), "user_id", "action")
        .groupBy(*keys, "ts")
        .agg(
            users.alias("users_feed"),
            F.count(F.when(is_view("action"), 1)).alias("views"),
            F.count(F.when(is_like("action"), 1)).alias("likes"),
        )
        .withColumn("ctr", ratio("likes", "views"))
    )


def _with_labels(df: DataFrame) -> DataFrame:
    cols = [c for c in df.columns if c != "ts"]
    return df.select("ts", F.to_date("ts").alias("date"), hm("ts").alias("hm"), *cols)


def feed_15m(feed: DataFrame, as_of) -> DataFrame:
    """Closed 15-minute feed buckets since 00:00 of the day before ``as_of``."""
    lo, hi = alert_window(as_of)
    return _with_labels(feed_buckets(feed, lo, hi))


def message_buckets(messages: DataFrame, lo, hi) -> DataFrame:
    return (
        messages.where(in_range("time", lo, hi))
        .select(bucket_15m("time").alias("ts"), "user_id", "reciever_id")
        .groupBy("ts")
        .agg(
            F.count_distinct("user_id").alias("users_mess"),
            F.count("reciever_id").alias("sent_messages"),
        )
    )


def messages_15m(messages: DataFrame, as_of) -> DataFrame:
    """Closed 15-minute messenger buckets since 00:00 of the day before ``as_of``."""
    lo, hi = alert_window(as_of)
    return _with_labels(message_buckets(messages, lo, hi))


def metrics_long(series: DataFrame, metrics, keys=()) -> DataFrame:
    """One row per bucket and metric: the series shape the band checks work on."""
    ids = [*keys, "ts"] + [c for c in ("date", "hm") if c in series.columns]
    wide = series.select(*ids, *[F.col(m).cast("double").alias(m) for m in metrics])
    long = wide.unpivot(ids, list(metrics), "metric", "value")
    return long.select(*keys, "metric", *[c for c in ids if c not in keys], "value")


def feed_metrics_long(feed: DataFrame, as_of) -> DataFrame:
    return metrics_long(feed_15m(feed, as_of), FEED_SERIES)


def message_metrics_long(messages: DataFrame, as_of) -> DataFrame:
    return metrics_long(messages_15m(messages, as_of), MESSAGE_SERIES)


def feed_15m_by_segment(feed: DataFrame, from_ts, to_ts) -> DataFrame:
    """15-minute feed metrics per device and acquisition channel over [from_ts, to_ts)."""
    labelled = feed.select(
        os_label("os").alias("os"), source_label("source").alias("source"), "user_id", "time", "action"
    )
    out = feed_buckets(labelled, from_ts, to_ts, keys=("os", "source"))
    return out.select("os", "source", "ts", "users_feed", "views", "likes", "ctr")


def alert_breakdown(feed: DataFrame, as_of) -> DataFrame:
    """Views and likes of the newest closed bucket against the one before, per age, gender, device and channel.

    ``share`` is a group's part of the metric's whole change.  No rows if fewer
    than two buckets have events.
    """
    lo, hi = alert_window(as_of)
    labels = {"age": age_band("age"), "gender": gender_label("gender"), "os": os_label("os"), "source": source_label("source")}
    cells = (
        feed.where(in_range("time", lo, hi) & is_feed_action("action"))
        .select(bucket_15m("time").alias("bucket"), "action", *[label.alias(name) for name, label in labels.items()])
        .groupBy("bucket", *labels)
        .agg(F.count_if(is_view("action")).alias("views"), F.count_if(is_like("action")).alias("likes"))
    )
    newest = cells.agg(F.sort_array(F.collect_set("bucket"), asc=False).alias("buckets")).where("size(buckets) > 1")
    pair = newest.select(F.col("buckets")[0].alias("ts"), F.col("buckets")[1].alias("previous_ts"))
    pair = pair.withColumn("bucket", F.explode(F.array("ts", "previous_ts")))
    long = cells.join(F.broadcast(pair), "bucket").unpivot(
        ["ts", "previous_ts", "bucket", *labels], ["views", "likes"], "metric", "n"
    ).unpivot(["ts", "previous_ts", "bucket", "metric", "n"], list(labels), "dimension", "dimension_value")
    rows_in = lambda ts: F.sum(F.when(F.col("bucket") == F.col(ts), F.col("n")).otherwise(0))
    compared = (
        long.groupBy("metric", "dimension", "dimension_value", "ts", "previous_ts")
        .agg(rows_in("ts").alias("current"), rows_in("previous_ts").alias("previous"))
        .withColumn("change", F.col("current") - F.col("previous"))
    )
    return compared.withColumn("share", ratio("change", F.sum("change").over(Window.partitionBy("metric", "dimension"))))


def hourly_activity(feed: DataFrame, messages: DataFrame, lo, hi) -> DataFrame:
    """Feed and messenger activity per UTC hour over [lo, hi); absent measures are 0."""
    feed_h = (
        feed.where(in_range("time", lo, hi) & is_feed_action("action"))
        .groupBy(F.date_trunc("hour", "time").alias("hour"))
        .agg(
            F.count_distinct("user_id").alias("feed_users"),
            F.count(F.when(is_view("action"), 1)).alias("views"),
            F.count(F.when(is_like("action"), 1)).alias("likes"),
        )
    )
    mess_h = (
        messages.where(in_range("time", lo, hi))
        .groupBy(F.date_trunc("hour", "time").alias("hour"))
        .agg(F.count_distinct("user_id").alias("senders"), F.count("reciever_id").alias("messages"))
    )
    joined = feed_h.join(mess_h, "hour", "full")
    return joined.select(
        "hour",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("feed_users", "views", "likes", "senders", "messages")],
    )


def bucket_gaps(feed: DataFrame, messages: DataFrame, lo, hi, divisor: int = 5) -> DataFrame:
    """Buckets of [lo, hi) with no events in a log, or fewer than 1/``divisor`` of its median bucket.

    The bucket grid is generated from the range (days x 96 rows), so empty
    buckets exist to be found; counts come from one aggregation per log.
    """
    spark = feed.sparkSession
    lo_t, hi_t = as_timestamp(lo), as_timestamp(hi)
    n = int((hi_t - lo_t).total_seconds()) // BUCKET_SECONDS
    start = int((lo_t - EPOCH).total_seconds())
    # Ids 0..n-1 are the feed's buckets, n..2n-1 the messenger's.
    grid = spark.range(2 * n).select(
        F.when(F.col("id") < n, F.lit("feed")).otherwise(F.lit("messages")).alias("log"),
        F.timestamp_seconds(F.lit(start) + F.pmod(F.col("id"), F.lit(n)) * BUCKET_SECONDS).alias("ts"),
    )
    counts = (
        feed.where(in_range("time", lo, hi))
        .select(F.lit("feed").alias("log"), bucket_15m("time").alias("ts"))
        .unionByName(
            messages.where(in_range("time", lo, hi)).select(F.lit("messages").alias("log"), bucket_15m("time").alias("ts"))
        )
        .groupBy("log", "ts")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    full = grid.join(counts, ["log", "ts"], "left").select(
        "log", "ts", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )
    medians = full.groupBy("log").agg(F.percentile("rows", 0.5).alias("median"))
    return (
        full.join(F.broadcast(medians), "log")
        .where((F.col("rows") == 0) | (F.col("rows") * divisor < F.col("median")))
        .select("log", "ts", "rows", "median")
    )
