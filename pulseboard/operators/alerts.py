"""Feed and messenger alert checks: bands for a run, the newest-bucket test, and its history.

A scheduled run at ``as_of`` sees the closed buckets since 00:00 of the day
before; its feed metrics get interquartile bands (a = 4, n = 5) and its
message metrics sigma bands (a = 1, n = 2).  The alert is the newest bucket of
each metric falling outside its band.

The history answers "what would each past run have reported" for every bucket
at once.  Each bucket's run sees a series that starts at 00:00 of the previous
day and ends with that bucket, so each bucket row is copied to the two series
days it can belong to (its own date and the next), windows look only
backwards, and the row whose series day matches its own run is kept.  Series
are partitioned by (series_day, metric): at most 192 rows each, all days in
parallel, at the price of every bucket row twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.labels import os_label
from pulseboard.functions.timeparts import (
    BUCKET_SECONDS,
    DAY,
    alert_window,
    as_date,
    bucket_15m,
    date_lit,
    day_range,
    in_range,
)
from pulseboard.operators.bands import (
    ALERT_COLUMNS,
    alert_rows,
    breach,
    deviation,
    iqr_bands,
    sigma_bands,
)
from pulseboard.operators.buckets import (
    FEED_SERIES,
    MESSAGE_SERIES,
    feed_15m_by_segment,
    feed_buckets,
    feed_metrics_long,
    message_buckets,
    message_metrics_long,
    metrics_long,
)

# Band parameters of the two checks: interquartile for the feed, sigma for messages.
FEED_A, FEED_N = 4.0, 5
MESSAGE_A, MESSAGE_N = 1.0, 2

# Settings that the sweep compares, and how far outside a bound a value still counts as inside there.
FEED_WIDTHS, FEED_LENGTHS = (2, 3, 4, 5, 6), (3, 5, 8)
MESSAGE_WIDTHS, MESSAGE_LENGTHS = (1, 2, 3), (2, 4, 8)
TOUCH = 1e-6


def feed_iqr_bands(feed: DataFrame, as_of, a: float = FEED_A, n: int = FEED_N) -> DataFrame:
    return iqr_bands(feed_metrics_long(feed, as_of), a=a, n=n)


def message_sigma_bands(messages: DataFrame, as_of, a: float = MESSAGE_A, n: int = MESSAGE_N) -> DataFrame:
    return sigma_bands(message_metrics_long(messages, as_of), a=a, n=n)


def feed_alerts(feed: DataFrame, as_of, a: float = FEED_A, n: int = FEED_N) -> DataFrame:
    return alert_rows(feed_iqr_bands(feed, as_of, a, n))


def message_alerts(messages: DataFrame, as_of, a: float = MESSAGE_A, n: int = MESSAGE_N) -> DataFrame:
    return alert_rows(message_sigma_bands(messages, as_of, a, n))


def segment_alerts(feed: DataFrame, as_of, a: float = FEED_A, n: int = FEED_N) -> DataFrame:
    """Interquartile alerts per (os, source) segment and feed metric for one run."""
    lo, hi = alert_window(as_of)
    keys = ("os", "source")
    series = metrics_long(feed_15m_by_segment(feed, lo, hi), FEED_SERIES, keys=keys)
    return alert_rows(iqr_bands(series, a=a, n=n, keys=keys), keys=keys).select(
        "os", "source", *ALERT_COLUMNS
    )


def message_segment_alerts(messages: DataFrame, as_of, a: float = MESSAGE_A, n: int = MESSAGE_N) -> DataFrame:
    """Sigma-band alerts per device of the senders and message metric for one run."""
    lo, hi = alert_window(as_of)
    per_device = (
        messages.where(in_range("time", lo, hi))
        .groupBy(os_label("os").alias("os"), bucket_15m("time").alias("ts"))
        .agg(F.count_distinct("user_id").alias("users_mess"), F.count("reciever_id").alias("sent_messages"))
    )
    series = metrics_long(per_device, MESSAGE_SERIES, keys=("os",))
    return alert_rows(sigma_bands(series, a=a, n=n, keys=("os",)), keys=("os",)).select("os", *ALERT_COLUMNS)


def alert_message(alerts: DataFrame) -> DataFrame:
    """Breaching rows only, with a one-line text: metric, bucket, current value, deviation in %."""
    change = F.when(F.col("deviation").isNull(), "n/a").otherwise(F.format_string("%.2f%%", F.col("deviation") * 100))
    text = F.format_string(
        "Alert %s at %s: current %.2f, deviation %s from the previous bucket",
        F.col("metric"),
        F.date_format("ts", "yyyy-MM-dd HH:mm"),
        F.col("current"),
        change,
    )
    return alerts.where(F.col("is_alert") == 1).select(
        "metric", "ts", "current", "previous", "deviation", text.alias("message")
    )


def chart_series(bands: DataFrame) -> DataFrame:
    """Long chart data: one row per (metric, ts, series) for the value and both band edges."""
    return bands.select(
        "metric", "ts", *[F.col(c).cast("double").alias(c) for c in ("value", "up", "low")]
    ).unpivot(["metric", "ts"], ["value", "up", "low"], "series", "y")


def alert_chart_series(feed: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    return chart_series(feed_iqr_bands(feed, as_of)).unionByName(
        chart_series(message_sigma_bands(messages, as_of))
    )


# ---------------------------------------------------------------- history


def by_series_day(series: DataFrame) -> DataFrame:
    """Copy each bucket row to its own date and the next: the two runs' series it belongs to."""
    return series.withColumn(
        "series_day", F.explode(F.array(F.to_date("ts"), F.date_add(F.to_date("ts"), 1)))
    )


def own_run(df: DataFrame, first_day, last_day) -> DataFrame:
    """Keep, for each bucket, the copy in the series of the run just after it closed."""
    run_day = F.to_date(F.col("ts") + F.expr(f"INTERVAL {BUCKET_SECONDS} SECONDS"))
    day = F.to_date("ts")
    return df.where(
        (F.col("series_day") == run_day) & (day >= date_lit(first_day)) & (day <= date_lit(last_day))
    )


def history_range(first_day, last_day):
    lo, hi = day_range(as_date(first_day) - DAY, last_day)
    return lo, hi


def _history_alerts(bands: DataFrame, first_day, last_day) -> DataFrame:
    keys = ("series_day",)
    w = Window.partitionBy(*keys, "metric").orderBy("ts")
    rows = bands.withColumn("previous", F.lag("value").over(w))
    return own_run(rows, first_day, last_day).select(
        "metric",
        "ts",
        breach().cast("int").alias("is_alert"),
        F.col("value").alias("current"),
        "previous",
        deviation("value", "previous").alias("deviation"),
        "up",
        "low",
    )


def feed_alert_history_from_buckets(
    bucket_rows: DataFrame, first_day, last_day, a: float = FEED_A, n: int = FEED_N
) -> DataFrame:
    """Alert history over a table of 15-minute feed buckets (ts, users_feed, views, likes, ctr).

    Buckets of first_day - 1 must be present too: they are the start of the
    first day's series.
    """
    series = by_series_day(metrics_long(bucket_rows, FEED_SERIES))
    bands = iqr_bands(series, a=a, n=n, keys=("series_day",), centred=False)
    return _history_alerts(bands, first_day, last_day)


def feed_alert_history(feed: DataFrame, first_day, last_day, a: float = FEED_A, n: int = FEED_N) -> DataFrame:
    """For every feed bucket of first_day..last_day: the alert row of the run just after it closed."""
    lo, hi = history_range(first_day, last_day)
    return feed_alert_history_from_buckets(feed_buckets(feed, lo, hi), first_day, last_day, a, n)


def message_alert_history(
    messages: DataFrame, first_day, last_day, a: float = MESSAGE_A, n: int = MESSAGE_N
) -> DataFrame:
    """For every message bucket of first_day..last_day: the alert row of the run just after it closed."""
    lo, hi = history_range(first_day, last_day)
    return message_alert_history_from_buckets(message_buckets(messages, lo, hi), first_day, last_day, a, n)


def message_alert_history_from_buckets(
    bucket_rows: DataFrame, first_day, last_day, a: float = MESSAGE_A, n: int = MESSAGE_N
) -> DataFrame:
    """Alert history over a table of 15-minute message buckets, those of first_day - 1 included.

    A run's standard deviation covers its own series only: all rows before
    the bucket since 00:00 of the previous day.
    """
    series = by_series_day(metrics_long(bucket_rows, MESSAGE_SERIES))
    w = Window.partitionBy("series_day", "metric").orderBy("ts")
    previous_n = w.rowsBetween(-n, -1)
    rolling = F.when(F.count("value").over(previous_n) == n, F.avg("value").over(previous_n))
    std = F.stddev_samp("value").over(w.rowsBetween(Window.unboundedPreceding, -1))
    step = series.select("series_day", "metric", "ts", "value", rolling.alias("rolling"), std.alias("_std"))
    smooth = w.rowsBetween(-(n // 2), 0)
    bands = step.select(
        "series_day",
        "metric",
        "ts",
        "value",
        (F.avg("rolling").over(smooth) + F.lit(a) * F.col("_std")).alias("up"),
        (F.avg("rolling").over(smooth) - F.lit(a) * F.col("_std")).alias("low"),
    )
    return _history_alerts(bands, first_day, last_day)


# ---------------------------------------------------------------- choice of settings


def _fired(history: DataFrame, widths, n: int, upper, lower, per_width) -> DataFrame:
    """Counts per metric and band width, from the history of one width: bands are linear in it."""
    a = F.col("a")
    rows = history.withColumn("a", F.explode(F.array(*[F.lit(w) for w in widths]))).select(
        "metric", "a", "ts", "current", (upper + a * per_width).alias("up"), (lower - a * per_width).alias("low")
    )
    alert = (F.col("current") > F.col("up") + TOUCH) | (F.col("current") < F.col("low") - TOUCH)
    known = F.col("current").isNotNull() & F.col("up").isNotNull() & F.col("low").isNotNull()
    return rows.groupBy("metric", "a").agg(
        F.count(F.lit(1)).alias("buckets"), F.count_if(known).alias("tested"), F.count_if(alert).alias("alerts"),
        F.count_distinct(F.when(alert, F.to_date("ts"))).alias("alert_days"),
    ).select("metric", "a", F.lit(n).alias("n"), "buckets", "tested", "alerts", "alert_days")


def threshold_sweep(feed: DataFrame, messages: DataFrame, first_day, last_day) -> DataFrame:
    """How often each metric's check would have fired in first_day..last_day, for each setting of its bands.

    A window length needs one pass over the buckets, whatever the number of band widths.
    """
    up, low, parts = F.col("up"), F.col("low"), []
    for n in FEED_LENGTHS:
        quartiles = feed_alert_history(feed, first_day, last_day, a=0.0, n=n)
        parts.append(_fired(quartiles, FEED_WIDTHS, n, up, low, up - low))
    for n in MESSAGE_LENGTHS:
        one = message_alert_history(messages, first_day, last_day, a=1.0, n=n)
        parts.append(_fired(one, MESSAGE_WIDTHS, n, (up + low) / 2, (up + low) / 2, (up - low) / 2))
    return reduce(DataFrame.unionByName, parts)
