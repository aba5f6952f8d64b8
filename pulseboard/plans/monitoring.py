"""Scheduled activity checks: 15-minute series, bands, alerts, alert jobs and their history.

``as_of`` is the moment a check runs; without it the check runs just after the
newest bucket in the logs closed.  Day ranges default to every day of the logs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.timeparts import as_timestamp, day_range
from pulseboard.operators import alert_causes as causes
from pulseboard.operators import alert_revisions as revisions
from pulseboard.operators import alerts, approx, arrival, bands, buckets
from pulseboard.plans.defaults import LOGS, log_span
from pulseboard.session import checkpoint_dir, configure, output_root
from pulseboard.sources import sinks, tables

ALERT_SINK = "alerts"
ALERT_CHARTS = "alert_charts"
CHART_SERIES = "alert_chart_series"
REVISIONS = "alert_revisions"
REVISED_ALERTS = "revised_alerts"
DELIVERIES = ("feed_deliveries", "message_deliveries")


def _inputs(spark: SparkSession, data_dir: str):
    configure(spark)
    return tables.feed(spark, data_dir), tables.messages(spark, data_dir)


def _deliveries(spark: SparkSession, data_dir: str):
    configure(spark)
    return tuple(tables.read_table(spark, data_dir, name) for name in DELIVERIES)


def _as_of(spark, data_dir, as_of):
    return as_timestamp(as_of) if as_of is not None else log_span(spark, data_dir).as_of


def _run_of(as_of) -> dict[str, str]:
    return {"as_of": as_timestamp(as_of).strftime("%Y%m%dT%H%M")}


def _days(spark, data_dir, first_day, last_day, logs=LOGS):
    if first_day is None or last_day is None:
        span = log_span(spark, data_dir, logs)
        return first_day or span.first_day, last_day or span.last_day
    return first_day, last_day


def feed_15m(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed, _ = _inputs(spark, data_dir)
    return buckets.feed_15m(feed, _as_of(spark, data_dir, as_of))


def messages_15m(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    _, messages = _inputs(spark, data_dir)
    return buckets.messages_15m(messages, _as_of(spark, data_dir, as_of))


def feed_metrics_long(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed, _ = _inputs(spark, data_dir)
    return buckets.feed_metrics_long(feed, _as_of(spark, data_dir, as_of))


def message_metrics_long(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    _, messages = _inputs(spark, data_dir)
    return buckets.message_metrics_long(messages, _as_of(spark, data_dir, as_of))


def feed_iqr_bands(spark: SparkSession, data_dir: str, as_of=None, a: float = alerts.FEED_A, n: int = alerts.FEED_N) -> DataFrame:
    feed, _ = _inputs(spark, data_dir)
    return alerts.feed_iqr_bands(feed, _as_of(spark, data_dir, as_of), a, n)


def message_sigma_bands(
    spark: SparkSession, data_dir: str, as_of=None, a: float = alerts.MESSAGE_A, n: int = alerts.MESSAGE_N
) -> DataFrame:
    _, messages = _inputs(spark, data_dir)
    return alerts.message_sigma_bands(messages, _as_of(spark, data_dir, as_of), a, n)


def feed_alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed, _ = _inputs(spark, data_dir)
    return alerts.feed_alerts(feed, _as_of(spark, data_dir, as_of))


def message_alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    _, messages = _inputs(spark, data_dir)
    return alerts.message_alerts(messages, _as_of(spark, data_dir, as_of))


def alert_chart_series(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Write the chart data of all metrics for one check time; return it as written."""
    feed, messages = _inputs(spark, data_dir)
    as_of = _as_of(spark, data_dir, as_of)
    path, run = os.path.join(output_root(spark, data_dir), CHART_SERIES), _run_of(as_of)
    sinks.replace_partition(alerts.alert_chart_series(feed, messages, as_of), path, **run)
    return spark.read.parquet(sinks.partition_path(path, **run))


def alert_breakdown(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed, _ = _inputs(spark, data_dir)
    return buckets.alert_breakdown(feed, _as_of(spark, data_dir, as_of))


def segment_alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed, _ = _inputs(spark, data_dir)
    return alerts.segment_alerts(feed, _as_of(spark, data_dir, as_of))


def message_segment_alerts(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    _, messages = _inputs(spark, data_dir)
    return alerts.message_segment_alerts(messages, _as_of(spark, data_dir, as_of))


def feed_15m_by_segment(spark: SparkSession, data_dir: str, from_ts=None, to_ts=None) -> DataFrame:
    """Segment series over [from_ts, to_ts); by default every day of the logs."""
    feed, _ = _inputs(spark, data_dir)
    if from_ts is None or to_ts is None:
        lo, hi = day_range(*_days(spark, data_dir, None, None))
        from_ts, to_ts = from_ts or lo, to_ts or hi
    return buckets.feed_15m_by_segment(feed, from_ts, to_ts)


def hourly_activity(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    feed, messages = _inputs(spark, data_dir)
    lo, hi = day_range(*_days(spark, data_dir, first_day, last_day))
    return buckets.hourly_activity(feed, messages, lo, hi)


def bucket_gaps(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    feed, messages = _inputs(spark, data_dir)
    lo, hi = day_range(*_days(spark, data_dir, first_day, last_day))
    return buckets.bucket_gaps(feed, messages, lo, hi)


def feed_alert_history(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    feed, _ = _inputs(spark, data_dir)
    return alerts.feed_alert_history(feed, *_days(spark, data_dir, first_day, last_day))


def message_alert_history(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    _, messages = _inputs(spark, data_dir)
    return alerts.message_alert_history(messages, *_days(spark, data_dir, first_day, last_day))


def alert_threshold_sweep(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    feed, messages = _inputs(spark, data_dir)
    return alerts.threshold_sweep(feed, messages, *_days(spark, data_dir, first_day, last_day))


# ------------------------------------------------------------------ alert jobs


def _deliver(spark: SparkSession, data_dir: str, check: str, band_rows: DataFrame, as_of) -> DataFrame:
    """Write breaching metrics and their chart data for one run.

    Without a breach nothing is written, but an alert that an earlier run of the
    same check time has left is cleared.

    The run's bands are checkpointed once (a few hundred rows), so the alert
    test and the chart data read the same values without recomputing them.
    """
    checkpoint_dir(spark)
    band_rows = band_rows.checkpoint()
    breaching = alerts.alert_message(bands.alert_rows(band_rows)).checkpoint()
    run = {"check": check} | _run_of(as_of)
    root = output_root(spark, data_dir)
    if breaching.isEmpty() and not sinks.table_exists(spark, sinks.partition_path(os.path.join(root, ALERT_SINK), **run)):
        return breaching
    sinks.replace_partition(breaching, os.path.join(root, ALERT_SINK), **run)
    charts = alerts.chart_series(band_rows).join(breaching.select("metric"), "metric", "left_semi")
    sinks.replace_partition(charts, os.path.join(root, ALERT_CHARTS), **run)
    return breaching


def feed_alert_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Scheduled feed check: alert rows (with text) for each metric whose newest bucket is out of band."""
    feed, _ = _inputs(spark, data_dir)
    as_of = _as_of(spark, data_dir, as_of)
    return _deliver(spark, data_dir, "feed", alerts.feed_iqr_bands(feed, as_of), as_of)


def message_alert_job(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    """Scheduled messenger check: alert rows for each metric whose newest bucket is out of its sigma band."""
    _, messages = _inputs(spark, data_dir)
    as_of = _as_of(spark, data_dir, as_of)
    return _deliver(spark, data_dir, "messages", alerts.message_sigma_bands(messages, as_of), as_of)



def approx_feed_15m(spark: SparkSession, data_dir: str, as_of=None) -> DataFrame:
    feed, _ = _inputs(spark, data_dir)
    return approx.approx_feed_15m(feed, _as_of(spark, data_dir, as_of))


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return arrival.late_arrival_report(*_deliveries(spark, data_dir))


def alert_revisions(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Write what each check saw beside what all deliveries give, and a list of the alerts that differ; return the former."""
    days = _days(spark, data_dir, first_day, last_day, DELIVERIES)
    root = output_root(spark, data_dir)
    sinks.overwrite(revisions.alert_revisions(*_deliveries(spark, data_dir), *days), os.path.join(root, REVISIONS))
    rows = sinks.read_table(spark, os.path.join(root, REVISIONS))
    kind = F.when(F.col("alert_full") == 1, "missed").otherwise("false alarm")
    sinks.overwrite(rows.where("alert_seen != alert_full").withColumn("revision", kind), os.path.join(root, REVISED_ALERTS))
    return rows


def alert_causes(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    """The combinations of age, gender, device and channel behind each alert on views or likes."""
    feed, _ = _inputs(spark, data_dir)
    days = _days(spark, data_dir, first_day, last_day)
    checkpoint_dir(spark)
    return causes.alert_causes(causes.bucket_groups(feed, *days).checkpoint(), *days)
