"""Morning feed report and its splits by channel and device."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pulseboard.functions.timeparts import as_date
from pulseboard.operators import report
from pulseboard.plans.defaults import log_span
from pulseboard.session import checkpoint_dir, configure, output_root
from pulseboard.sources import sinks, tables

REPORT_MESSAGES = "report_messages"
REPORT_CHARTS = "report_charts"


def _feed(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tables.feed(spark, data_dir)


def _run_date(spark, data_dir, run_date):
    return as_date(run_date) if run_date is not None else log_span(spark, data_dir).run_date


def _days(spark, data_dir, first_day, last_day):
    if first_day is None or last_day is None:
        span = log_span(spark, data_dir)
        return first_day or span.first_day, last_day or span.last_day
    return first_day, last_day


def daily_report(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    return report.daily_report(_feed(spark, data_dir), _run_date(spark, data_dir, run_date))


def report_message(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    run_date = _run_date(spark, data_dir, run_date)
    return report.report_message(report.daily_report(_feed(spark, data_dir), run_date), run_date)


def report_chart_series(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    run_date = _run_date(spark, data_dir, run_date)
    return report.report_chart_series(report.daily_report(_feed(spark, data_dir), run_date))


def daily_report_job(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Build the seven-day report once, then write its text row and chart data for this run date.

    Both outputs replace the run date's partition, so a rerun replaces what it delivered.
    """
    run_date = _run_date(spark, data_dir, run_date)
    checkpoint_dir(spark)
    seven_days = report.daily_report(_feed(spark, data_dir), run_date).checkpoint()
    root = output_root(spark, data_dir)
    run = {"run_date": run_date.isoformat()}
    sinks.replace_partition(report.report_message(seven_days, run_date), os.path.join(root, REPORT_MESSAGES), **run)
    sinks.replace_partition(report.report_chart_series(seven_days), os.path.join(root, REPORT_CHARTS), **run)
    return seven_days


def feed_user_source_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return report.feed_user_source_day(_feed(spark, data_dir))


def daily_report_by_source(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return report.daily_report_by_source(_feed(spark, data_dir), *_days(spark, data_dir, first_day, last_day))


def daily_report_by_os(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    return report.daily_report_by_os(_feed(spark, data_dir), *_days(spark, data_dir, first_day, last_day))
