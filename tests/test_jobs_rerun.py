"""Jobs that write tables leave the same table when rerun or restarted."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from collections import Counter

from pyspark.sql import functions as F

from pulseboard.operators import alerts, rollup
from pulseboard.operators.alerts import alert_message
from pulseboard.plans import etl, monitoring, reporting, target_views
from pulseboard.session import output_root
from pulseboard.sources import tables
from tests.helpers import assert_same_rows


def _copy_data(src: str, dst: str) -> str:
    os.makedirs(dst, exist_ok=True)
    for name in tables.SCHEMAS:
        shutil.copy(tables.table_path(src, name), tables.table_path(dst, name))
    return dst


def test_daily_load_replaces_only_its_day_and_is_idempotent(spark, sf0001, tmp_path):
    data = _copy_data(sf0001, str(tmp_path / "data"))
    before = etl.read_target(spark, etl.ensure_target(spark, data)).collect()
    first = etl.daily_dimension_load(spark, data, "2026-03-27").collect()
    table_once = etl.read_target(spark, etl.target_path(spark, data)).collect()
    second = etl.daily_dimension_load(spark, data, "2026-03-27").collect()
    table_twice = etl.read_target(spark, etl.target_path(spark, data)).collect()
    assert_same_rows(first, second)
    assert_same_rows(table_once, table_twice)
    day = dt.date(2026, 3, 26)
    expected = rollup.dimension_rollup(tables.feed(spark, data), tables.messages(spark, data), "2026-03-27")
    assert_same_rows(first, expected.collect())
    assert_same_rows([r for r in table_twice if r["event_date"] != day], [r for r in before if r["event_date"] != day])


def test_day_without_events_leaves_no_rows(spark, sf0001, tmp_path):
    data = _copy_data(sf0001, str(tmp_path / "data"))
    assert etl.daily_dimension_load(spark, data, "2026-01-10").count() == 0
    target = etl.read_target(spark, etl.target_path(spark, data))
    assert target.where(F.col("event_date") == F.lit("2026-01-09").cast("date")).count() == 0


def test_backfill_resumes_after_a_stop(spark, sf0001, tmp_path):
    whole = _copy_data(sf0001, str(tmp_path / "whole"))
    one_run = etl.etl_backfill(spark, whole, "2026-03-01", "2026-03-12").collect()
    stopped = _copy_data(sf0001, str(tmp_path / "stopped"))
    etl.etl_backfill(spark, stopped, "2026-03-01", "2026-03-04")
    resumed = etl.etl_backfill(spark, stopped, "2026-03-01", "2026-03-12").collect()
    assert_same_rows(one_run, resumed)
    feed, messages = tables.feed(spark, whole), tables.messages(spark, whole)
    expected = rollup.dimension_rollup_days(feed, messages, "2026-03-01", "2026-03-12").collect()
    assert_same_rows(one_run, expected)
    progress = spark.read.parquet(os.path.join(os.path.dirname(etl.target_path(spark, stopped)), etl.BACKFILL_PROGRESS))
    assert progress.count() == progress.distinct().count() == 12


def test_target_is_cleaned_in_place(spark, sf0001, tmp_path):
    data = _copy_data(sf0001, str(tmp_path / "data"))
    before = etl.read_target(spark, etl.ensure_target(spark, data)).count()
    found = target_views.target_history_dedup(spark, data).collect()
    after = etl.read_target(spark, etl.target_path(spark, data)).collect()
    assert len(after) < before
    once = [r for r in found if not r["conflict"]]
    keys = Counter((r["event_date"], r["dimension"], r["dimension_value"]) for r in after)
    assert all(keys[r["event_date"], r["dimension"], r["dimension_value"]] == 1 for r in once)
    assert set(keys) == {(r["event_date"], r["dimension"], r["dimension_value"]) for r in found}


def test_morning_report_is_delivered(spark, sf0001, tmp_path):
    data = _copy_data(sf0001, str(tmp_path / "data"))
    root = output_root(spark, data)
    for run_date, known in (("2026-03-27", True), ("2027-01-01", False)):
        rows = reporting.daily_report_job(spark, data, run_date).collect()
        text = spark.read.parquet(os.path.join(root, reporting.REPORT_MESSAGES, f"run_date={run_date}")).collect()
        charts = spark.read.parquet(os.path.join(root, reporting.REPORT_CHARTS, f"run_date={run_date}"))
        assert len(rows) == 7 and len(text) == 1 and charts.count() == 28
        assert ("CTR: n/a" in text[0]["message"]) != known


def test_alert_text_without_a_previous_value(spark):
    row = spark.sql("SELECT 'views' AS metric, timestamp'2026-03-02 00:00:00' AS ts, 5D AS current, 0D AS previous, CAST(NULL AS double) AS deviation, 1 AS is_alert")
    assert "deviation n/a from" in alert_message(row).first()["message"]


def test_charts_are_stored_and_old_alerts_cleared(spark, sf0001, tmp_path):
    data = _copy_data(sf0001, str(tmp_path / "data"))
    rows = monitoring.alert_chart_series(spark, data, "2026-03-26 12:50+03:00")
    stored = spark.read.parquet(os.path.join(output_root(spark, data), monitoring.CHART_SERIES, "as_of=20260326T0950"))
    assert rows.count() == stored.count() > 0
    bands = alerts.feed_iqr_bands(tables.feed(spark, data), "2026-03-26 09:50").withColumns({"low": F.lit(1e9), "up": F.lit(2e9)})
    assert monitoring._deliver(spark, data, "feed", bands, "2026-03-26 09:50").count() > 0
    calm = bands.withColumns({"low": F.lit(-1e9), "up": F.lit(1e9)})
    assert monitoring._deliver(spark, data, "feed", calm, "2026-03-26 09:50").count() == 0
    assert spark.read.parquet(os.path.join(output_root(spark, data), monitoring.ALERT_SINK)).count() == 0
