"""Late-day reload, threshold sweep and appended export loads, each against a plainer computation."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from pulseboard.operators import alerts, rollup
from pulseboard.plans import cleaning, etl, monitoring
from pulseboard.session import output_root
from pulseboard.sources import export_lines, tables
from tests.helpers import TABLES, assert_same_rows, duck

RUN_DATE = "2026-03-20"


def test_only_stale_days_are_replaced(spark, sf001, tmp_path):
    data = str(tmp_path)  # a folder of its own has a target table of its own
    for name in TABLES:
        os.symlink(tables.table_path(sf001, name), tables.table_path(data, name))
    got = etl.late_day_reload(spark, data, RUN_DATE)
    days = duck(data).execute(
        """
        WITH late AS (
            SELECT time, received_at FROM feed_deliveries WHERE lower(trim(action)) IN ('view', 'like')
            UNION ALL SELECT time, received_at FROM message_deliveries)
        SELECT DISTINCT time::DATE FROM late
        WHERE received_at >= TIMESTAMP '2026-03-19 11:00' AND received_at < TIMESTAMP '2026-03-20 11:00'
          AND time >= TIMESTAMP '2000-01-01' AND time < TIMESTAMP '2026-03-19'
        """
    ).fetchall()
    assert days
    feed, messages = (
        tables.read_table(spark, data, name).where("received_at < '2026-03-20 11:00'") for name in ("feed_deliveries", "message_deliveries")
    )
    expected = [tuple(r) for (day,) in days for r in rollup.dimension_rollup_days(feed, messages, day, day).select(*got.columns).collect()]
    assert_same_rows(got.collect(), expected)

    path, named = etl.target_path(spark, data), [day for (day,) in days]
    others = etl.read_target(spark, path).where(~F.col("event_date").isin(named))
    assert_same_rows(others.collect(), tables.dimension_daily(spark, data).where(~F.col("event_date").isin(named)).collect())
    assert_same_rows(etl.late_day_reload(spark, data, RUN_DATE).collect(), expected, "rerun")
    assert etl.late_day_reload(spark, data, "2020-01-01").count() == 0


def test_sweep_counts_what_each_setting_would_have_reported(spark, sf0001):
    days = ("2026-03-20", "2026-03-23")
    rows = {(r["metric"], r["a"], r["n"]): r for r in monitoring.alert_threshold_sweep(spark, sf0001, *days).collect()}
    assert len(rows) == 4 * 15 + 2 * 9
    feed, messages = tables.feed(spark, sf0001), tables.messages(spark, sf0001)
    outside = "current > up + 1e-6 OR current < low - 1e-6"
    for history, a, n in ((alerts.feed_alert_history, 3, 8), (alerts.message_alert_history, 2, 4)):
        plain = history(feed if n == 8 else messages, *days, a=float(a), n=n).groupBy("metric").agg(
            F.count("*").alias("buckets"), F.expr("count_if(current + up + low IS NOT NULL)").alias("tested"),
            F.expr(f"count_if({outside})").alias("alerts"), F.expr(f"count(DISTINCT IF({outside}, to_date(ts), NULL))").alias("alert_days"),
        )
        for r in plain.collect():
            assert tuple(rows[r["metric"], a, n][3:]) == tuple(r[1:])


def test_new_export_batches_are_added_without_rewriting_others(spark, sf0001, tmp_path):
    lines = tables.export_lines(spark, sf0001).cache()
    first = lines.agg(F.min("batch_id")).first()[0]
    data = str(tmp_path)
    table = tables.table_path(data, "action_export_lines")
    lines.where(F.col("batch_id") == first).write.parquet(table)
    assert cleaning.export_ingest(spark, data).count() == export_lines.parse_export(lines.where(F.col("batch_id") == first)).count()
    root = output_root(spark, data)
    stored = os.path.join(root, cleaning.EXPORT_FEED, "load=0")
    before = sorted(os.listdir(stored))
    lines.where(F.col("batch_id") != first).write.mode("append").parquet(table)
    for _ in range(2):  # the second run finds nothing new
        assert_same_rows(cleaning.export_ingest(spark, data).collect(), export_lines.parse_export(lines).collect())
    assert sorted(os.listdir(stored)) == before
    rejects = spark.read.parquet(os.path.join(root, cleaning.EXPORT_REJECTS)).drop("load")
    assert_same_rows(rejects.collect(), export_lines.export_rejects(lines).collect())
