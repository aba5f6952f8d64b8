"""The scheduled alert jobs deliver exactly the breaches the alert history records.

For a few buckets with breaches (and one without), each job is run just after
the bucket closed; its delivered rows, the stored alert partition and the
stored chart data are checked against the history, and a rerun of the same
check must leave the same rows, not twice as many.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.labels import os_label
from pulseboard.functions.timeparts import BUCKET
from pulseboard.operators import alerts
from pulseboard.plans import monitoring
from pulseboard.session import output_root
from pulseboard.sources import tables

FIRST, LAST = dt.date(2026, 3, 10), dt.date(2026, 3, 11)


def _stored(spark, data_dir, folder, check, ts):
    path = os.path.join(output_root(spark, data_dir), folder)
    run = (ts + BUCKET).strftime("%Y%m%dT%H%M")
    rows = spark.read.parquet(path).where((F.col("check") == check) & (F.col("as_of") == run))
    return rows.drop("check", "as_of").collect()


@pytest.mark.parametrize("check", ["feed", "messages"])
def test_job_delivers_the_breaches_of_its_bucket(spark, sf0001, check):
    if check == "feed":
        history = alerts.feed_alert_history(tables.feed(spark, sf0001), FIRST, LAST).collect()
        job = monitoring.feed_alert_job
    else:
        history = alerts.message_alert_history(tables.messages(spark, sf0001), FIRST, LAST).collect()
        job = monitoring.message_alert_job

    breached = sorted({r["ts"] for r in history if r["is_alert"] == 1})
    quiet = sorted({r["ts"] for r in history} - set(breached))
    assert breached and quiet
    picks = breached[:2] + breached[-1:] + quiet[-1:]

    for ts in picks:
        expected = {r["metric"]: r for r in history if r["ts"] == ts and r["is_alert"] == 1}
        for _ in range(2):
            delivered = job(spark, sf0001, ts + BUCKET).collect()
        assert {r["metric"] for r in delivered} == set(expected), ts
        for row in delivered:
            want = expected[row["metric"]]
            assert row["ts"] == ts
            assert row["current"] == pytest.approx(want["current"], rel=1e-9)
            if want["previous"] is None:
                assert row["previous"] is None
            else:
                assert row["previous"] == pytest.approx(want["previous"], rel=1e-9)
            assert row["message"].startswith(f"Alert {row['metric']} at {ts:%Y-%m-%d %H:%M}: current ")
        if not expected:
            continue

        stored = _stored(spark, sf0001, monitoring.ALERT_SINK, check, ts)
        assert sorted((r["metric"], r["message"]) for r in stored) == sorted(
            (r["metric"], r["message"]) for r in delivered
        )
        charts = _stored(spark, sf0001, monitoring.ALERT_CHARTS, check, ts)
        assert {r["metric"] for r in charts} == set(expected)
        assert {r["series"] for r in charts} == {"value", "up", "low"}
        keys = [(r["metric"], r["ts"], r["series"]) for r in charts]
        assert len(keys) == len(set(keys))
        newest = {r["metric"]: r["y"] for r in charts if r["ts"] == ts and r["series"] == "value"}
        for metric, want in expected.items():
            assert newest[metric] == pytest.approx(float(want["current"]), rel=1e-9)


def test_segment_alerts_equal_the_check_of_each_device_alone(spark, sf0001):
    messages = tables.messages(spark, sf0001)
    got = {(r["os"], r["metric"]): r[1:] for r in alerts.message_segment_alerts(messages, "2026-03-11 12:00").collect()}
    assert {os for os, _ in got} >= {"Android", "iOS"}
    for device in {os for os, _ in got}:
        alone = alerts.message_alerts(messages.where(os_label("os") == device), "2026-03-11 12:00").collect()
        assert {r["metric"]: tuple(r) for r in alone} == {m: tuple(r) for (os, m), r in got.items() if os == device}
