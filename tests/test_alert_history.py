"""The alert history equals re-running the live check just after each bucket closed."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.timeparts import BUCKET
from pulseboard.operators import alerts
from pulseboard.sources import tables

FIRST, LAST = dt.date(2026, 3, 10), dt.date(2026, 3, 11)


def _pick(rows):
    """Buckets right after midnight (short series), mid-day, and the day's last bucket."""
    ts = sorted({r["ts"] for r in rows})
    return ts[:6] + ts[len(ts) // 2 : len(ts) // 2 + 2] + ts[-2:]


def _as_dict(rows):
    return {(r["metric"], r["ts"]): r for r in rows}


def _same(a, b):
    for col in ("is_alert", "current", "previous", "deviation", "up", "low"):
        x, y = a[col], b[col]
        if x is None or y is None:
            assert x is None and y is None, (col, a, b)
        else:
            assert x == pytest.approx(y, rel=1e-9, abs=1e-9), (col, a, b)


@pytest.mark.parametrize("check", ["feed", "messages"])
def test_history_equals_reruns(spark, sf0001, check):
    if check == "feed":
        log = tables.feed(spark, sf0001)
        history = alerts.feed_alert_history(log, FIRST, LAST).collect()
        live = alerts.feed_alerts
    else:
        log = tables.messages(spark, sf0001)
        history = alerts.message_alert_history(log, FIRST, LAST).collect()
        live = alerts.message_alerts
    by_key = _as_dict(history)
    assert {r["ts"].date() for r in history} == {FIRST, LAST}
    for ts in _pick(history):
        rerun = live(log, ts + BUCKET).where(F.col("ts") == F.lit(ts.isoformat(sep=" ")).cast("timestamp")).collect()
        assert rerun, ts
        for row in rerun:
            _same(by_key[(row["metric"], row["ts"])], row)
