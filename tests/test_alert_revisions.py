"""Revised alerts equal a replay with one run per bucket; causes equal a count of every combination."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.labels import age_band, gender_label, is_feed_action, os_label, source_label
from pulseboard.functions.timeparts import BUCKET
from pulseboard.operators import alerts
from pulseboard.plans import monitoring
from pulseboard.session import output_root
from pulseboard.sources import tables


def _result(spark, found, ts) -> dict:
    """Alert and value per metric of one run, if it is for bucket ``ts``."""
    rows = found.where(F.col("ts") == F.lit(ts.isoformat(sep=" ")).cast("timestamp")).collect()
    outside = lambda r: r["up"] is not None and r["current"] is not None and not r["low"] - 1e-6 <= r["current"] <= r["up"] + 1e-6
    return {r["metric"]: (int(outside(r)), r["current"]) for r in rows}


def test_revisions_equal_single_runs(spark, sf001):
    rows = monitoring.alert_revisions(spark, sf001, "2026-03-10", "2026-03-12")
    got = {(r["metric"], r["ts"]): tuple(r)[2:] for r in rows.collect()}
    feed, messages = (tables.read_table(spark, sf001, name).where("time >= '2026-03-09' AND time < '2026-03-13'").checkpoint() for name in monitoring.DELIVERIES)
    for ts in (dt.datetime(2026, 3, 10, 0, 0), dt.datetime(2026, 3, 10, 23, 45), dt.datetime(2026, 3, 11, 0, 15), dt.datetime(2026, 3, 12, 13, 30)):
        as_of = ts + BUCKET
        seen, full = {}, {}
        for log, check in ((feed, alerts.feed_alerts), (messages, alerts.message_alerts)):
            in_time = log.where(F.col("received_at") < F.lit(as_of.isoformat(sep=" ")).cast("timestamp"))
            seen |= _result(spark, check(in_time, as_of), ts)
            full |= _result(spark, check(log, as_of), ts)
        for metric, (alert, current) in full.items():
            before = seen.get(metric, (0, None))
            assert got[metric, ts] == pytest.approx((before[0], alert, before[1], current)), (metric, ts)
    assert all(seen is None or seen <= full for (metric, _), (*_, seen, full) in got.items() if metric != "ctr")
    revised = spark.read.parquet(os.path.join(output_root(spark, sf001), monitoring.REVISED_ALERTS))
    assert revised.count() == sum(v[0] != v[1] for v in got.values())


def test_causes_equal_all_combinations(spark, sf001):
    days = ("2026-03-24", "2026-03-27")
    got = {tuple(r)[:6]: tuple(r)[6:] for r in monitoring.alert_causes(spark, sf001, *days).collect()}
    feed = tables.feed(spark, sf001)
    fired = alerts.feed_alert_history(feed, *days).where("metric IN ('views', 'likes') AND (current > up + 1e-6 OR current < low - 1e-6)").collect()
    assert fired and {(r["metric"], r["ts"]) for r in fired} == {k[:2] for k in got}

    labels = (age_band("age"), gender_label("gender"), os_label("os"), source_label("source"))
    events = defaultdict(list)
    rows = feed.where(is_feed_action("action") & F.col("time").between("2026-03-23", "2026-03-28"))
    for time, action, *groups in rows.select("time", F.lower(F.trim("action")), *labels).collect():
        events[f"{action}s", time - (time - dt.datetime.min) % BUCKET].append(tuple(groups))
    expected = {}
    for metric, ts in {k[:2] for k in got}:
        before = max(t for _, t in events if t < ts)
        now, then = events[metric, ts], events[metric, before]
        for size in range(1, 5):
            for fixed in combinations(range(4), size):
                pick = lambda g: tuple(v if i in fixed else None for i, v in enumerate(g))
                for values in {pick(g) for g in now + then}:
                    a, b = sum(pick(g) == values for g in now), sum(pick(g) == values for g in then)
                    if 20 * (a + b) >= len(now) + len(then):
                        share = (a - b) / (len(now) - len(then)) if len(now) != len(then) else None
                        lift = a / b / (len(now) / len(then)) if b and now and then else None
                        expected[metric, ts, *values] = (before, a, b, a - b, share, lift)
    assert got.keys() == expected.keys()
    for key, (before, a, b, change, share, lift) in expected.items():
        assert got[key][:4] == (before, a, b, change) and got[key][4:] == pytest.approx((share, lift))
