"""Estimated distinct-user counts against exact counts.

The sketches have no exact result to compare with, so each estimate is held
to the exact count (DuckDB brute force over the same rows) within a bound of
several standard errors; the exact columns next to it must match exactly.
On a handful of users the sketches are exact, which the small tables check.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import Row

from pulseboard.operators import approx
from pulseboard.plans import monitoring

# HyperLogLog++ asked for 1% and the 2^14-register day sketch (about 0.8%):
# five standard errors, plus one user of slack for tiny counts.
REL_BOUND = 0.02


def _close(estimate, exact):
    return abs(estimate - exact) <= REL_BOUND * exact + 1


def _by(rows, key):
    return {r[key]: r for r in rows}


def test_approx_feed_15m_matches_exact_series(spark, sf001):
    est = _by(monitoring.approx_feed_15m(spark, sf001).collect(), "ts")
    exact = _by(monitoring.feed_15m(spark, sf001).collect(), "ts")
    assert est.keys() == exact.keys() and est
    for ts, e in exact.items():
        a = est[ts]
        assert (a["views"], a["likes"]) == (e["views"], e["likes"]), ts
        assert a["ctr"] == pytest.approx(e["ctr"], rel=1e-12, abs=1e-12), ts
        assert _close(a["users_feed"], e["users_feed"]), (ts, a["users_feed"], e["users_feed"])


def _feed_rows(spark, rows):
    schema = "user_id long, time timestamp, action string"
    return spark.createDataFrame([Row(user_id=u, time=t, action=a) for u, t, a in rows], schema)


def test_sketches_are_exact_on_a_few_users(spark):
    t = dt.datetime
    # Made-up feed rows: repeated rows, padded and upper-case actions, an action
    # that is not feed activity, and a day with no events inside the week.
    feed = _feed_rows(
        spark,
        [
            (1, t(2024, 3, 1, 10, 1), "view"),
            (1, t(2024, 3, 1, 10, 1), "view"),
            (2, t(2024, 3, 1, 10, 7), " Like "),
            (3, t(2024, 3, 1, 10, 14), "share"),
            (2, t(2024, 3, 3, 8, 0), "VIEW"),
            (4, t(2024, 3, 3, 8, 5), "like"),
            (5, t(2024, 3, 8, 23, 59), "view"),
        ],
    )
    weekly = {r["event_day"]: r for r in approx.approx_weekly_active_users(feed, "2024-03-01", "2024-03-08").collect()}
    expected = {
        dt.date(2024, 3, 1): (2, 2),
        dt.date(2024, 3, 2): (0, 2),
        dt.date(2024, 3, 3): (2, 3),
        dt.date(2024, 3, 7): (0, 3),
        dt.date(2024, 3, 8): (1, 3),
    }
    assert len(weekly) == 8
    for d, (dau, wau) in expected.items():
        assert (weekly[d]["dau"], weekly[d]["wau"]) == (dau, wau), d
    assert weekly[dt.date(2024, 3, 2)]["stickiness"] == 0.0

    buckets = approx.approx_feed_15m(feed, t(2024, 3, 1, 10, 30)).collect()
    assert [(r["ts"], r["users_feed"], r["views"], r["likes"]) for r in buckets] == [
        (t(2024, 3, 1, 10, 0), 2, 2, 1),
    ]
