"""The nightly load's user-day views, merge and per-dimension totals on a small hand-built day.

The rows are made up for the test: bucket edges (09:14:59 / 09:15:00), age
edges 17/18/34/35, a null os, a receiver-only user, a sender with two devices,
a bucket with likes but no views, and rows on the days before and after.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pulseboard.operators import buckets, report, rollup, user_day
from pulseboard.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, METRICS

RUN_DATE = "2024-01-31"
T = dt.datetime.fromisoformat

FEED_ROWS = [
    (1, T("2024-01-30 09:00:00"), "view", 1, 17, "iOS", "ads"),
    (1, T("2024-01-30 09:05:00"), "view", 1, 17, "iOS", "ads"),
    (1, T("2024-01-30 09:05:30"), "like", 1, 17, "iOS", "ads"),
    (2, T("2024-01-30 09:14:59"), "view", 0, 18, "Android", "organic"),
    (2, T("2024-01-30 09:15:00"), "like", 0, 18, "Android", "organic"),
    (3, T("2024-01-30 23:59:59"), "like", 0, 35, "Android", "organic"),
    (4, T("2024-01-30 10:00:00"), "view", 1, 34, None, "ads"),
    (1, T("2024-01-29 12:00:00"), "view", 1, 17, "iOS", "ads"),
    (1, T("2024-01-31 00:00:00"), "view", 1, 17, "iOS", "ads"),
]

MESSAGE_ROWS = [
    (1, 2, T("2024-01-30 09:01:00"), 1, 17, "iOS"),
    (1, 2, T("2024-01-30 09:02:00"), 1, 17, "iOS"),
    (1, 5, T("2024-01-30 09:03:00"), 1, 17, "Android"),
    (2, 1, T("2024-01-30 09:04:00"), 0, 18, "Android"),
    (4, 6, T("2024-01-30 09:06:00"), 1, 34, None),
    (6, 1, T("2024-01-30 09:20:00"), 0, 40, "iOS"),
]


@pytest.fixture(scope="module")
def logs(spark):
    return spark.createDataFrame(FEED_ROWS, FEED_SCHEMA), spark.createDataFrame(MESSAGE_ROWS, MESSAGE_SCHEMA)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_message_user_day_literal_join(logs):
    _, messages = logs
    got = _rows(
        user_day.message_user_day(messages, RUN_DATE),
        ["user_id", "gender_label", "age_band", "os", "users_sent", "messages_sent", "users_received", "messages_received"],
    )
    assert got == [
        (1, "male", "0 - 18", "Android", 1, 1, 2, 2),
        (1, "male", "0 - 18", "iOS", 1, 2, 2, 2),
        (2, "female", "18-35", "Android", 1, 1, 1, 2),
        (4, "male", "18-35", "unknown", 1, 1, 0, 0),
        (6, "female", "35+", "iOS", 1, 1, 1, 1),
    ]


def test_user_day_cube(logs):
    feed, messages = logs
    cube = rollup.user_day_cube(feed, messages, RUN_DATE)
    got = _rows(cube, ["user_id", "gender_label", "age_band", "os", *METRICS])
    assert got == [
        (1, "male", "0 - 18", "Android", 0, 0, 2, 1, 2, 1),
        (1, "male", "0 - 18", "iOS", 2, 1, 2, 2, 2, 1),
        (2, "female", "18-35", "Android", 1, 1, 2, 1, 1, 1),
        (3, "female", "35+", "Android", 0, 1, 0, 0, 0, 0),
        (4, "male", "18-35", "unknown", 1, 0, 0, 1, 0, 1),
        (6, "female", "35+", "iOS", 0, 0, 1, 1, 1, 1),
    ]
    assert cube.where(F.col("event_date") != F.lit("2024-01-30").cast("date")).count() == 0


def test_dimension_rollup(logs):
    feed, messages = logs
    got = _rows(rollup.dimension_rollup(feed, messages, RUN_DATE), ["dimension", "dimension_value", *METRICS])
    assert got == [
        ("age", "0 - 18", 2, 1, 4, 3, 4, 2),
        ("age", "18-35", 2, 1, 2, 2, 1, 2),
        ("age", "35+", 0, 1, 1, 1, 1, 1),
        ("gender", "female", 1, 2, 3, 2, 2, 2),
        ("gender", "male", 3, 1, 4, 4, 4, 3),
        ("os", "Android", 1, 2, 4, 2, 3, 2),
        ("os", "iOS", 2, 1, 3, 3, 3, 2),
        ("os", "unknown", 1, 0, 0, 1, 0, 1),
    ]


def _totals(df):
    return {
        (r["dimension"], m): r[m]
        for r in df.groupBy("dimension").agg(*[F.sum(m).alias(m) for m in METRICS]).collect()
        for m in METRICS
    }


def test_every_dimension_carries_the_same_totals(logs):
    feed, messages = logs
    for df in (rollup.dimension_rollup(feed, messages, RUN_DATE), rollup.dimension_rollup_full(feed, messages, RUN_DATE)):
        totals = _totals(df)
        for m in METRICS:
            assert totals[("age", m)] == totals[("gender", m)] == totals[("os", m)]


def test_full_rollup_counts_each_received_message_once(logs):
    feed, messages = logs
    full = rollup.dimension_rollup_full(feed, messages, RUN_DATE)
    literal = rollup.dimension_rollup(feed, messages, RUN_DATE)
    received = messages.where(F.to_date("time") == F.lit("2024-01-30").cast("date")).where(
        F.col("reciever_id").isNotNull()
    ).count()
    full_totals, literal_totals = _totals(full), _totals(literal)
    for dim in ("age", "gender", "os"):
        assert full_totals[(dim, "messages_received")] == received == 6
        for m in ("views", "likes", "messages_sent", "users_sent"):
            assert full_totals[(dim, m)] == literal_totals[(dim, m)]
    per_user = user_day.message_user_day_full(messages, RUN_DATE)
    receiver_only = per_user.where(F.col("user_id") == 5).collect()
    assert [(r["gender_label"], r["messages_received"], r["messages_sent"]) for r in receiver_only] == [(None, 1, 0)]
    two_devices = {r["os"]: r["messages_received"] for r in per_user.where(F.col("user_id") == 1).collect()}
    assert two_devices == {"iOS": 2, "Android": 0}


def test_feed_15m_and_daily_report(logs):
    feed, _ = logs
    got = _rows(buckets.feed_15m(feed, "2024-01-30 23:50:00"), ["ts", "users_feed", "views", "likes", "ctr"])
    assert got == [
        (T("2024-01-29 12:00:00"), 1, 1, 0, 0.0),
        (T("2024-01-30 09:00:00"), 2, 3, 1, pytest.approx(1 / 3)),
        (T("2024-01-30 09:15:00"), 1, 0, 1, None),
        (T("2024-01-30 10:00:00"), 1, 1, 0, 0.0),
    ]
    days = {r["event_day"].isoformat(): r for r in report.daily_report(feed, RUN_DATE).collect()}
    assert len(days) == 7
    assert (days["2024-01-29"]["dau"], days["2024-01-29"]["views"], days["2024-01-29"]["likes"]) == (1, 1, 0)
    d = days["2024-01-30"]
    assert (d["dau"], d["views"], d["likes"], d["ctr"], d["day_label"]) == (4, 4, 3, 0.75, "01-30")
    assert (days["2024-01-24"]["dau"], days["2024-01-24"]["ctr"]) == (0, None)
    message = report.report_message(report.daily_report(feed, RUN_DATE), RUN_DATE).collect()[0]
    assert message["report_day"].isoformat() == "2024-01-30" and "2024-01-30" in message["message"]
    assert "0.750" in message["message"]
