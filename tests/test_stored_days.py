"""Answers from stored days: exact or within their bounds, and renewed when the logs change."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pulseboard.operators.day_sketches import AUDIENCES
from pulseboard.plans import stored_days
from pulseboard.session import output_root
from pulseboard.sources import tables
from tests.helpers import duck

RANGE = ("2026-03-10", "2026-03-19")
MEMBERS = """
    WITH feed AS (
        SELECT user_id, lower(trim(action)) AS action, lower(trim(os)) AS os, split_part(lower(trim(source)), '?', 1) AS source
        FROM feed_actions WHERE lower(trim(action)) IN ('view', 'like') AND time::DATE BETWEEN ? AND ?),
    sent AS (SELECT user_id, reciever_id, lower(trim(os)) AS os FROM message_actions WHERE time::DATE BETWEEN ? AND ?)
    SELECT action || CASE action WHEN 'view' THEN 'ers' ELSE 'rs' END, user_id FROM feed
    UNION SELECT CASE os WHEN 'ios' THEN 'iOS' ELSE 'Android' END, user_id FROM feed WHERE os IN ('ios', 'android')
    UNION SELECT CASE os WHEN 'ios' THEN 'iOS' ELSE 'Android' END, user_id FROM sent WHERE os IN ('ios', 'android')
    UNION SELECT source, user_id FROM feed WHERE source IN ('ads', 'organic')
    UNION SELECT 'senders', user_id FROM sent
    UNION SELECT 'receivers', reciever_id FROM sent WHERE reciever_id IS NOT NULL
"""


def test_overlap_of_every_two_audiences(spark, sf001):
    users: dict[str, set] = {name: set() for name in AUDIENCES}
    for audience, user in duck(sf001).execute(MEMBERS, RANGE * 2).fetchall():
        users[audience].add(user)
    got = stored_days.audience_overlap(spark, sf001, *RANGE).collect()
    assert len(got) == 28 and all(r["audience_a"] < r["audience_b"] for r in got)
    for r in got:
        a, b = users[r["audience_a"]], users[r["audience_b"]]
        exact = (len(a), len(b), len(a & b), len(a | b))
        assert all(abs(x - y) <= 0.02 * exact[3] for x, y in zip(tuple(r)[2:], exact, strict=True)), (r, exact)
    empty = stored_days.audience_overlap(spark, sf001, "2020-01-01", "2020-01-02").collect()
    assert len(empty) == 28 and not any(sum(tuple(r)[2:]) for r in empty)


def test_quantiles_are_values_near_their_rank(spark, sf001):
    rates = duck(sf001).execute(
        """
        SELECT time::DATE AS day, CASE WHEN s IN ('ads', 'organic') THEN s ELSE 'unknown' END AS channel,
               count(*) FILTER (lower(trim(action)) = 'like') / count(*) FILTER (lower(trim(action)) = 'view')
        FROM (SELECT *, split_part(lower(trim(source)), '?', 1) AS s FROM feed_actions)
        WHERE lower(trim(action)) IN ('view', 'like')
        GROUP BY 1, 2, user_id HAVING count(*) FILTER (lower(trim(action)) = 'view') > 0
        """
    ).fetchall()
    got = stored_days.channel_ctr_distribution(spark, sf001, *RANGE).collect()
    assert len(got) >= 20
    for r in got:
        values = [v for day, source, v in rates if source == r["source"] and 0 <= (r["event_day"] - day).days < 7]
        assert r["user_days"] == len(values)
        for name, q in (("p10", 0.1), ("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)):
            value = r[name]
            assert value in values
            assert sum(v < value for v in values) <= (q + 0.01) * len(values) and sum(v <= value for v in values) >= (q - 0.01) * len(values)


@pytest.fixture
def growing(spark, sf0001, tmp_path):
    """A copy of the logs that tests may add files to."""
    for name in ("feed_actions", "message_actions"):
        tables.read_table(spark, sf0001, name).coalesce(1).write.parquet(tables.table_path(str(tmp_path), name))
    return str(tmp_path)


def test_only_changed_days_are_built_anew(spark, growing):
    day = ("2026-03-12", "2026-03-12")
    users = lambda: {(r["period_days"], r["service"]): r["users"] for r in stored_days.active_users_by_period(spark, growing, *day).collect()}
    days = os.path.join(output_root(spark, growing), stored_days.ACTIVE_USERS, "days")
    files = lambda: {d: sorted(os.listdir(os.path.join(days, d))) for d in os.listdir(days) if "=" in d}
    before, stored = users(), files()
    assert users() == before and files() == stored

    feed_path = tables.table_path(growing, "feed_actions")
    late = tables.feed(spark, growing).limit(1).withColumns({"user_id": F.lit(-5).cast("long"), "time": F.lit("2026-03-12 08:00:00").cast("timestamp"), "action": F.lit("view")})
    late.write.mode("append").parquet(feed_path)
    assert users() == {k: n + (k[1] != "messages") for k, n in before.items()}
    now = files()
    assert [d for d in now if now[d] != stored[d]] == ["event_day=2026-03-12"]
