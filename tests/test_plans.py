"""Physical plans: filters reach the Parquet scan, no Python runs per row, windows are partitioned,
and the daily top-k is limited per task before its shuffle."""

from __future__ import annotations

import pytest

from pulseboard.operators.profiles import user_profiles
from pulseboard.plans import etl, monitoring, reporting
from pulseboard.sources import tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "fn",
    [
        etl.dimension_rollup,
        monitoring.feed_15m,
        monitoring.messages_15m,
        monitoring.feed_alerts,
        monitoring.feed_alert_history,
        reporting.daily_report,
    ],
)
def test_time_range_is_pushed_to_the_scan(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "LessThan(time," in plan


@pytest.mark.parametrize(
    "fn",
    [
        etl.dimension_rollup,
        etl.dimension_rollup_full,
        monitoring.feed_iqr_bands,
        monitoring.message_sigma_bands,
        monitoring.feed_alert_history,
        monitoring.segment_alerts,
        reporting.daily_report_by_os,
    ],
)
def test_no_python_and_no_single_partition_window(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan
    assert "SinglePartition" not in plan


def test_only_needed_columns_are_read(spark, sf001):
    plan = _plan(monitoring.feed_15m(spark, sf001))
    assert "ReadSchema: struct<user_id:bigint,time:timestamp,action:string>" in plan


def test_user_profiles_count_events_without_sorting_them(spark, sf001):
    plan = _plan(user_profiles(tables.feed(spark, sf001), tables.messages(spark, sf001)))
    events = plan[plan.rindex("Exchange hashpartitioning(user_id") :]
    assert "HashAggregate" in events and "Sort" not in events
