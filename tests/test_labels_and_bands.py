"""Labels of raw values, and the two band kinds against golden values and plain loops."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics

import pytest
from pyspark.sql import functions as F

from pulseboard.functions import labels
from pulseboard.operators import bands


def test_labels_of_odd_values(spark):
    rows = [
        (" View", 1, 17, "IOS ", "ads?utm_source=x"),
        ("LIKE", 0, 18, "android", "Organic "),
        ("like ", None, 34, "", None),
        ("share", 2, 35, None, "referral"),
        ("view", 1, None, "iOS", "ads"),
    ]
    df = spark.createDataFrame(rows, "action string, gender int, age int, os string, source string")
    out = df.select(
        labels.action_norm("action").alias("a"),
        labels.is_feed_action("action").alias("ok"),
        labels.gender_label("gender").alias("g"),
        labels.age_band("age").alias("b"),
        labels.os_label("os").alias("o"),
        labels.os_clean("os").alias("oc"),
        labels.source_label("source").alias("s"),
    ).collect()
    assert [tuple(r) for r in out] == [
        ("view", True, "male", "0 - 18", "iOS", "iOS", "ads"),
        ("like", True, "female", "18-35", "Android", "Android", "organic"),
        ("like", True, "female", "18-35", "unknown", None, "unknown"),
        ("share", False, "female", "35+", "unknown", None, "unknown"),
        ("view", True, "male", "35+", "iOS", "iOS", "ads"),
    ]


def test_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "a long, b long")
    assert [r[0] for r in df.select(labels.ratio("a", "b")).collect()] == [None, 0.25, None]


GOLDEN = [10, 12, 11, 13, 12, 14, 13, 12, 40, 12, 13, 60]


def _series(spark, values, metric="m"):
    start = dt.datetime(2026, 3, 10)
    rows = [(metric, start + dt.timedelta(minutes=15 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "metric string, ts timestamp, value double")


def test_iqr_golden(spark):
    out = bands.iqr_bands(_series(spark, GOLDEN)).orderBy("ts").collect()
    up = [None if r["up"] is None else round(r["up"], 6) for r in out]
    low = [None if r["low"] is None else round(r["low"], 6) for r in out]
    assert up == [None, None, None, 16.0, 16.5, 16.666667, 16.75, 17.8, 19.0, 19.0, 19.5, 20.333333]
    assert low == [None, None, None, 7.0, 7.5, 7.666667, 7.75, 7.0, 6.4, 6.4, 6.0, 5.333333]
    assert [r["q25"] for r in out][5:] == [11, 12, 12, 12, 12, 12, 12]
    newest = bands.alert_rows(bands.iqr_bands(_series(spark, GOLDEN))).collect()[0]
    assert (newest["is_alert"], newest["current"], newest["previous"]) == (1, 60.0, 13.0)
    assert newest["deviation"] == pytest.approx(1 - 60 / 13)


def test_sigma_golden(spark):
    out = bands.sigma_bands(_series(spark, GOLDEN)).orderBy("ts").collect()
    up = [None if r["up"] is None else round(r["up"], 6) for r in out]
    assert up[:4] == [None, None, 19.450928, 19.700928]
    assert round(out[-1]["low"], 6) == 10.799072
    flags = [r[0] for r in bands.sigma_bands(_series(spark, GOLDEN)).orderBy("ts").select(bands.breach()).collect()]
    assert flags == [0, 0, 0, 0, 0, 0, 0, 0, 1, 0, 1, 1]


def _quartile(values, q):
    """Linear interpolation between the sorted values."""
    at = q * (len(values) - 1)
    low, high = sorted(values)[math.floor(at)], sorted(values)[math.ceil(at)]
    return low + (high - low) * (at - math.floor(at))


def _smoothed(edges, n):
    """The mean of the known edges at n places around each, the extra one of an even n on the left."""
    out = []
    for i in range(len(edges)):
        near = [e for e in edges[max(0, i - n // 2) : i + (n - 1) // 2 + 1] if e is not None]
        out.append(sum(near) / len(near) if near else None)
    return out


def _expected_bands(values, a, n, kind):
    """Upper and lower edges from the n values before each; a gap among these leaves the edge open."""
    up, low = [], []
    spread = statistics.stdev(values[:-1]) if kind == "sigma" else None
    for i in range(len(values)):
        before = values[i - n : i] if i >= n else [None]
        if None in before:
            up.append(None)
            low.append(None)
        elif kind == "sigma":
            up.append(sum(before) / n + a * spread)
            low.append(sum(before) / n - a * spread)
        else:
            q25, q75 = _quartile(before, 0.25), _quartile(before, 0.75)
            up.append(q75 + a * (q75 - q25))
            low.append(q25 - a * (q75 - q25))
    return _smoothed(up, n), _smoothed(low, n)


def _close(x, y):
    return x is y if x is None or y is None else abs(x - y) < 1e-9 * max(1.0, abs(y))


@pytest.mark.parametrize("n", [2, 3, 4, 5, 8])
def test_bands_match_plain_loops_on_random_series(spark, n):
    rng = random.Random(n)
    values = [None if rng.random() < 0.1 else rng.randint(0, 50) for _ in range(40)]
    series = _series(spark, values)
    got_iqr = bands.iqr_bands(series, a=4, n=n).orderBy("ts").collect()
    exp_up, exp_low = _expected_bands(values, 4, n, "iqr")
    for r, u, lo in zip(got_iqr, exp_up, exp_low):
        assert _close(r["up"], u) and _close(r["low"], lo)
    clean = [v if v is not None else rng.randint(0, 50) for v in values]
    got_sigma = bands.sigma_bands(_series(spark, clean), a=1, n=n).orderBy("ts").collect()
    exp_up, exp_low = _expected_bands(clean, 1, n, "sigma")
    for r, u, lo in zip(got_sigma, exp_up, exp_low):
        assert _close(r["up"], u) and _close(r["low"], lo)


def test_band_windows_partition_by_series(spark):
    plan = bands.iqr_bands(_series(spark, GOLDEN))._jdf.queryExecution().executedPlan().toString()
    assert "SinglePartition" not in plan
    assert "hashpartitioning(metric" in plan
    low_band = bands.iqr_bands(_series(spark, GOLDEN)).where(F.col("low") > F.col("up"))
    assert low_band.count() == 0
