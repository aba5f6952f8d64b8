"""Anomaly bands over 15-minute series and the alert test on the newest bucket.

A series is one (keys..., metric) partition ordered by ``ts``; rows are
positions, so an empty bucket is simply absent and "the previous n buckets"
may span more than n x 15 minutes.  Every window is partitioned by the series
key, so thousands of series (metrics x segments) run in parallel and no window
ever gathers all rows in one task.

Two band kinds:

* interquartile: quartiles of the previous ``n`` values, band ``q25 - a*iqr``
  .. ``q75 + a*iqr``, then a centred moving mean of the raw band;
* sigma: mean of the previous ``n`` values +- ``a`` x the sample standard
  deviation of the whole series but its last row, then the same smoothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.labels import ratio


def _series(keys) -> Window:
    return Window.partitionBy(*keys, "metric").orderBy("ts")


def _previous(keys, n: int) -> Window:
    return _series(keys).rowsBetween(-n, -1)


def _guarded(agg: Column, keys, n: int) -> Column:
    """``agg`` over the previous ``n`` rows, null unless all ``n`` exist and are non-null."""
    w = _previous(keys, n)
    return F.when(F.count("value").over(w) == n, agg.over(w))


def _smooth(col: str, keys, n: int, centred: bool = True) -> Column:
    """Mean of the non-null values over rows i-floor(n/2) .. i+ceil(n/2)-1 (or .. i when not centred)."""
    ahead = (n + 1) // 2 - 1 if centred else 0
    return F.avg(col).over(_series(keys).rowsBetween(-(n // 2), ahead))


def iqr_bands(series: DataFrame, a: float = 4.0, n: int = 5, keys=(), centred: bool = True) -> DataFrame:
    """Interquartile band per row of a long series (metric, ts, value, ...)."""
    q25 = _guarded(F.percentile("value", 0.25), keys, n)
    q75 = _guarded(F.percentile("value", 0.75), keys, n)
    raw = series.select(*keys, "metric", "ts", "value", q25.alias("q25"), q75.alias("q75")).withColumns(
        {
            "_up": F.col("q75") + F.lit(a) * (F.col("q75") - F.col("q25")),
            "_low": F.col("q25") - F.lit(a) * (F.col("q75") - F.col("q25")),
        }
    )
    return raw.select(
        *keys,
        "metric",
        "ts",
        "value",
        "q25",
        "q75",
        _smooth("_up", keys, n, centred).alias("up"),
        _smooth("_low", keys, n, centred).alias("low"),
    )


def sigma_bands(series: DataFrame, a: float = 1.0, n: int = 2, keys=()) -> DataFrame:
    """Rolling mean +- a x std band per row; std is one constant per series (all rows but the last)."""
    whole = Window.partitionBy(*keys, "metric")
    rolling = _guarded(F.avg("value"), keys, n)
    but_last = F.when(F.col("ts") < F.max("ts").over(whole), F.col("value"))
    step = series.select(
        *keys,
        "metric",
        "ts",
        "value",
        rolling.alias("rolling"),
        F.stddev_samp(but_last).over(whole).alias("_std"),
    )
    raw = step.withColumns(
        {
            "_up": F.col("rolling") + F.lit(a) * F.col("_std"),
            "_low": F.col("rolling") - F.lit(a) * F.col("_std"),
        }
    )
    return raw.select(
        *keys,
        "metric",
        "ts",
        "value",
        "rolling",
        _smooth("_up", keys, n).alias("up"),
        _smooth("_low", keys, n).alias("low"),
    )


def breach(value: str = "value", low: str = "low", up: str = "up") -> Column:
    """1 when the value lies outside [low, up]; a null value or band gives 0 (never NaN)."""
    return F.when((F.col(value) < F.col(low)) | (F.col(value) > F.col(up)), 1).otherwise(0)


def deviation(current: str = "current", previous: str = "previous") -> Column:
    """1 - current/previous; positive means a fall; null when either is null or previous is 0."""
    return F.lit(1.0) - ratio(current, previous)


ALERT_COLUMNS = ("metric", "ts", "is_alert", "current", "previous", "deviation", "up", "low")


def alert_rows(bands: DataFrame, keys=()) -> DataFrame:
    """The newest bucket of every series with its alert flag, previous value and deviation."""
    series = _series(keys)
    whole = Window.partitionBy(*keys, "metric")
    marked = bands.select(
        *keys,
        "metric",
        "ts",
        "value",
        "up",
        "low",
        F.lag("value").over(series).alias("previous"),
        F.max("ts").over(whole).alias("_newest"),
    )
    return marked.where(F.col("ts") == F.col("_newest")).select(
        *keys,
        "metric",
        "ts",
        breach().cast("int").alias("is_alert"),
        F.col("value").alias("current"),
        "previous",
        deviation("value", "previous").alias("deviation"),
        "up",
        "low",
    )
