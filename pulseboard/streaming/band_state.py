"""The interquartile band test as keyed stream state: one small state per metric.

A bucket's band depends on the buckets shortly before it only.  So the state
of a metric is its last few values, and a bucket is tested the moment it
closes, without a look at stored buckets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Row
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from pulseboard.functions.timeparts import BUCKET_SECONDS

DAY_SECONDS = 86400
TESTED = "metric string, at bigint, current double, previous double, up double, low double"


def quantile(values: Sequence[float], share: float) -> float:
    """The exact quantile, interpolated between its two neighbours."""
    ordered, place = sorted(values), share * (len(values) - 1)
    below = int(place)
    if place == below:
        return ordered[below]
    return (below + 1 - place) * ordered[below] + (place - below) * ordered[below + 1]


def mean(values: Sequence[float]) -> float:
    """Added one by one as Spark's ``avg`` does; ``sum`` rounds otherwise, which decides tests of values on a bound."""
    return reduce(add, values) / len(values)


def newest_band(values: Sequence[float | None], a: float, n: int) -> tuple[float | None, float | None]:
    """Upper and lower bound for the last of ``values``: the mean of the raw bands of the last ``n // 2 + 1``.

    A raw band comes from the ``n`` values before its own; there is none if one of these is missing or null.
    """
    ups, lows = [], []
    for k in range(max(n, len(values) - 1 - n // 2), len(values)):
        before = values[k - n : k]
        if None not in before:
            q25, q75 = quantile(before, 0.25), quantile(before, 0.75)
            ups.append(q75 + a * (q75 - q25))
            lows.append(q25 - a * (q75 - q25))
    return (mean(ups), mean(lows)) if ups else (None, None)


class BandTest(StatefulProcessor):
    """Gives each closed bucket of a metric its band and the value before it.

    Rows have ``at`` (the bucket's start in seconds) and ``value``.  Buckets
    close in order of time, so those of a later micro-batch are later ones.  A
    bucket's series starts at 00:00 of the day before the check that runs when
    the bucket has ended.
    """

    def __init__(self, a: float, n: int) -> None:
        self.a, self.n = a, n

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.recent = handle.getListState("recent", "at bigint, value double")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        recent = [(r[0], r[1]) for r in self.recent.get()]
        for at, value in sorted(((r["at"], r["value"]) for r in rows), key=lambda r: r[0]):
            check_day = (at + BUCKET_SECONDS) // DAY_SECONDS
            series = [v for t, v in recent if t >= (check_day - 1) * DAY_SECONDS]
            up, low = newest_band([*series, value], self.a, self.n)
            yield Row(metric=key[0], at=at, current=value, previous=series[-1] if series else None, up=up, low=low)
            recent = [*recent, (at, value)][-(self.n + self.n // 2) :]
        self.recent.put(recent)

    def close(self) -> None:
        pass
