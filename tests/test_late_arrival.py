"""Late arrivals on the edge of a bucket, twice delivered, or with a clock that runs ahead."""

from __future__ import annotations

import datetime as dt

from pulseboard.operators import arrival
from pulseboard.sources import tables

DAY = dt.datetime(2026, 3, 2)


def _at(*clock: int) -> dt.datetime:
    return DAY + dt.timedelta(hours=clock[0], minutes=clock[1], seconds=clock[2] if len(clock) > 2 else 0)


def test_delays_count_from_the_end_of_the_bucket(spark):
    feed = [
        (_at(10, 5), _at(10, 14, 59), "view"), (_at(10, 5), _at(10, 15), " Like"), (_at(10, 5), _at(10, 16), "view"),
        (_at(10, 5), _at(11, 15), "view"), (_at(10, 20), _at(10, 14), "view"), (_at(10, 5), _at(23, 0), "share"),
        (dt.datetime(1970, 1, 1), _at(10, 0), "view"), (_at(23, 59), _at(24, 0, 30), "view"), (_at(30, 0), _at(30, 1), "view"),
    ]
    rows = [(1, time, action, 1, 20, "iOS", "ads", received) for time, received, action in feed]
    messages = spark.createDataFrame([(1, None, _at(0, 0), 1, 20, "iOS", _at(72, 15))] * 2, tables.SCHEMAS["message_deliveries"])
    got = arrival.late_arrival_report(spark.createDataFrame(rows, tables.SCHEMAS["feed_deliveries"]), messages)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("feed", DAY.date(), 6, 4, 45.0, 3600.0),
        ("feed", DAY.date() + dt.timedelta(days=1), 1, 0, None, None),
        ("messages", DAY.date(), 2, 2, 259200.0, 259200.0),
    ]
