"""Parsing of exported tab-separated feed files, with bad lines quarantined.

All lines are made up for the test, including the deliberately broken ones.
"""

from __future__ import annotations

import datetime as dt

from pulseboard.sources import export_lines
from pulseboard.sources.tables import EXPORT_LINES_SCHEMA

H = export_lines.HEADER
LINES = [
    (1, 1, H),
    (1, 2, "10\t2026-03-02 00:54:24\tview\t0\t22\tAndroid\tads"),
    (1, 3, "10\t2026-03-02 00:54:24\tview\t0\t22\tAndroid\tads"),  # repeated right after itself
    (1, 4, "11\t2026-03-02 01:00:00\t LIKE\t\\N\t\\N\t\\N\tads?utm_source=x"),
    (1, 5, "12\t2026-03-02 01:00:00\tview\t1\t30\tiOS"),  # too few fields
    (1, 6, "12\t2026-03-02 01:00:00\tview\t1\t30\tiOS\tads\textra"),  # extra field
    (1, 7, "abc\t2026-03-02 01:00:00\tview\t1\t30\tiOS\tads"),
    (1, 8, "13\t2026-03-02 25:61:00\tview\t1\t30\tiOS\tads"),
    (1, 9, "13\t2026-03-02\tview\t1\t30\tiOS\tads"),
    (1, 10, "13\t2026-03-02 02:00:00\tshare\t1\t30\tiOS\tads"),
    (1, 11, "13\t2026-03-02 02:00:00\tview\tx\t30\tiOS\tads"),
    (1, 12, "13\t2026-03-02 02:00:00\tview\t1\t-1\tiOS\tads"),
    (1, 13, "13\t2026-03-02 02:00:00\tview\t1\t151\tiOS\tads"),
    (1, 14, ""),
    (2, 1, H + "\r"),
    (2, 2, "10\t2026-03-02 00:54:24\tview\t0\t22\tAndroid\tads\r"),
    (2, 3, "99999999999999999999\t2026-03-02 00:54:24\tview\t0\t22\tAndroid\tads\r"),
    (2, 4, "\r"),
]


def test_good_lines(spark):
    lines = spark.createDataFrame(LINES, EXPORT_LINES_SCHEMA)
    got = sorted(tuple(r) for r in export_lines.parse_export(lines).collect())
    t = dt.datetime(2026, 3, 2, 0, 54, 24)
    assert got == [
        (1, 2, 10, t, "view", 0, 22, "Android", "ads"),
        (1, 4, 11, dt.datetime(2026, 3, 2, 1, 0), "like", None, None, None, "ads?utm_source=x"),
        (2, 2, 10, t, "view", 0, 22, "Android", "ads"),
    ]


def test_rejected_lines_with_first_reason(spark):
    lines = spark.createDataFrame(LINES, EXPORT_LINES_SCHEMA)
    got = sorted((r["batch_id"], r["line_no"], r["reason"]) for r in export_lines.export_rejects(lines).collect())
    assert got == [
        (1, 5, "field_count"),
        (1, 6, "field_count"),
        (1, 7, "user_id"),
        (1, 8, "time"),
        (1, 9, "time"),
        (1, 10, "action"),
        (1, 11, "number"),
        (1, 12, "age"),
        (1, 13, "age"),
        (2, 3, "user_id"),
    ]
    texts = {r["line_no"]: r["line"] for r in export_lines.export_rejects(lines).where("batch_id = 2").collect()}
    assert not texts[3].endswith("\r")
