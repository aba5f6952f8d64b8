"""Loading a folder of text files: what ends a line, what a file's name says, and what is set aside."""

from __future__ import annotations

import datetime as dt
import os

from pulseboard.plans import cleaning
from pulseboard.session import output_root
from pulseboard.sources import sinks
from pulseboard.sources.export_lines import HEADER

GOOD = "7\t2026-03-02 10:00:00\tView\t1\t30\tiOS\tads"


def _row(batch, user, source="ads", **other):
    row = {"batch_id": batch, "user_id": user, "time": dt.datetime(2026, 3, 2, 10), "action": "view", "gender": 1, "age": 30, "os": "iOS", "source": source}
    return tuple((row | other).values())


def test_files_are_loaded_and_bad_lines_set_aside(spark, tmp_path):
    """All lines are made up for the test."""
    files = {
        # Windows line ends, an empty line, a repeated line, and no line feed at the end.
        "12.tsv": f"{HEADER}\r\n{GOOD}\r\n\r\n{GOOD}\r\n8{GOOD[1:]}",
        # The same line as in the other file, and a carriage return inside a field.
        "3.tsv": f"{HEADER}\n{GOOD}\n{GOOD[:-3]}a\rds\n9\tnever\tview\t1\t30\tiOS\tads\ntoo\tfew\n",
        "old.txt": f"{GOOD}\n",
        "4.tsv": "",
    }
    for name, text in files.items():
        (tmp_path / name).write_bytes(text.encode())
    got = cleaning.extract_files_load(spark, str(tmp_path))
    assert got.columns == ["batch_id", "user_id", "time", "action", "gender", "age", "os", "source"]
    expected = [_row(12, 7), _row(12, 8), _row(3, 7), _row(3, 7, "a\rds"), _row(None, 7)]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))

    rejects = sinks.read_table(spark, os.path.join(output_root(spark, str(tmp_path)), cleaning.EXTRACT_REJECTS))
    assert sorted(map(tuple, rejects.collect())) == [("3.tsv", "field_count", "too\tfew"), ("3.tsv", "time", "9\tnever\tview\t1\t30\tiOS\tads")]
    assert cleaning.extract_files_load(spark, str(tmp_path)).count() == len(expected)
