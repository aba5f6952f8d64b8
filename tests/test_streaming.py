"""Streaming jobs give the batch results when input arrives over several files, late rows included,
and a restart over the same checkpoints changes nothing."""

from __future__ import annotations

import datetime as dt
import os
import shutil
import time

import pytest
from pyspark.sql import functions as F

from pulseboard.functions.labels import is_feed_action
from pulseboard.operators import buckets
from pulseboard.sources import export_lines, tables
from pulseboard.streaming.band_state import newest_band


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


@pytest.fixture(scope="module")
def arriving(spark, sf0001, tmp_path_factory):
    """sf0.001 tables rewritten as folders of three files each, cut in stored (arrival) order.

    Late rows stay where the log stored them, so they arrive in a later
    micro-batch than the buckets they belong to.
    """
    root = str(tmp_path_factory.mktemp("arriving"))
    staging = str(tmp_path_factory.mktemp("staging"))
    for name in tables.SCHEMAS:
        df = tables.read_table(spark, sf0001, name).withColumn("_pos", F.col("_metadata.row_index"))
        n = df.count()
        folder = tables.table_path(root, name)
        os.makedirs(folder)
        for i in range(3):
            lo, hi = i * n // 3, (i + 1) * n // 3
            out = os.path.join(staging, f"{name}-{i}")
            df.where((F.col("_pos") >= lo) & (F.col("_pos") < hi)).drop("_pos").coalesce(1).write.parquet(out)
            part = next(f for f in sorted(os.listdir(out)) if f.endswith(".parquet"))
            shutil.copy(os.path.join(out, part), os.path.join(folder, f"{i:03d}.parquet"))
    return root


def _give(arriving, data, name, parts):
    """Copy some of a log's three files into another folder, as if they had just arrived."""
    folder = tables.table_path(data, name)
    os.makedirs(folder, exist_ok=True)
    for k in parts:
        copy = shutil.copy(os.path.join(tables.table_path(arriving, name), f"{k:03d}.parquet"), folder)
        os.utime(copy, (1_800_000_000 + k, 1_800_000_000 + k))  # streams read files in order of their times


def test_band_of_few_or_missing_values():
    assert newest_band([1.0] * 5, 4.0, 5) == (None, None)
    assert newest_band([1.0, 2.0, 3.0, 4.0, 5.0, 9.0], 4.0, 5) == (12.0, -6.0)
    assert newest_band([1.0, None, 3.0, 4.0, 5.0, 9.0], 4.0, 5) == (None, None)
    assert newest_band([1.0, 2.0, 2.0], 1.0, 2) == (2.25, 0.75)
