"""Nightly per-dimension load: its intermediate views, the load itself, back-fill and export.

Every function takes the Spark session and the folder holding the input
tables; run parameters default to the newest data (see ``defaults``).  Output
tables live below ``session.output_root`` for that input folder.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.timeparts import DAY, VALID_SINCE, as_date, date_lit, day_start, ts_lit
from pulseboard.operators import rollup, user_day
from pulseboard.operators.arrival import stale_days
from pulseboard.plans.defaults import log_span
from pulseboard.session import checkpoint_dir, configure, output_root
from pulseboard.sources import sinks, tables
from pulseboard.sources.tables import DIMENSION_SCHEMA

TARGET_TABLE = "dimension_daily"
TARGET_CREATED = "dimension_daily_created"
BACKFILL_PROGRESS = "dimension_daily_progress"
TSV_EXPORT = "dimension_tsv"

# Days computed per back-fill job: one scan of the logs serves this many days.
BACKFILL_CHUNK_DAYS = 7

#: Time of day (UTC) at which the nightly load runs.
LOAD_TIME = dt.timedelta(hours=11)


def _inputs(spark: SparkSession, data_dir: str):
    configure(spark)
    return tables.feed(spark, data_dir), tables.messages(spark, data_dir)


def _run_date(spark, data_dir, run_date):
    return as_date(run_date) if run_date is not None else log_span(spark, data_dir).run_date


def feed_user_day(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    feed, _ = _inputs(spark, data_dir)
    return user_day.feed_user_day(feed, _run_date(spark, data_dir, run_date))


def message_sent_user_day(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    _, messages = _inputs(spark, data_dir)
    return user_day.message_sent_user_day(messages, _run_date(spark, data_dir, run_date))


def message_received_user_day(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    _, messages = _inputs(spark, data_dir)
    return user_day.message_received_user_day(messages, _run_date(spark, data_dir, run_date))


def message_user_day(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    _, messages = _inputs(spark, data_dir)
    return user_day.message_user_day(messages, _run_date(spark, data_dir, run_date))


def message_user_day_full(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    _, messages = _inputs(spark, data_dir)
    return user_day.message_user_day_full(messages, _run_date(spark, data_dir, run_date))


def user_day_cube(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    feed, messages = _inputs(spark, data_dir)
    return rollup.user_day_cube(feed, messages, _run_date(spark, data_dir, run_date))


def dimension_rollup(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    feed, messages = _inputs(spark, data_dir)
    return rollup.dimension_rollup(feed, messages, _run_date(spark, data_dir, run_date))


def dimension_rollup_full(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    feed, messages = _inputs(spark, data_dir)
    return rollup.dimension_rollup_full(feed, messages, _run_date(spark, data_dir, run_date))


def rollup_by_dimension(spark: SparkSession, data_dir: str, run_date=None, dimension: str = "os") -> DataFrame:
    feed, messages = _inputs(spark, data_dir)
    return rollup.rollup_by_dimension(feed, messages, _run_date(spark, data_dir, run_date), dimension)


# ------------------------------------------------------------------ target table


def target_path(spark: SparkSession, data_dir: str) -> str:
    return os.path.join(output_root(spark, data_dir), TARGET_TABLE)


def ensure_target(spark: SparkSession, data_dir: str) -> str:
    """Create the target table from the existing per-dimension history if it is absent.

    Partition overwrites do not keep a success marker at the table root, so
    creation is recorded in a marker table of its own, written only after the
    copy finished; a copy cut short is simply made again.
    """
    path = target_path(spark, data_dir)
    created = os.path.join(output_root(spark, data_dir), TARGET_CREATED)
    if not sinks.table_exists(spark, created):
        sinks.overwrite(tables.dimension_daily(spark, data_dir), path, partition_by=("event_date",))
        spark.createDataFrame([(path,)], "table string").write.mode("overwrite").parquet(created)
    return path


def read_target(spark: SparkSession, path: str) -> DataFrame:
    return sinks.read_table(spark, path, DIMENSION_SCHEMA).select(*DIMENSION_SCHEMA.fieldNames())


def load_day(spark: SparkSession, feed: DataFrame, messages: DataFrame, path: str, run_date) -> None:
    """Replace the partition of run_date - 1 with that day's rows (no rows when the day had no events)."""
    day = user_day.report_day(run_date)
    rows = rollup.dimension_rollup(feed, messages, run_date).select(*DIMENSION_SCHEMA.fieldNames())
    sinks.replace_partition(rows, path, event_date=day.isoformat())


def daily_dimension_load(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Nightly job: compute yesterday's per-dimension totals and replace that day in the target table."""
    feed, messages = _inputs(spark, data_dir)
    run_date = _run_date(spark, data_dir, run_date)
    path = ensure_target(spark, data_dir)
    load_day(spark, feed, messages, path, run_date)
    day = user_day.report_day(run_date)
    return read_target(spark, path).where(F.col("event_date") == date_lit(day))


def _done_days(spark: SparkSession, progress: str) -> set[dt.date]:
    if not sinks.table_exists(spark, progress):
        return set()
    return {r["event_date"] for r in spark.read.parquet(progress).select("event_date").distinct().collect()}


def etl_backfill(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    """Load every day of first_day..last_day into the target table, resuming after a stop.

    Days are computed in chunks, one scan of the logs per chunk.  A chunk's
    rows are checkpointed, its days' partitions replaced (days without events
    become empty), and only then its days are recorded as finished; a restart
    skips recorded days and redoes at most the chunk that was cut short.  Days
    that can still receive late events are loaded but not recorded, so the next
    run computes them anew.
    """
    feed, messages = _inputs(spark, data_dir)
    span = log_span(spark, data_dir)
    first_day, last_day = as_date(first_day or span.first_day), as_date(last_day or span.last_day)
    checkpoint_dir(spark)
    path = ensure_target(spark, data_dir)
    progress = os.path.join(output_root(spark, data_dir), BACKFILL_PROGRESS)
    done = _done_days(spark, progress)
    todo = [first_day + i * DAY for i in range((last_day - first_day).days + 1)]
    todo = [d for d in todo if d not in done]
    for start in range(0, len(todo), BACKFILL_CHUNK_DAYS):
        chunk = todo[start : start + BACKFILL_CHUNK_DAYS]
        rows = (
            rollup.dimension_rollup_days(feed, messages, chunk[0], chunk[-1])
            .where(F.col("event_date").isin([date_lit(d) for d in chunk]))
            .select(*DIMENSION_SCHEMA.fieldNames())
            .checkpoint()
        )
        present = {r["event_date"] for r in rows.select("event_date").distinct().collect()}
        if present:
            sinks.replace_partitions(rows, path, ("event_date",))
        for d in chunk:
            if d not in present:
                sinks.replace_partition(rows.limit(0), path, event_date=d.isoformat())
        finished = [(d,) for d in chunk if day_start(d) + DAY <= span.complete_until]
        if finished:
            spark.createDataFrame(finished, "event_date date").write.mode("append").parquet(progress)
    return read_target(spark, path).where(
        (F.col("event_date") >= date_lit(first_day)) & (F.col("event_date") <= date_lit(last_day))
    )


def late_day_reload(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Recompute days that the nightly load has finished but whose events kept arriving since its last run.

    Runs with the nightly load, at ``LOAD_TIME`` of ``run_date``, and knows what
    the collector had received by then.  A day is stale if one of its events
    came within the 24 hours before.  Only stale days are read in full, and only
    they are replaced in the target table, so a rerun leaves the same table.
    """
    configure(spark)
    logs = [tables.read_table(spark, data_dir, name) for name in ("feed_deliveries", "message_deliveries")]
    if run_date is None:
        run_date = max(as_date(log.agg(F.date_format(F.max("time"), "yyyy-MM-dd")).first()[0] or VALID_SINCE) for log in logs) + DAY
    now = day_start(run_date) + LOAD_TIME
    feed, messages = (log.where(F.col("received_at") < ts_lit(now)) for log in logs)
    days = stale_days(feed, messages, now - DAY, as_date(run_date) - 2 * DAY)
    path = ensure_target(spark, data_dir)
    of_days = F.to_date("time").isin([date_lit(d) for d in days])
    if days:
        rows = rollup.dimension_rollup_days(feed.where(of_days), messages.where(of_days), days[0], days[-1])
        sinks.replace_partitions(rows.select(*DIMENSION_SCHEMA.fieldNames()), path, ("event_date",))
    return read_target(spark, path).where(F.col("event_date").isin([date_lit(d) for d in days]))


def dimension_tsv_export(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Write one day's per-dimension totals as tab-separated text with a header; return what was written."""
    feed, messages = _inputs(spark, data_dir)
    run_date = _run_date(spark, data_dir, run_date)
    day = user_day.report_day(run_date)
    folder = os.path.join(output_root(spark, data_dir), TSV_EXPORT, f"event_date={day.isoformat()}")
    rows = rollup.dimension_rollup(feed, messages, run_date).select(*DIMENSION_SCHEMA.fieldNames())
    rows.write.mode("overwrite").option("sep", "\t").option("header", True).option(
        "dateFormat", "yyyy-MM-dd"
    ).csv(folder)
    return read_tsv(spark, folder)


def read_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.schema(DIMENSION_SCHEMA)
        .option("sep", "\t")
        .option("header", True)
        .option("dateFormat", "yyyy-MM-dd")
        .option("enforceSchema", False)
        .csv(folder)
    )
