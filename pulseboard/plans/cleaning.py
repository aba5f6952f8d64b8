"""Validated copies of the logs, their quarantines, delivery checks and export ingestion."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.operators import profiles, quality
from pulseboard.session import checkpoint_dir, configure, output_root
from pulseboard.sources import export_lines, extract_files, sinks, tables

FEED_CLEAN = "feed_clean"
FEED_REJECTS = "feed_rejects"
MESSAGE_CLEAN = "message_clean"
MESSAGE_REJECTS = "message_rejects"
USER_PROFILES = "user_profiles"
EXPORT_FEED = "feed_from_exports"
EXPORT_REJECTS = "export_rejects"
EXPORT_LOADED = "export_loaded_batches"
EXTRACT_FEED = "feed_from_extracts"
EXTRACT_REJECTS = "extract_rejects"


def _inputs(spark: SparkSession, data_dir: str):
    configure(spark)
    return tables.feed(spark, data_dir), tables.messages(spark, data_dir)


def feed_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean feed table and its quarantine; return the clean table as written."""
    feed, _ = _inputs(spark, data_dir)
    root = output_root(spark, data_dir)
    sinks.overwrite(quality.feed_rejects(feed), os.path.join(root, FEED_REJECTS))
    sinks.overwrite(quality.feed_clean(feed), os.path.join(root, FEED_CLEAN))
    return sinks.read_table(spark, os.path.join(root, FEED_CLEAN), tables.FEED_SCHEMA)


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    feed, _ = _inputs(spark, data_dir)
    return quality.feed_rejects(feed)


def message_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean message table and its quarantine; return the clean table as written."""
    _, messages = _inputs(spark, data_dir)
    root = output_root(spark, data_dir)
    sinks.overwrite(quality.message_rejects(messages), os.path.join(root, MESSAGE_REJECTS))
    sinks.overwrite(quality.message_clean(messages), os.path.join(root, MESSAGE_CLEAN))
    return sinks.read_table(spark, os.path.join(root, MESSAGE_CLEAN), tables.MESSAGE_SCHEMA)


def user_profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the user table anew; return it as written."""
    path = os.path.join(output_root(spark, data_dir), USER_PROFILES)
    sinks.overwrite(profiles.user_profiles(*_inputs(spark, data_dir)), path)
    return sinks.read_table(spark, path)


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_delivery_report(*_inputs(spark, data_dir))


def export_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return export_lines.export_rejects(tables.export_lines(spark, data_dir))


def export_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse export batches; add good rows of batches not loaded before, quarantine bad lines.

    Each load writes its rows, its quarantine and, last, its list of batches
    into partitions of its own, so what is already stored is never rewritten.
    A load that was cut short has no list yet; the next one takes its number
    and replaces what it left.
    """
    configure(spark)
    checkpoint_dir(spark)
    lines = tables.export_lines(spark, data_dir)
    root = output_root(spark, data_dir)
    feed_path, rejects_path, loaded_path = (os.path.join(root, t) for t in (EXPORT_FEED, EXPORT_REJECTS, EXPORT_LOADED))
    batches, load = lines.select("batch_id").distinct(), 0
    new_batches = batches
    if sinks.table_exists_any(spark, loaded_path):
        loaded = spark.read.parquet(loaded_path)
        load = (loaded.agg(F.max("load")).first()[0] or 0) + 1
        new_batches = batches.join(loaded.select("batch_id"), "batch_id", "left_anti")
    new_batches = new_batches.checkpoint()
    if load == 0 or not new_batches.isEmpty():
        new_lines = lines.join(new_batches, "batch_id", "left_semi")
        sinks.replace_partition(export_lines.parse_export(new_lines), feed_path, load=load)
        sinks.replace_partition(export_lines.export_rejects(new_lines), rejects_path, load=load)
        sinks.replace_partition(new_batches, loaded_path, load=load)
    ingested = spark.read.parquet(feed_path).join(batches, "batch_id", "left_semi")
    return ingested.select("batch_id", "line_no", "user_id", "time", "action", "gender", "age", "os", "source")


def extract_files_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load a folder of tab-separated text files into a feed table, bad lines into a quarantine; return the table as written."""
    configure(spark)
    root = output_root(spark, folder)
    lines = extract_files.extract_lines(spark, folder)
    sinks.overwrite(extract_files.extract_rejects(lines), os.path.join(root, EXTRACT_REJECTS))
    sinks.overwrite(extract_files.extract_rows(lines), os.path.join(root, EXTRACT_FEED))
    return sinks.read_table(spark, os.path.join(root, EXTRACT_FEED))
