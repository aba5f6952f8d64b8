"""Declared schemas and readers of the event logs and the per-dimension target table.

Inputs are read with explicit schemas (never inferred), so a changed upstream
type fails loudly instead of silently changing results.  Filters and column
selections applied later by the operators reach the Parquet scan through
Catalyst (``PushedFilters`` / ``ReadSchema``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_SCHEMA = StructType(
    [
        StructField("user_id", LongType(), False),
        StructField("time", TimestampType(), False),
        StructField("action", StringType(), False),
        StructField("gender", IntegerType(), True),
        StructField("age", IntegerType(), True),
        StructField("os", StringType(), True),
        StructField("source", StringType(), True),
    ]
)

MESSAGE_SCHEMA = StructType(
    [
        StructField("user_id", LongType(), False),
        StructField("reciever_id", LongType(), True),
        StructField("time", TimestampType(), False),
        StructField("gender", IntegerType(), True),
        StructField("age", IntegerType(), True),
        StructField("os", StringType(), True),
    ]
)

RECEIVED = StructField("received_at", TimestampType(), False)
FEED_DELIVERIES_SCHEMA = StructType([*FEED_SCHEMA.fields, RECEIVED])
MESSAGE_DELIVERIES_SCHEMA = StructType([*MESSAGE_SCHEMA.fields, RECEIVED])

EXPORT_LINES_SCHEMA = StructType(
    [
        StructField("batch_id", LongType(), False),
        StructField("line_no", IntegerType(), False),
        StructField("line", StringType(), False),
    ]
)

METRICS = (
    "views",
    "likes",
    "messages_received",
    "messages_sent",
    "users_received",
    "users_sent",
)

DIMENSION_SCHEMA = StructType(
    [
        StructField("event_date", DateType(), False),
        StructField("dimension", StringType(), False),
        StructField("dimension_value", StringType(), False),
    ]
    + [StructField(m, LongType(), False) for m in METRICS]
)

SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "feed_deliveries": FEED_DELIVERIES_SCHEMA,
    "message_deliveries": MESSAGE_DELIVERIES_SCHEMA,
    "action_export_lines": EXPORT_LINES_SCHEMA,
    "dimension_daily": DIMENSION_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions")


def messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_actions")


def export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "action_export_lines")


def dimension_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dimension_daily")
