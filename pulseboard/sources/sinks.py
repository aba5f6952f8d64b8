"""Writers for the tables the jobs produce.

Every write is an overwrite of a well-defined unit (a whole table, one
partition, or the partitions present in the data), so a job that is retried or
restarted after a lost executor or a stopped driver leaves the same table as a
single clean run: nothing is ever appended twice.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def table_exists(spark: SparkSession, path: str) -> bool:
    """True once a complete write has finished at ``path`` (its success marker exists)."""
    p, fs = _hadoop_path(spark, os.path.join(path, "_SUCCESS"))
    return bool(fs.exists(p))


def table_exists_any(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists at all (a folder that micro-batches have written into)."""
    p, fs = _hadoop_path(spark, path)
    return bool(fs.exists(p))


def overwrite(df: DataFrame, path: str, partition_by=()) -> None:
    """Replace the whole table at ``path``, partitions that ``df`` does not have included."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def replace_partitions(df: DataFrame, path: str, partition_by) -> None:
    """Replace exactly the partitions that occur in ``df``; all others stay as they are."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


def partition_path(path: str, **values) -> str:
    return os.path.join(path, *[f"{k}={v}" for k, v in values.items()])


def replace_partition(df: DataFrame, path: str, **values) -> None:
    """Replace one partition (``event_date=...``) with ``df``, even when ``df`` is empty.

    The partition columns are dropped from the rows: their value is the folder name.
    """
    df.drop(*values).write.mode("overwrite").parquet(partition_path(path, **values))


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)
