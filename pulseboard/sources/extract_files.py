"""Reader of a folder of exported text files, one file per export batch.

A file is named after its batch (``17.tsv``).  Only a line feed ends a line, so
a carriage return inside a field does not cut it in two, and large files are
read by many tasks.  Lines are then judged and typed like those of
``export_lines``; each file is a batch of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.sources.export_lines import export_rejects, parse_export


def extract_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every line of the folder's files in the shape that the line parser reads; the file's name stands for the batch."""
    return spark.read.text(folder, lineSep="\n").select(
        F.col("_metadata.file_name").alias("batch_id"), F.lit(None).cast("int").alias("line_no"), F.col("value").alias("line")
    )


def extract_rows(lines: DataFrame) -> DataFrame:
    """Good lines as typed feed rows; identical ones of a file once.  ``batch_id`` is null if a file's name has no number."""
    number = F.regexp_extract("batch_id", r"^([0-9]+)(\.[^.]*)?$", 1).try_cast("bigint")
    return parse_export(lines).drop("line_no").withColumn("batch_id", number)


def extract_rejects(lines: DataFrame) -> DataFrame:
    """``file, reason, line`` for each line that cannot be read."""
    return export_rejects(lines).select(F.col("batch_id").alias("file"), "reason", "line")
