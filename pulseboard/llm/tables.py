"""Readers of the text tables, and the one way this package cuts a query's lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.session import checkpoint_dir
from pulseboard.sources.tables import table_path


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of ``documents``, ``pages``, ``benchmark``, ``labels`` of a folder of tables."""
    return spark.read.parquet(table_path(data_dir, name))


def stored(df: DataFrame) -> DataFrame:
    """The same rows, written once to the shared checkpoint folder.

    Later steps read them from there, so a lost executor costs its tasks and
    not the whole lineage.  Spark deletes the files after the result is gone
    when ``spark.cleaner.referenceTracking.cleanCheckpoints`` is set.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


#: Rows of a few numbers or keys that a task reads at least, and partitions that are kept however few rows there are.
NARROW_ROWS, LEAST_PARTITIONS = 50_000, 8


def packed(df: DataFrame, rows: int) -> DataFrame:
    """A table of at most ``rows`` narrow rows in few, full partitions, for steps that pass over it again and again.

    Each partition costs a task in every pass and files in every shuffle and stored copy, however little is in it.
    """
    return df.coalesce(max(LEAST_PARTITIONS, -(-rows // NARROW_ROWS)))


BROADCAST_ROWS = 500_000


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a stored table of narrow rows for broadcast if it has at most ``rows`` rows; else leave it as it is."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """Tells the rows of a table apart by id and text, since ids may be null or occur twice; rows without an id come last."""
    text = F.xxhash64(F.coalesce(F.col(text_col), F.lit("")))
    return F.struct(F.col(id_col).isNull().alias("missing"), F.col(id_col).alias("id"), text.alias("text"))


def without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key is not in the stored table ``rows`` (one column, ``row``)."""
    return docs.alias("docs").join(small(rows).alias("gone"), row_key("docs.doc_id", "docs.text") == F.col("gone.row"), "left_anti")
