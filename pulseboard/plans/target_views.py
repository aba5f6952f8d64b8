"""Views over the per-dimension target table as it stands."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.functions.timeparts import DAY, as_date
from pulseboard.operators import target
from pulseboard.plans.etl import ensure_target, read_target
from pulseboard.session import checkpoint_dir, configure
from pulseboard.sources import sinks, tables


def _target(spark: SparkSession, data_dir: str) -> DataFrame:
    configure(spark)
    return tables.dimension_daily(spark, data_dir)


def target_history_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per key of the history, with retried loads collapsed; the nightly load's table is cleaned alike."""
    rows = _target(spark, data_dir)
    clean_target(spark, data_dir)
    return target.target_history_dedup(rows)


def clean_target(spark: SparkSession, data_dir: str) -> None:
    """Rewrite the table that the nightly load keeps, with retried loads collapsed.

    A key without conflict gets one row; a conflicting key keeps its distinct
    rows, since no copy can be preferred.  The clean rows are checkpointed
    before they replace the days they come from.
    """
    checkpoint_dir(spark)
    path = ensure_target(spark, data_dir)
    rows = read_target(spark, path)
    dedup = target.target_history_dedup(rows)
    clean = dedup.where(~F.col("conflict")).select(*tables.DIMENSION_SCHEMA.fieldNames())
    conflicting = (
        target.normalise_target(rows)
        .join(dedup.where(F.col("conflict")).select(*target.KEY), list(target.KEY), "left_semi")
        .distinct()
    )
    sinks.replace_partitions(clean.unionByName(conflicting.select(*clean.columns)).checkpoint(), path, ("event_date",))


def target_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return target.target_audit(_target(spark, data_dir))


def target_trend_report(spark: SparkSession, data_dir: str, run_date=None) -> DataFrame:
    """Week-over-week change per dimension value; by default for the newest day in the table."""
    rows = _target(spark, data_dir)
    if run_date is None:
        last = rows.agg(F.max("event_date").alias("d")).first()["d"]
        run_date = as_date(last) + DAY
    return target.target_trend_report(rows, run_date)

