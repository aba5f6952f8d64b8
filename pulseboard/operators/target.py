"""Views over the per-dimension target table as it stands: de-duplicated history,
load audit per day and week-over-week trends.

The table is small (a few rows per day and dimension value), but every view is
still a grouped aggregation, so it grows with the history without ever
gathering it in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.labels import UNKNOWN
from pulseboard.functions.timeparts import DAY, as_date, date_lit
from pulseboard.sources.tables import METRICS

KEY = ("event_date", "dimension", "dimension_value")

# Early loads wrote a missing os as the text '0'.
LEGACY_UNKNOWN_OS = "0"


def normalise_target(target: DataFrame) -> DataFrame:
    value = F.when(
        (F.col("dimension") == "os") & (F.col("dimension_value") == LEGACY_UNKNOWN_OS), F.lit(UNKNOWN)
    ).otherwise(F.col("dimension_value"))
    return target.withColumn("dimension_value", value)


def _conflict() -> F.Column:
    return F.greatest(*[F.min(m) != F.max(m) for m in METRICS])


def target_history_dedup(target: DataFrame) -> DataFrame:
    """One row per key: number of copies, whether copies disagree, metrics when they agree."""
    grouped = normalise_target(target).groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("copies"),
        _conflict().alias("conflict"),
        *[F.min(m).alias(m) for m in METRICS],
    )
    return grouped.select(
        *KEY,
        "copies",
        "conflict",
        *[F.when(~F.col("conflict"), F.col(m)).cast("long").alias(m) for m in METRICS],
    )


def target_audit(target: DataFrame) -> DataFrame:
    """Status per day from the first to the last date: missing, conflict, duplicate, unbalanced or ok."""
    rows = normalise_target(target)
    keys = rows.groupBy(*KEY).agg(F.count(F.lit(1)).alias("_copies"), _conflict().alias("_conflict"))
    per_day = keys.groupBy("event_date").agg(
        F.sum("_copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("keys"),
        F.max(F.col("_conflict").cast("int")).alias("_any_conflict"),
    )
    totals = (
        rows.groupBy("event_date", "dimension")
        .agg(*[F.sum(m).alias(m) for m in METRICS])
        .groupBy("event_date")
        .agg(
            F.count(F.lit(1)).alias("_dims"),
            *[F.count_distinct(m).alias(f"_{m}") for m in METRICS],
        )
    )
    unbalanced = (F.col("_dims") < 3) | F.greatest(*[F.col(f"_{m}") > 1 for m in METRICS])
    bounds = per_day.agg(F.min("event_date").alias("lo"), F.max("event_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("event_date"))
    joined = calendar.join(per_day, "event_date", "left").join(totals, "event_date", "left")
    status = (
        F.when(F.coalesce("rows", F.lit(0)) == 0, F.lit("missing"))
        .when(F.col("_any_conflict") == 1, F.lit("conflict"))
        .when(F.col("rows") > F.col("keys"), F.lit("duplicate"))
        .when(unbalanced, F.lit("unbalanced"))
        .otherwise(F.lit("ok"))
    )
    return joined.select(
        "event_date",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("keys", F.lit(0)).cast("long").alias("keys"),
        status.alias("status"),
    )


def target_trend_report(target: DataFrame, run_date, lag_days: int = 7) -> DataFrame:
    """Each metric of each dimension value on run_date-1 against the same day a week before."""
    day = as_date(run_date) - DAY
    before = day - lag_days * DAY
    clean = target_history_dedup(target).where(F.col("event_date").isin(date_lit(day), date_lit(before)))
    long = clean.select(
        "event_date", "dimension", "dimension_value", *[F.col(m).cast("long").alias(m) for m in METRICS]
    ).unpivot(["event_date", "dimension", "dimension_value"], list(METRICS), "metric", "value")
    now = long.where(F.col("event_date") == date_lit(day)).drop("event_date")
    then = long.where(F.col("event_date") == date_lit(before)).select(
        "dimension", "dimension_value", "metric", F.col("value").alias("week_ago")
    )
    out = now.join(then, ["dimension", "dimension_value", "metric"], "left")
    return out.select(
        "dimension",
        "dimension_value",
        "metric",
        "value",
        "week_ago",
        (F.try_divide(F.col("value").cast("double"), F.col("week_ago").cast("double")) - 1).alias("change"),
    )
