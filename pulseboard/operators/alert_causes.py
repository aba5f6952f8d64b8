"""Which groups of users account for a feed alert: every combination of age, gender, device and channel.

The log is reduced once to counts per bucket and finest group.  Both the alerts
and all coarser combinations come from that table, which has at most 54 rows a
bucket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pulseboard.functions.labels import age_band, gender_label, is_feed_action, is_like, is_view, os_label, ratio, source_label
from pulseboard.functions.timeparts import bucket_15m, in_range
from pulseboard.operators.alerts import TOUCH, by_series_day, feed_alert_history_from_buckets, history_range, own_run

GROUPS = ("age_band", "gender_label", "os", "source")
METRICS = ("views", "likes")
#: A combination has at least one in this many of the metric's rows.
LEAST_PART = 20


def bucket_groups(feed: DataFrame, first_day, last_day) -> DataFrame:
    """Views and likes per bucket and finest group, from the day before ``first_day`` on, where the first checks' series begin."""
    labels = (age_band("age"), gender_label("gender"), os_label("os"), source_label("source"))
    return (
        feed.where(in_range("time", *history_range(first_day, last_day)) & is_feed_action("action"))
        .groupBy(bucket_15m("time").alias("ts"), *[label.alias(name) for name, label in zip(GROUPS, labels, strict=True)])
        .agg(F.count_if(is_view("action")).alias("views"), F.count_if(is_like("action")).alias("likes"))
    )


def _alerts(groups: DataFrame, first_day, last_day) -> DataFrame:
    """``metric, ts, previous_ts`` of each alert on views or likes."""
    buckets = groups.groupBy("ts").agg(*[F.sum(m).alias(m) for m in METRICS])
    missing = {name: F.lit(None).cast("double") for name in ("users_feed", "ctr")}
    history = feed_alert_history_from_buckets(buckets.withColumns(missing), first_day, last_day)
    clear = (F.col("current") > F.col("up") + TOUCH) | (F.col("current") < F.col("low") - TOUCH)
    before = F.lag("ts").over(Window.partitionBy("series_day").orderBy("ts"))
    previous = own_run(by_series_day(buckets.select("ts")).withColumn("previous_ts", before), first_day, last_day)
    return history.where(clear).select("metric", "ts").join(previous.select("ts", "previous_ts"), "ts")


def alert_causes(groups: DataFrame, first_day, last_day) -> DataFrame:
    """For each alert and combination of one to four group values: its rows in the bucket and in the one before.

    ``share`` is its part of the metric's whole change, ``lift`` its growth
    against that of all rows.  Columns that a combination leaves open are null.
    Combinations with under a twentieth of the metric's rows are left out.
    """
    alerts = _alerts(groups, first_day, last_day)
    either = alerts.withColumn("bucket", F.explode(F.array("ts", "previous_ts")))
    long = groups.withColumnRenamed("ts", "bucket").unpivot(["bucket", *GROUPS], list(METRICS), "metric", "n")
    cells = either.join(long, ["metric", "bucket"])
    rows_in = lambda ts: F.sum(F.when(F.col("bucket") == F.col(ts), F.col("n")).otherwise(0))
    alert = ["metric", "ts", "previous_ts"]
    # The alert's own columns are fixed: only the groups are left open.
    sets = [[g for k, g in enumerate(GROUPS) if bits >> k & 1] for bits in range(1 << len(GROUPS))]
    combined = cells.groupingSets([[F.col(c) for c in (*alert, *some)] for some in sets], *alert, *GROUPS).agg(
        rows_in("ts").alias("current"), rows_in("previous_ts").alias("previous"), F.grouping_id().alias("open")
    )
    of_all = Window.partitionBy(*alert)
    is_total = F.col("open") == len(sets) - 1
    total = {name: F.max(F.when(is_total, F.col(name))).over(of_all) for name in ("current", "previous")}
    placed = combined.withColumns({f"all_{name}": value for name, value in total.items()} | {"change": F.col("current") - F.col("previous")})
    placed = placed.withColumn("growth", ratio("all_current", "all_previous"))
    return placed.where(~is_total & (LEAST_PART * (F.col("current") + F.col("previous")) >= F.col("all_current") + F.col("all_previous"))).select(
        "metric", "ts", *GROUPS, "previous_ts", "current", "previous", "change",
        F.try_divide(F.col("change").cast("double"), F.col("all_current") - F.col("all_previous")).alias("share"),
        F.try_divide(ratio("current", "previous"), F.col("growth")).alias("lift"),
    )
