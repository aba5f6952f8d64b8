"""Which feed users are about to leave: the probability that a recent user comes back within a week.

A logistic regression learns from the week before the run date, whose outcome
is known by then: what users did before that week against whether they came
back in it.  A quarter of the users is held out to measure it.  The same
features up to the run date then give the scores.  Features are shares of the
days that the log covers, so a young log and a long one are comparable.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.labels import is_feed_action
from pulseboard.functions.timeparts import DAY, VALID_SINCE, as_date, date_lit, day_start, ts_lit

RECENT_DAYS, NEXT_DAYS = 28, 7
FEATURES = ("habit", "last_week", "rest")
#: One user in this many is held out.
HELD_OUT = 4


def active_days(feed: DataFrame, run_date) -> DataFrame:
    """``user_id, day`` for each day with a view or like before ``run_date``, as far back as the earlier week's features reach."""
    since = max(day_start(as_date(run_date) - (RECENT_DAYS + NEXT_DAYS) * DAY), VALID_SINCE)
    rows = feed.where((F.col("time") >= ts_lit(since)) & (F.col("time") < ts_lit(day_start(run_date))) & is_feed_action("action"))
    return rows.select("user_id", F.to_date("time").alias("day")).distinct()


def user_features(days: DataFrame, until, first_day) -> DataFrame:
    """One row per user active in the 28 days before ``until``; ``first_day`` is the log's first day."""
    until = as_date(until)
    seen = max(1, min(RECENT_DAYS, (until - as_date(first_day)).days))
    log_odds = lambda n, of: F.log((n + 0.5) / (of - n + 0.5))
    ago = F.datediff(date_lit(until), "day")
    return (
        days.where(ago.between(1, RECENT_DAYS)).groupBy("user_id")
        .agg(F.count("*").alias("n"), F.count_if(ago <= NEXT_DAYS).alias("late"), F.min(ago).alias("ago"))
        .select("user_id", log_odds(F.col("n"), seen).alias("habit"), log_odds(F.col("late"), NEXT_DAYS).alias("last_week"), F.log("ago").alias("rest"))
    )


def return_scores(days: DataFrame, run_date, first_day) -> tuple[DataFrame, DataFrame]:
    """``user_id, return_probability`` per recent user, and how the model did on the users held out of the week before.

    If that week has users of one outcome only, or none, everyone gets the same probability.
    """
    before = as_date(run_date) - NEXT_DAYS * DAY
    back = days.where(F.col("day") >= date_lit(before)).select("user_id").distinct().withColumn("label", F.lit(1.0))
    known = user_features(days, before, first_day).join(back, "user_id", "left").fillna(0.0, ["label"])
    known = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(known).withColumn("held", F.pmod(F.xxhash64("user_id"), F.lit(HELD_OUT)) == 0)
    learn, held = known.where("NOT held"), known.where("held")
    scored = user_features(days, run_date, first_day)
    spark, measures = days.sparkSession, "auc double, mean_probability double, share_returned double, users long"
    n, returned = learn.agg(F.count("*"), F.sum("label")).first()
    if not n or returned in (0, n):
        return scored.select("user_id", F.lit((returned or 0) / n if n else 0.5).cast("double").alias("return_probability")), spark.createDataFrame([], measures)
    model = LogisticRegression(regParam=0.001).fit(learn)
    probability = vector_to_array("probability")[1]
    tested = model.transform(held).withColumn("p", probability)
    auc = BinaryClassificationEvaluator().evaluate(tested)
    measured = tested.agg(F.lit(auc).alias("auc"), F.avg("p").alias("mean_probability"), F.avg("label").alias("share_returned"), F.count("*").alias("users"))
    scores = model.transform(VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(scored))
    return scores.select("user_id", probability.alias("return_probability")), measured
