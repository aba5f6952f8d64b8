"""Small summaries per day that merge over any range: audiences (theta sketches) and click rates (KLL sketches).

Both estimate.  Theta sketches also give intersections: sizes are off by about
0.4% of the union once an audience has more than 65,536 users, and exact below.
KLL sketches keep quantiles within about 0.4% of their rank.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.labels import is_feed_action, is_view, os_label, source_label
from pulseboard.functions.timeparts import DAY, VALID_SINCE, as_date, date_lit, ts_lit

AUDIENCES = ("viewers", "likers", "senders", "receivers", "Android", "iOS", "organic", "ads")
#: Binary logarithm of the users that a theta sketch keeps.
THETA_SIZE = 16
#: Accuracy of a KLL sketch: the rank error is about 2.3 / k.
KLL_SIZE = 800
QUANTILES = {"p10": 0.1, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}
RATE_DAYS = 7


def _valid(log: DataFrame) -> DataFrame:
    return log.where(F.col("time") >= ts_lit(VALID_SINCE)).withColumn("event_day", F.to_date("time"))


# ------------------------------------------------------------------ audiences


def memberships(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """``event_day, audience, user_id`` for every audience that an event puts its user or receiver in."""
    by_action = F.when(is_view("action"), "viewers").otherwise("likers")
    in_feed = _valid(feed.where(is_feed_action("action"))).select(
        "event_day", F.explode(F.array(by_action, os_label("os"), source_label("source"))).alias("audience"), "user_id"
    )
    member = lambda audience, user: F.struct(audience.alias("audience"), F.col(user).alias("user_id"))
    in_messages = _valid(messages).select(
        "event_day", F.inline(F.array(member(F.lit("senders"), "user_id"), member(F.lit("receivers"), "reciever_id"), member(os_label("os"), "user_id")))
    )
    return in_feed.unionByName(in_messages).where(F.col("audience").isin(*AUDIENCES) & F.col("user_id").isNotNull())


def audience_sketches(members: DataFrame) -> DataFrame:
    return members.groupBy("event_day", "audience").agg(F.theta_sketch_agg("user_id", THETA_SIZE).alias("users"))


def audience_overlap(sketches: DataFrame, first_day, last_day) -> DataFrame:
    """Sizes of every two audiences over a range of days, and of what they share and have together; empty ones have 0."""
    merged = (
        sketches.where(F.col("event_day").between(date_lit(first_day), date_lit(last_day)))
        .groupBy("audience").agg(F.theta_union_agg("users", THETA_SIZE).alias("users"))
    )
    # One row of eight sketches, from which the pairs are read.
    of = merged.agg(F.map_from_entries(F.collect_list(F.struct("audience", "users"))).alias("of"))
    pairs = F.array(*[F.struct(F.lit(a).alias("audience_a"), F.lit(b).alias("audience_b")) for a, b in combinations(sorted(AUDIENCES), 2)])
    both = of.select("of", F.inline(pairs)).select("audience_a", "audience_b", F.try_element_at("of", "audience_a").alias("a"), F.try_element_at("of", "audience_b").alias("b"))
    size = lambda sketch: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long")
    return both.select(
        "audience_a", "audience_b", size(F.col("a")).alias("users_a"), size(F.col("b")).alias("users_b"),
        size(F.theta_intersection("a", "b")).alias("both"), size(F.coalesce(F.theta_union("a", "b", THETA_SIZE), "a", "b")).alias("either"),
    )


# ------------------------------------------------------------------ click rates


def channel_events(feed: DataFrame) -> DataFrame:
    """``event_day, source, user_id, viewed`` for each view and like."""
    return _valid(feed.where(is_feed_action("action"))).select("event_day", source_label("source").alias("source"), "user_id", is_view("action").alias("viewed"))


def rate_sketches(events: DataFrame) -> DataFrame:
    """``event_day, source, user_days, rates``: the likes per view of each user with views, summarised."""
    per_user = events.groupBy("event_day", "source", "user_id").agg(F.count_if("viewed").alias("views"), F.count_if(~F.col("viewed")).alias("likes"))
    return per_user.where("views > 0").groupBy("event_day", "source").agg(
        F.count("*").alias("user_days"), F.kll_sketch_agg_double(F.col("likes") / F.col("views"), F.lit(KLL_SIZE)).alias("rates")
    )


def channel_ctr_distribution(sketches: DataFrame, first_day, last_day) -> DataFrame:
    """Quantiles of the users' daily rates per channel over the seven days that end with each day."""
    near = sketches.where(F.col("event_day").between(date_lit(as_date(first_day) - (RATE_DAYS - 1) * DAY), date_lit(last_day)))
    offered = near.withColumn("event_day", F.explode(F.sequence("event_day", F.date_add("event_day", RATE_DAYS - 1))))
    merged = (
        offered.where(F.col("event_day").between(date_lit(first_day), date_lit(last_day)))
        .groupBy("event_day", "source").agg(F.sum("user_days").alias("user_days"), F.kll_merge_agg_double("rates", F.lit(KLL_SIZE)).alias("rates"))
    )
    return merged.select(
        "event_day", "source", "user_days", *[F.kll_sketch_get_quantile_double("rates", F.lit(q)).alias(name) for name, q in QUANTILES.items()]
    )
