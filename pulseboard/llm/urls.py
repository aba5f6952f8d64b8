"""URL filter: site rules first, then a character language-model ratio.

URLs that a rule allows are examples of accepted URLs, and those whose host has
a listed word are examples of rejected ones; callers may give their own words.  Two smoothed variable-order Markov
models of characters are estimated from them, and every URL is scored by the
difference of its mean log-likelihoods under the two.  The limit is calibrated
on hosts that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import read, small, stored

RULES = (("org/", "allow"), ("example.org/es/", "block"), ("example.org/en/1", "block"), ("com/fr/", "allow"), ("com/de/", "block"))
#: Parts of a host's name that mark it as an example of a rejected one.
REJECTED_WORDS = (
    "adult", "ads", "bet", "bets", "betting", "casino", "escort", "gambling", "lottery", "pills", "poker", "porn", "sex", "slots", "spam",
    "viagra", "warez", "xxx",
)
#: Characters of context at most.
ORDER = 4
#: Weight of the shorter context, as a number of observations.
PRIOR = 2.0
ALPHABET = 64
#: Share of accepted URLs of unseen hosts that may fall below the limit at most.
FALSE_REJECTS = 0.01
#: Marks the start of a URL; white space does not occur in URLs.
START = "\n"


def with_address(pages: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty if the URL is null or has no ``://``."""
    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = lambda k: F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", k)
    return pages.withColumns(
        {"host": F.translate(parts(1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), "path": parts(2)}
    )


def _fits(rule: str) -> Column:
    host, slash, rest = rule.partition("/")
    same = (F.col("host") == host) | F.col("host").endswith("." + host)
    return same & F.col("path").startswith(slash + rest)


def _address() -> Column:
    """What the models see: names and words, but neither the top-level domain, which rules are about, nor page numbers."""
    return F.concat(F.regexp_replace("host", r"[.][^.]*$", ""), F.translate("path", "123456789", "000000000"))


def rule_of(rules: Sequence[tuple[str, str]]) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``; null if none does."""
    ordered = sorted(rules, key=lambda r: (-len(r[0]), r[0]))
    return F.coalesce(*[F.when(_fits(r), F.struct(F.lit(r).alias("rule"), F.lit(v).alias("verdict"))) for r, v in ordered])


def _grams(urls: DataFrame, *keep: str) -> DataFrame:
    """One row per character of each URL: the character after its ``ORDER`` characters of context."""
    padded = F.concat(F.lit(START * ORDER), "address")
    places = F.sequence(F.lit(1), F.length("address"))
    return urls.where("address != ''").select(
        *keep, F.explode(F.transform(places, lambda i: F.substring(padded, i, F.lit(ORDER + 1)))).alias("gram")
    )


def log_ratios(examples: DataFrame) -> DataFrame:
    """Both models in one table: ``context, next, ratio`` for contexts of 0 to ``ORDER`` characters.

    ``examples`` has ``address`` and ``accepted`` (1 or 0).  A context's
    probabilities lean towards those of the context without its first
    character, by ``PRIOR`` observations.  A row exists for each context and
    character that either model has seen.
    """
    sides = {"a": F.col("accepted"), "r": 1 - F.col("accepted")}
    full = _grams(examples, "accepted").groupBy("gram").agg(*[F.sum(v).alias(k) for k, v in sides.items()])
    every = full.select(F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("order"), "gram", *sides)
    seen = stored(
        every.select("order", F.expr(f"substring(gram, {ORDER + 1} - order, order)").alias("context"), F.expr("right(gram, 1)").alias("next"), *sides)
        .groupBy("order", "context", "next").agg(*[F.sum(k).alias(k) for k in sides])
    )
    totals = seen.groupBy("order", "context").agg(*[F.sum(k).alias(f"all_{k}") for k in sides])
    counted = stored(seen.join(totals, ["order", "context"]))
    model = None
    for order in range(ORDER + 1):
        here = counted.where(F.col("order") == order)
        if model is None:
            here = here.withColumns({f"less_{k}": F.lit(1 / ALPHABET) for k in sides})
        else:
            shorter = last.select(F.col("context").alias("rest"), "next", *[F.col(f"p_{k}").alias(f"less_{k}") for k in sides])
            here = here.withColumn("rest", F.expr("substring(context, 2)")).join(shorter, ["rest", "next"])
        last = stored(
            here.select(
                "context", "next",
                *[((F.col(k) + PRIOR * F.col(f"less_{k}")) / (F.col(f"all_{k}") + PRIOR)).alias(f"p_{k}") for k in sides],
            )
        )
        model = last if model is None else model.unionByName(last)
    return model.select("context", "next", F.log(F.col("p_a") / F.col("p_r")).alias("ratio"))


def likelihood_difference(urls: DataFrame, examples: DataFrame) -> DataFrame:
    """``address, score`` for the distinct addresses of ``urls``: mean log ratio per character, 0 where nothing is known."""
    model = stored(log_ratios(examples))
    wanted = stored(_grams(urls, "address").groupBy("address", "gram").count())
    grams = wanted.select("gram").distinct()
    longest = grams.select(
        "gram", F.explode(F.sequence(F.lit(0), F.lit(ORDER))).alias("order")
    ).select("gram", "order", F.expr(f"substring(gram, {ORDER + 1} - order, order)").alias("context"), F.expr("right(gram, 1)").alias("next"))
    known = longest.join(model, ["context", "next"]).groupBy("gram").agg(F.max_by("ratio", "order").alias("ratio"))
    total = wanted.join(small(stored(known)), "gram", "left").groupBy("address").agg(
        F.sum(F.coalesce("ratio", F.lit(0.0)) * F.col("count")).alias("ratio"), F.sum("count").alias("n")
    )
    return total.select("address", (F.col("ratio") / F.col("n")).alias("score"))


def calibrated_limit(examples: DataFrame) -> float:
    """The score that tells accepted URLs from rejected ones when their hosts are new to the models.

    Hosts are dealt into two halves; the models of each half score the URLs of
    the other.  The limit lies halfway between the lowest accepted and the
    highest rejected scores (but for ``FALSE_REJECTS`` of each); where these
    overlap, it leaves out ``FALSE_REJECTS`` of the accepted URLs.  Without
    examples of both kinds nothing falls below.
    """
    half = F.pmod(F.xxhash64(F.substring_index("address", "/", 1)), F.lit(2))
    halves = [examples.where(half == k) for k in (0, 1)]
    unseen = [likelihood_difference(halves[k], halves[1 - k]).join(halves[k], "address") for k in (0, 1)]
    score = lambda accepted: F.when(F.col("accepted") == accepted, F.col("score"))
    r = unseen[0].unionByName(unseen[1]).agg(
        F.percentile_approx(score(1), FALSE_REJECTS).alias("accepted"), F.percentile_approx(score(0), 1 - FALSE_REJECTS).alias("rejected")
    ).first()
    if r["accepted"] is None or r["rejected"] is None:
        return float("-inf")
    return min(r["accepted"], (r["accepted"] + r["rejected"]) / 2)


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str]] = RULES, id_col: str = "page_id", url_col: str = "url",
    rejected_words: Sequence[str] = REJECTED_WORDS,
) -> DataFrame:
    """One row per page: id, host, path, rule, verdict (``allow`` or ``block``) and score.

    A rule decides alone; without one, a page is blocked if its score is below
    the calibrated limit.  A page without a host and path scores 0 and is
    allowed, and so is every other page if there are no examples of one kind.
    ``rejected_words`` (letters and digits) only choose examples: hosts without
    any of them are blocked too if their URLs read like those of the examples.
    """
    found = with_address(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"))).withColumn("found", rule_of(rules))
    judged = found.select("id", "host", "path", _address().alias("address"), "found.rule", "found.verdict")
    listed = F.col("host").rlike(rf"(^|[.-])({'|'.join(rejected_words)})([.-]|$)") if rejected_words else F.lit(False)
    accepted = F.when(listed, 0).when(F.col("verdict") == "allow", 1)
    addresses = stored(judged.where("address != ''").groupBy("address").agg(F.min(accepted).alias("accepted")))
    examples = addresses.where("accepted IS NOT NULL")
    scores = likelihood_difference(addresses, examples)
    least = calibrated_limit(examples)
    method = F.when((F.col("address") == "") | (F.coalesce("score", F.lit(0.0)) >= least), "allow").otherwise("block")
    return judged.join(scores, "address", "left").select(
        F.col("id").alias(id_col), "host", "path", "rule", F.coalesce("verdict", method).alias("verdict"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, site rule and verdict of every page's URL."""
    return judge_urls(read(spark, data_dir, "pages"))
