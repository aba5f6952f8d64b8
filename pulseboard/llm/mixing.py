"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens to the power of an exponent
between 0 (all sources alike) and 1 (as they are), normalised.  The exponent is
found by bisection, so that the weights reach a target entropy or so that no
source is repeated more often than a limit allows.  The weights are then
realised as passes over each source: every pass has a permutation of the
source's blocks, and the last pass ends where the source's token budget does.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pulseboard.llm.tables import read, small, stored

REPEATS = 2.0
#: Tokens of a block at most, and blocks of a source at least, so that small sources too are spread over the whole mix.
BLOCK_TOKENS, BLOCKS = 1_000_000, 1000
#: A pass of the bisection tests this many exponents inside the interval at once.
PROBES = 15
PASSES = 9


def _exponent(shares: DataFrame, budget_share: float | None, repeats: float | None, entropy: float | None) -> float:
    """The least exponent within the repetition limit, or the greatest that reaches the entropy (part of its maximum)."""
    low, high = 0.0, 1.0
    for _ in range(PASSES):
        tests = [low + (high - low) * (k + 1) / (PROBES + 1) for k in range(PROBES)]
        power = lambda a: F.pow("share", F.lit(a))
        r = shares.agg(
            F.count("*").alias("n"), F.min("share").alias("min"), F.max("share").alias("max"),
            *[F.sum(power(a)).alias(f"z{k}") for k, a in enumerate(tests)],
            *[F.sum(power(a) * F.log("share")).alias(f"e{k}") for k, a in enumerate(tests)],
        ).first()
        if not r["n"]:
            return 1.0

        def enough(k: int, a: float) -> bool:
            """Whether the exponent may be the greater end of the interval."""
            if entropy is not None:
                return math.log(r[f"z{k}"]) - a * r[f"e{k}"] / r[f"z{k}"] < entropy * math.log(r["n"])
            most = r["min"] ** (a - 1)
            return most * (budget_share / r[f"z{k}"] if budget_share else r["max"] ** (1 - a)) <= repeats

        first = next((k for k, a in enumerate(tests) if enough(k, a)), PROBES)
        low, high = ([low] + tests)[first], (tests + [high])[first]
    return low if entropy is not None else high


def _keys(text: Column, id_column: Column) -> dict[str, Column]:
    # Chinese and Japanese have no spaces between words, so each character counts.
    apart = F.regexp_replace(F.coalesce(text, F.lit("")), "([\u3040-\u9fff])", " $1 ")
    return {"_key": F.xxhash64(id_column, text), "_tokens": F.size(F.array_remove(F.split(apart, "[ \\t-\\r]+"), ""))}


def _block_order() -> Column:
    """The place of a row's block in the permutation of a pass."""
    return F.xxhash64(F.pmod("_key", "n_blocks"), "source", "epoch")


def plan(rows: DataFrame, budget: int | None = None, repeats: float | None = REPEATS, entropy: float | None = None) -> DataFrame:
    """One row per source: its weight, number of passes, and where the last pass ends.

    ``rows`` has ``source, _key, _tokens``.  Without a budget, the mix is the
    smallest that holds every document at least once.  A budget that no mix can
    fill within the repetition limit is an error.
    """
    totals = stored(rows.groupBy("source").agg(F.greatest(F.sum("_tokens"), F.lit(1)).cast("double").alias("tokens")))
    whole = totals.agg(F.sum("tokens")).first()[0] or 1.0
    if budget and repeats and entropy is None and budget > repeats * whole:
        raise ValueError(f"{budget} tokens need more than {repeats} passes over the {whole:.0f} there are.")
    shares = totals.withColumn("share", F.col("tokens") / whole)
    exponent = _exponent(shares, budget / whole if budget else None, repeats, entropy)
    weighted = shares.withColumn("power", F.pow("share", F.lit(exponent)))
    r = weighted.agg(F.sum("power").alias("z"), F.max(F.col("tokens") / F.col("power")).alias("most")).first()
    draws = float(budget) if budget else (r["most"] or 0.0) * (r["z"] or 0.0)
    passes = F.col("power") / F.lit(r["z"] or 1.0) * draws / F.col("tokens")
    # A pass that is full but for rounding is full.
    sources = weighted.select(
        "source", "tokens", (F.col("power") / F.lit(r["z"] or 1.0)).alias("weight"), F.round(passes, 9).alias("passes"),
        F.greatest(F.ceil(F.col("tokens") / BLOCK_TOKENS), F.lit(BLOCKS)).alias("n_blocks"),
    ).withColumn("epoch", F.floor("passes").cast("int")).withColumn("left", (F.col("passes") - F.col("epoch")) * F.col("tokens"))
    sources = stored(sources)

    blocks = rows.join(small(sources), "source").where("left > 0").withColumn("order", _block_order())
    running = W.partitionBy("source").orderBy("order")
    ends = blocks.groupBy("source", "order", "left").agg(F.sum("_tokens").alias("n")).withColumn("until", F.sum("n").over(running))
    last = ends.where("until >= left").groupBy("source").agg(
        F.min("order").alias("last_order"), F.min_by(F.col("left") - F.col("until") + F.col("n"), "order").alias("rest")
    )
    last = stored(last)
    inside = W.partitionBy("source").orderBy("_key").rangeBetween(W.unboundedPreceding, 0)
    edge = (
        blocks.join(small(last), "source").where("order = last_order").withColumn("until", F.sum("_tokens").over(inside))
        .where("until <= rest").groupBy("source").agg(F.max("_key").alias("last_key"))
    )
    return stored(sources.join(last.drop("rest"), "source", "left").join(edge, "source", "left"))


def draw(
    docs: DataFrame, budget: int | None = None, repeats: float | None = REPEATS, entropy: float | None = None,
    id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The rows of ``docs``, each as often as the mix takes it, with ``_mix``: weight, epoch, block, position, n_tokens.

    Read in order of ``position`` (0 to 1), every stretch of the mix has the
    target weights.  Tokens are words, and Chinese and Japanese characters.  A null source is a source of its own;
    texts without words cost nothing and are drawn with their block; repeated
    rows are drawn together.  Only the plan, one row per source, is joined to
    the documents, so texts are never shuffled.
    """
    keyed = docs.withColumns(_keys(F.col(text_col), F.col(id_col)) | {"_source": F.coalesce(F.col(source_col), F.lit(""))})
    rows = stored(keyed.select(F.col("_source").alias("source"), "_key", "_tokens"))
    steps = small(plan(rows, budget, repeats, entropy)).select(F.col("source").alias("_source"), F.struct("*").alias("_plan"))
    drawn = keyed.join(steps, "_source").withColumn("_epoch", F.explode(F.sequence(F.lit(0), F.col("_plan.epoch"))))
    block = F.pmod(F.col("_key"), F.col("_plan.n_blocks"))
    order = F.xxhash64(block, "_source", "_epoch")
    drawn = drawn.withColumns({"_block": block, "_order": order})
    in_last = (F.col("_order") < F.col("_plan.last_order")) | (
        (F.col("_order") == F.col("_plan.last_order")) & (F.col("_key") <= F.col("_plan.last_key"))
    )
    taken = drawn.where((F.col("_epoch") < F.col("_plan.epoch")) | (F.coalesce(in_last, F.lit(False)) & (F.col("_plan.left") > 0)))
    place = F.col("_order") / F.lit(2.0**64) + 0.5
    return taken.select(
        *docs.columns,
        F.struct(
            F.col("_plan.weight").alias("weight"), F.col("_epoch").alias("epoch"), F.col("_block").alias("block"),
            ((F.col("_epoch") + place) / F.greatest("_plan.passes", F.col("_epoch") + place)).alias("position"),
            F.col("_tokens").alias("n_tokens"),
        ).alias("_mix"),
    )


def mixed(docs: DataFrame) -> DataFrame:
    """The documents in their mix: all of them, those of small sources up to ``REPEATS`` times."""
    return draw(docs).drop("_mix")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row for each time that the mix takes a document, with its source's weight and its position in the mix."""
    return draw(read(spark, data_dir, "documents")).select("doc_id", "source", "_mix.*")
