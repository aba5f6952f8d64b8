"""K-d tree partitioning: shards of near equal size whose documents have similar metadata.

Documents are points in a space of metadata (language, source, length).  A node
of the tree is split at a weighted median along its widest dimension, again and
again, until every leaf holds its share of the bytes.  A median is found by
narrowing: bytes are summed in bins of the node's range, the bin that holds the
median becomes the range, and so on, so a pass returns at most ``BINS`` rows per
node whatever the number of documents.

Equal texts stay together.  Large groups of them are placed first, each whole in
the emptiest shard, and the tree deals the other documents by the room that is left.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pulseboard.llm.tables import packed, read, small, stored

SHARDS = 40
ROW_BYTES = 16
DIMENSIONS = ("lang", "source", "length")
#: Bits of a coordinate that tell the value along a dimension; the other 42 tell texts of one value apart.
VALUE_BITS = 20
BINS = 1 << 10
PASSES = 7
#: Groups of equal texts from this part of a shard on are placed before the others; there are at most SHARDS / GROUP_SHARE.
GROUP_SHARE = 0.05
#: Documents numbered by one task at a time.
SLOT_BLOCK = 50_000


def _coordinate(value: Column, tie: Column) -> Column:
    return F.shiftleft(value, 62 - VALUE_BITS).bitwiseOR(F.shiftrightunsigned(tie, VALUE_BITS + 2))


def _large_groups(groups: DataFrame, total: int, shards: int) -> tuple[dict[tuple, int], list[float]]:
    """The shard of each large group that fits into one, and the room that is left in each shard."""
    room = [total / shards] * shards
    large = groups.where((F.col("group_bytes") > GROUP_SHARE * total / shards) & (F.col("group_bytes") <= total / shards))
    placed = {}
    for r in sorted(large.select("text_hash", "text_crc32", "group_bytes").collect(), key=lambda r: (-r["group_bytes"], r["text_hash"])):
        emptiest = max(range(shards), key=room.__getitem__)
        placed[r["text_hash"], r["text_crc32"]] = emptiest
        room[emptiest] -= r["group_bytes"]
    return placed, [max(x, 0.0) for x in room]


def _points(rows: DataFrame, groups: DataFrame, shard_bytes: float) -> DataFrame:
    """Rows with one long per dimension.  Equal texts have equal coordinates unless they fill more than a shard."""
    name = lambda c: F.shiftrightunsigned(F.xxhash64(F.coalesce(F.col(c), F.lit(""))), 64 - VALUE_BITS)
    length = F.least(F.lit((1 << VALUE_BITS) - 1), (F.log2("size") * (1 << (VALUE_BITS - 6))).cast("long"))
    tie = F.when(F.col("group_bytes") <= shard_bytes, F.xxhash64("text_hash", "text_crc32")).otherwise(F.xxhash64("text_hash", "row"))
    return (
        rows.drop("lang", "source").join(groups, ["text_hash", "text_crc32"])
        .withColumn("tie", tie)
        .select(
            "row", "id", "size", "text_crc32", "text_hash",
            *[_coordinate(v, F.col("tie")).alias(d) for d, v in (("lang", name("lang")), ("source", name("source")), ("length", length))],
        )
    )


def _split(points: DataFrame, leaves: dict[int, range], room: list[float]) -> dict[int, tuple[str, int]]:
    """For each node that must be split: its widest dimension, and the first coordinate of its right half."""
    nodes = [n for n, shards in leaves.items() if len(shards) > 1]
    inside = points.where(F.col("node").isin(nodes))
    spread = inside.groupBy("node").agg(
        F.sum("size").alias("bytes"), *[F.min(d).alias(f"min_{d}") for d in DIMENSIONS], *[F.max(d).alias(f"max_{d}") for d in DIMENSIONS]
    ).collect()
    state = {}
    for r in spread:
        # Ties of one value are no width: only the value bits count.
        wide = max(DIMENSIONS, key=lambda d: (r[f"max_{d}"] >> (62 - VALUE_BITS)) - (r[f"min_{d}"] >> (62 - VALUE_BITS)))
        shards = leaves[r["node"]]
        left, both = (sum(room[k] for k in part) for part in (shards[: len(shards) // 2], shards))
        goal = r["bytes"] * (left / both if both else 0.5)
        state[r["node"]] = {"by": wide, "low": r[f"min_{wide}"], "high": r[f"max_{wide}"] + 1, "goal": goal, "before": 0, "cut": None}
    for _ in range(PASSES):
        open_nodes = {n: s for n, s in state.items() if s["cut"] is None}
        if not open_nodes:
            break
        at, low, width = F.lit(None).cast("long"), F.lit(None).cast("long"), F.lit(None).cast("long")
        for n, s in open_nodes.items():
            here = F.col("node") == n
            at = F.when(here, F.col(s["by"])).otherwise(at)
            low = F.when(here, F.lit(s["low"])).otherwise(low)
            width = F.when(here, F.lit(-(-(s["high"] - s["low"]) // BINS))).otherwise(width)
        placed = inside.select("node", "size", at.alias("at"), low.alias("low"), width.alias("width"))
        filled = (
            placed.withColumn("bin", F.expr("(at - low) div width"))
            .where(f"at IS NOT NULL AND at >= low AND bin < {BINS}")
            .groupBy("node", "bin").agg(F.sum("size").alias("bytes"))
        )
        bins = defaultdict(list)
        for node, b, size in filled.collect():
            bins[node].append((b, size))
        for node, sizes in bins.items():
            s = open_nodes[node]
            width = -(-(s["high"] - s["low"]) // BINS)
            for b, size in sorted(sizes):
                if s["before"] + size >= s["goal"]:
                    break
                s["before"] += size
            start = s["low"] + b * width
            if width == 1:
                # One coordinate is left: it goes to the side that comes closer to the goal.
                s["cut"] = start + (s["goal"] - s["before"] > size / 2)
            else:
                s["low"], s["high"] = start, min(start + width, s["high"])
    return {n: (s["by"], s["cut"]) for n, s in state.items()}


def kd_shards(docs: DataFrame, shards: int = SHARDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, size, text_crc32, shard (from 0) and slot (place in the shard, from 0).

    Size is the text's UTF-8 bytes plus 16; a null text has none.  Shards have
    nearly equal sizes.  Equal texts share a shard; only a group that is larger
    than a shard is split.  (If most bytes are in groups of nearly a shard's size,
    shards can't be equal.)  Null ids, languages and sources are values like
    others, and repeated rows are placed one by one.
    """
    keys = [F.col(k) if k in docs.columns else F.lit(None).cast("string").alias(k) for k in ("lang", "source")]
    text = F.encode(F.coalesce(F.col(text_col), F.lit("")), "utf-8")
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), *keys,
            (F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("text_hash"),
        )
    )
    n_rows, total = rows.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    groups = rows.groupBy("text_hash", "text_crc32").agg(
        F.sum("size").alias("group_bytes"), F.min("lang").alias("lang"), F.min("source").alias("source")
    )
    chosen, room = _large_groups(groups, total, shards)
    placed = docs.sparkSession.createDataFrame([(*k, n) for k, n in chosen.items()], "text_hash long, text_crc32 long, fixed int")
    points = _points(rows, groups, total / shards).join(F.broadcast(placed), ["text_hash", "text_crc32"], "left").drop("text_hash")
    # Node -1 holds what is placed already.
    points = stored(packed(points.withColumn("node", F.when(F.col("fixed").isNull(), 0).otherwise(-1)), n_rows))
    leaves = {0: range(shards)}
    while total and any(len(k) > 1 for k in leaves.values()):
        cuts, node, below = _split(points, leaves, room), F.lit(-1), {}
        for n, k in leaves.items():
            if len(k) > 1 and n in cuts:
                by, cut = cuts[n]
                node = F.when(F.col("node") == n, F.when(F.col(by) < cut, 2 * n + 1).otherwise(2 * n + 2)).otherwise(node)
                below |= {2 * n + 1: k[: len(k) // 2], 2 * n + 2: k[len(k) // 2 :]}
            elif len(k) == 1:
                node = F.when(F.col("node") == n, F.lit(n)).otherwise(node)
                below[n] = k
        points, leaves = stored(points.withColumn("node", node)), below
    shard = F.coalesce("fixed", F.lit(0))
    for n, k in leaves.items():
        shard = F.when(F.col("node") == n, F.lit(k[0])).otherwise(shard)
    return with_slots(points.select("row", F.col("id").alias(id_col), "size", "text_crc32", shard.alias("shard"))).drop("row")


def with_slots(placed: DataFrame) -> DataFrame:
    """Number the rows of each shard without gaps: blocks of a shard are numbered apart and shifted by what precedes them."""
    blocks = max(1, placed.count() // SLOT_BLOCK)
    cut = placed.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int"))
    before = W.partitionBy("shard").orderBy("block").rowsBetween(W.unboundedPreceding, -1)
    starts = cut.groupBy("shard", "block").count().select(
        "shard", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start")
    )
    inside = W.partitionBy("shard", "block").orderBy("row")
    return (
        cut.withColumn("place", F.row_number().over(inside) - 1)
        .join(small(stored(starts)), ["shard", "block"])
        .withColumn("slot", (F.col("start") + F.col("place")).cast("long"))
        .drop("block", "start", "place")
    )


def with_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` with ``shard`` and ``slot``.  Rows of equal id and text get the places of these, one each.

    Ids alone would gather all rows without one in a single task.
    """
    places = kd_shards(docs, shards).groupBy(F.xxhash64("doc_id", "text_crc32").alias("_key")).agg(
        F.collect_list(F.struct("shard", "slot")).alias("_places")
    )
    key = F.xxhash64("doc_id", F.crc32(F.encode(F.coalesce("text", F.lit("")), "utf-8")))
    turn = F.row_number().over(W.partitionBy("_key").orderBy("_key"))
    return (
        docs.withColumn("_key", key).join(places, "_key").withColumn("_place", F.get("_places", turn - 1))
        .select(*[c for c in docs.columns if c not in ("shard", "slot")], "_place.shard", "_place.slot")
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 40 shards of near equal bytes."""
    return kd_shards(read(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
