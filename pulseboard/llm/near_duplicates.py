"""N-gram Jaccard join: which texts share at least a given part of their word shingles.

Texts are sets of five-word shingles.  The join

1. folds texts of equal words into one, however many copies there are;
2. gives each text MinHash values, and puts texts that agree on all values of a
   band into one bucket; buckets with the same members count once;
3. compares the MinHash values of a bucket's texts a few at a time and drops a
   pair as soon as the posterior probability that its similarity reaches the
   threshold falls below a tolerance (Bayesian pruning); the pairs that remain
   tie texts into candidate groups;
4. finds the exact links inside each candidate group.

A group that fits into one task is compared there.  The texts of a larger one
are first compared with one text of the group, its leader, and go on as what
they differ in.  Two texts that both differ little from the leader are similar
whatever the differences are, so such links are counted from a histogram; only
the others need their differences compared.

Large buckets, and the texts of a group that are left to compare, are cut into
blocks, and each pair of blocks is a piece of work of its own, so no task holds
a whole hot group.  Pairs are never written out: a task returns each text's
number of links and the links that hold its groups together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pulseboard.llm.components import components, local_labels
from pulseboard.llm.groups import in_blocks, whole_groups
from pulseboard.llm.tables import read, row_key, stored, without
from pulseboard.llm.tokens import Words, mix, odd_numbers, pieces, shingles, sums, words

WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 4
HASHES = BANDS * ROWS
STEP = 16
TOLERANCE = 1e-6
BUCKET_BLOCK = 1024
GROUP_BLOCK = 256
DIFFERENCE_BLOCK = 1024
#: Two texts are similar if their shingles together number at least this many times those that only one of them has.
APART = round((1 + THRESHOLD) / (1 - THRESHOLD))


def _identity(found: Words) -> np.ndarray:
    """16 bytes for each text that depend on its words and their order only."""
    n = found.counts
    place = np.arange(len(found.hashes), dtype=np.uint64) - np.repeat(found.first[:-1], n).astype(np.uint64)
    out = np.empty((len(n), 2), ">u8")
    for k, factor in enumerate(odd_numbers(2, 31)):
        out[:, k] = mix(sums(mix(found.hashes * factor + place), found.first) + n.astype(np.uint64))
    return out


def _fixed(rows: np.ndarray) -> pa.Array:
    """Each row of a matrix as one binary value."""
    return pa.FixedSizeBinaryArray.from_buffers(
        pa.binary(rows.shape[1] * rows.itemsize), len(rows), [None, pa.py_buffer(np.ascontiguousarray(rows))]
    ).cast(pa.binary())


def _matrix(column: pa.Array, kind: str) -> np.ndarray:
    """The reverse of ``_fixed``."""
    if not len(column):
        return np.zeros((0, 1), kind)
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), -1)


def minhash(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """``HASHES`` minimum values for each text; texts without shingles have the largest value throughout."""
    out = np.full((len(first) - 1, HASHES), 0xFFFFFFFF, np.uint32)
    full = np.flatnonzero(np.diff(first))
    if len(full):
        short, factors = (values >> np.uint64(32)).astype(np.uint32), odd_numbers(HASHES, 47)
        shifts = (mix(factors) >> np.uint64(32)).astype(np.uint32)
        for k in range(HASHES):
            mixed = (short ^ shifts[k]) * np.uint32(factors[k] >> np.uint64(32) | np.uint64(1))
            mixed ^= mixed >> np.uint32(15)
            out[full, k] = np.minimum.reduceat(mixed, first[full])
    return out


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches, "text"):
        found = words(part.column("text"))
        values, first = shingles(found, WORDS)
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), _fixed(_identity(found)), pa.array(found.counts), _fixed(minhash(values, first))],
            ["id", "node", "n_words", "signature"],
        )


def _bucket_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        values = _matrix(batch.column("signature"), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
        keys = mix((values * odd_numbers(ROWS, 59)).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
        nodes = batch.column("node").take(pa.array(np.repeat(np.arange(len(values)), BANDS)))
        yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), nodes], ["bucket", "node"])


@cache
def least_matches(threshold: float = THRESHOLD, tolerance: float = TOLERANCE) -> tuple[int, ...]:
    """For each number of compared MinHash values, the fewest matches that keep a pair.

    With a uniform prior, the similarity of a pair that matches in m of n
    values is Beta(m + 1, n - m + 1); its upper tail beyond the threshold is
    the chance of at most m successes in n + 1 trials.
    """
    out = []
    for n in range(HASHES + 1):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
        out.append(m)
    return tuple(out)


def likely_pairs(signature: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which of the pairs a-b survive the step by step comparison of their MinHash values."""
    alive, matches, need = np.arange(len(a)), np.zeros(len(a), np.int64), least_matches()
    for k in range(0, HASHES, STEP):
        matches += (signature[a[alive], k : k + STEP] == signature[b[alive], k : k + STEP]).sum(axis=1)
        keep = matches >= need[k + STEP]
        alive, matches = alive[keep], matches[keep]
    return alive


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Edges that tie together the texts of each bucket that are likely to be similar."""
    for table, group in whole_groups(batches, "bucket", "low", "high"):
        signature = _matrix(table.column("signature"), np.uint32)
        own, same = table.column("block").to_numpy(), table.column("low").to_numpy() == table.column("high").to_numpy()
        left, right = [], []
        for apart in range(1, len(group)):
            a = np.flatnonzero(group[apart:] == group[:-apart])
            if not len(a):
                break
            a = a[same[a] | (own[a] != own[a + apart])]
            a = a[likely_pairs(signature, a, a + apart)]
            left.append(a)
            right.append(a + apart)
        if left and sum(map(len, left)):
            label = local_labels(len(group), np.concatenate(left), np.concatenate(right))
            tied = np.flatnonzero(label != np.arange(len(label)))
            node = table.column("node").combine_chunks()
            yield pa.RecordBatch.from_arrays([node.take(pa.array(tied)), node.take(pa.array(label[tied]))], ["a", "b"])


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """The number of common elements of every two of the sets (sorted arrays of distinct values)."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, at, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    keep = times[at] > 1
    column, owner = (np.cumsum(times > 1) - 1)[at[keep]], owner[keep]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    out, width = np.zeros((len(sets), len(sets)), np.int64), 4096
    for low in range(0, int((times > 1).sum()), width):
        part = slice(*np.searchsorted(column, [low, low + width]))
        has = np.zeros((len(sets), width), np.float32)
        has[owner[part], column[part] - low] = 1
        out += (has @ has.T).astype(np.int64)
    return out


def _link_rows(names: list[bytes], similar: np.ndarray) -> dict[str, pa.Array]:
    """Each text's number of links in a matrix of similar texts, and a text that they tie it to."""
    label = local_labels(len(names), *np.nonzero(similar))
    return {"a": pa.array(names, pa.binary()), "b": pa.array([names[k] for k in label], pa.binary()), "links": pa.array(similar.sum(axis=1))}


LINKS = pa.schema([("a", pa.binary()), ("b", pa.binary()), ("links", pa.int64())])
COMPARED = pa.schema([*LINKS, ("root", pa.int64()), ("slack", pa.int64()), ("apart", pa.binary())])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The links of small groups, and for each text of a large one its differences from the leader.

    ``slack`` is ``APART`` times the number of differences, less the text's
    shingles.  Texts x and y differ in what only one of their differences has,
    so they are similar if slack(x) + slack(y) <= 2 * APART * (common differences).
    """
    for table, group in whole_groups(batches, "root", "block"):
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=group[-1] + 1))
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            rows = table.slice(start, stop - start).combine_chunks()
            once = sorted({name: k for k, name in enumerate(rows.column("node").to_pylist())}.values())
            rows = rows.take(once)
            values, first = shingles(words(rows.column("text").combine_chunks()), WORDS)
            sets = [np.unique(values[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]
            sizes, names = np.array([len(s) for s in sets]), rows.column("node").to_pylist()
            if rows.column("size")[0].as_py() <= GROUP_BLOCK:
                common = shared_counts(sets)
                similar = common >= THRESHOLD * (sizes[:, None] + sizes[None, :] - common) - 1e-9
                similar &= (common > 0) & ~np.eye(len(sets), dtype=bool)
                found = _link_rows(names, similar)
            else:
                leader = sets[rows.column("leads").to_pylist().index(True)]
                own = np.flatnonzero(rows.column("own").to_numpy())
                apart = [np.setxor1d(sets[k], leader, assume_unique=True) for k in own]
                found = {
                    "a": pa.array([names[k] for k in own], pa.binary()),
                    "root": rows.column("root").combine_chunks().take(pa.array(own)),
                    "slack": pa.array(APART * np.array([len(d) for d in apart], np.int64) - sizes[own]),
                    "apart": pa.array([d.tobytes() for d in apart], pa.binary()),
                }
            n = len(found["a"])
            yield pa.RecordBatch.from_arrays([found.get(f.name, pa.nulls(n, f.type)) for f in COMPARED], schema=COMPARED)


def _links_by_differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between texts whose slacks alone don't make them similar."""
    for table, group in whole_groups(batches, "root", "low", "high"):
        edges = np.flatnonzero(np.diff(group, prepend=-1, append=group[-1] + 1))
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            rows = table.slice(start, stop - start)
            slack, block = rows.column("slack").to_numpy(), rows.column("block").to_numpy()
            common = shared_counts([np.frombuffer(d, np.uint64) for d in rows.column("apart").to_pylist()])
            both = slack[:, None] + slack[None, :]
            similar = (both > 0) & (both <= 2 * APART * common) & ~np.eye(len(rows), dtype=bool)
            if rows.column("low")[0] != rows.column("high")[0]:
                similar &= block[:, None] != block[None, :]
            found = _link_rows(rows.column("a").to_pylist(), similar)
            yield pa.RecordBatch.from_arrays(list(found.values()), schema=LINKS)


def _large_group_links(texts: DataFrame) -> DataFrame:
    """``a, b, links`` for the texts of large groups (``a, root, slack, apart``)."""
    # One row per group and slack: slacks depend on the lengths of texts, not on how many there are.
    counts = texts.groupBy("root", "slack").agg(F.count("*").alias("n"))
    asked = counts.select("root", (-F.col("slack")).alias("at"), F.lit(0).cast("long").alias("n"), "slack")
    points = counts.select("root", F.col("slack").alias("at"), "n", F.lit(None).cast("long").alias("slack"))
    up_to = F.sum("n").over(Window.partitionBy("root").orderBy("at"))
    certain = points.unionByName(asked).withColumn("certain", up_to).where("slack IS NOT NULL").select("root", "slack", "certain")
    ends = texts.groupBy("root").agg(F.min(F.struct("slack", "a")).alias("nearest"), F.max("slack").alias("widest"))
    by_slack = texts.select("root", "slack", "a").join(certain, ["root", "slack"]).join(ends, "root").select(
        "a",
        # Whatever a text is certain to be similar to, the text with the least slack is too.
        F.when(F.col("slack") + F.col("nearest.slack") <= 0, F.col("nearest.a")).otherwise(F.col("a")).alias("b"),
        (F.col("certain") - (F.col("slack") <= 0).cast("long")).alias("links"),
    )
    open_texts = texts.join(ends, "root").where("slack + widest > 0").select("root", "a", "slack", "apart")
    sizes = open_texts.groupBy("root").agg(F.count("*").alias("size"))
    compared = in_blocks(open_texts.join(sizes, "root"), ["root"], ["a"], F.col("size"), DIFFERENCE_BLOCK)
    by_differences = compared.select("root", "low", "high", "block", "a", "slack", "apart").mapInArrow(
        _links_by_differences, "a binary, b binary, links long"
    )
    return by_slack.unionByName(by_differences)


def jaccard_join(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id, class_id, n_links, n_copies``.

    ``class_id`` is the smallest id among all texts that links connect,
    ``n_links`` the number of different texts whose similarity to this one
    reaches 0.8, and ``n_copies`` the number of rows with the same words (this
    one included).  Texts of fewer than five words only match texts of equal
    words.  A null, empty or blank text matches nothing: its class is its own
    id.  Rows that repeat an id count as copies; a null id stays null and names
    no class.  Other columns are ignored.
    """
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    signed = stored(source.mapInArrow(_signatures, f"id {source.schema['id'].dataType.simpleString()}, node binary, n_words long, signature binary"))
    texts = stored(
        signed.where("n_words > 0").groupBy("node")
        .agg(F.min("id").alias("first_id"), F.count("*").alias("n_copies"), F.max("n_words").alias("n_words"))
    )
    chosen = signed.join(
        texts.where(f"n_words >= {WORDS}").select("node", F.col("first_id").alias("id")), ["node", "id"]
    ).dropDuplicates(["node"]).select("node", "signature")
    distinct = stored(chosen)

    buckets = distinct.mapInArrow(_bucket_keys, "bucket long, node binary")
    members = buckets.groupBy("bucket").agg(
        F.count("*").alias("size"), F.bit_xor(F.xxhash64("node")).alias("who")
    )
    useful = members.where("size > 1").groupBy("size", "who").agg(F.min("bucket").alias("bucket")).drop("who")
    shared = stored(buckets.join(useful, "bucket"))
    compared = in_blocks(shared.join(distinct, "node"), ["bucket"], ["node"], F.col("size"), BUCKET_BLOCK)
    groups = components(
        compared.select("bucket", "low", "high", "block", "node", "signature").mapInArrow(_candidates, "a binary, b binary")
    )

    sizes = groups.groupBy("root").agg(F.count("*").alias("size"))
    wanted = groups.join(sizes, "root").join(texts, "node").select("root", "size", "node", F.col("first_id").alias("id"))
    again = source.join(wanted, "id").mapInArrow(_same_text, "root binary, size long, node binary, text string")
    blocks = F.ceil(F.col("size") / F.lit(GROUP_BLOCK)).cast("int")
    dealt = (
        again.withColumns({"leads": F.col("node") == F.col("root"), "home": F.pmod(F.xxhash64("node"), blocks).cast("int")})
        .withColumn("block", F.explode(F.when(F.col("leads"), F.sequence(F.lit(0), blocks - 1)).otherwise(F.array("home"))))
        .select(F.xxhash64("root").alias("root"), "block", "size", "node", "leads", (F.col("home") == F.col("block")).alias("own"), "text")
        .repartition("root", "block").sortWithinPartitions("root", "block", "node")
    )
    compared = stored(dealt.mapInArrow(_compare, "a binary, b binary, links long, root long, slack long, apart binary"))
    linked, large = compared.where("b IS NOT NULL").select("a", "b", "links"), compared.where("b IS NULL").select("a", "root", "slack", "apart")
    if not large.isEmpty():
        linked = stored(linked.unionByName(_large_group_links(large)))
    classes = components(linked)
    links = linked.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("n_links"))
    named = (
        texts.join(classes, "node", "left").join(links, "node", "left")
        .withColumn("root", F.coalesce("root", "node"))
        .select("node", "root", "first_id", "n_copies", F.coalesce("n_links", F.lit(0)).alias("n_links"))
    )
    labels = named.groupBy("root").agg(F.min("first_id").alias("class_id"))
    known = named.join(labels, "root").drop("root", "first_id")
    return (
        signed.select("id", "node").join(known, "node", "left")
        .select(
            "id",
            F.when(F.col("id").isNotNull(), F.coalesce("class_id", "id")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            F.coalesce("n_copies", F.lit(1)).alias("n_copies"),
        )
    )


def _same_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop rows that only share the id of a wanted text."""
    for part in pieces(batches, "text"):
        found = words(part.column("text"))
        own = _fixed(_identity(found))
        keep = pa.array([a == b for a, b in zip(own.to_pylist(), part.column("node").to_pylist(), strict=True)], pa.bool_())
        yield part.select(["root", "size", "node", "text"]).filter(keep)


def one_of_each_class(docs: DataFrame) -> DataFrame:
    """The documents without near duplicates: of each class, the one with the smallest id stays.

    Documents that match nothing stay.  Rows are told apart by id and text: a
    row without an id stays only if its class has no row with one, and of rows
    that repeat both, one stays.
    """
    found = stored(jaccard_join(docs.withColumn("row", row_key()), "row"))
    left = without(docs, stored(found.where("id != class_id").select(F.col("id").alias("row")).distinct()))
    chosen = found.where("id = class_id AND n_copies > 1").groupBy(F.col("id").alias("row")).count()
    repeated = stored(chosen.where("count > 1").select("row"))
    if repeated.isEmpty():
        return left
    rest = without(left, repeated)
    key = row_key("docs.doc_id", "docs.text") == F.col("again.row")
    once = left.alias("docs").join(repeated.alias("again"), key, "left_semi").dropDuplicates(["doc_id", "text"])
    return rest.unionByName(once)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its class of near duplicates and its number of links."""
    return jaccard_join(read(spark, data_dir, "documents")).withColumnRenamed("id", "doc_id")
