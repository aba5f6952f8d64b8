"""Removal of repeated strings: every byte inside a 100-byte string that starts earlier elsewhere.

Equal strings are neighbours in the order of suffixes.  One order over a corpus
would be one task, so texts are first cut into surroundings of anchors: every
100-byte string belongs to one anchor, a place that depends on the string's
bytes alone, and equal strings have equal anchors.  Surroundings seen before are
repeated as a whole.  The first of each kind meet the others of their anchor in
one task, which leaves out what no other goes on alike, sorts the suffixes of the
rest by linear grouping and compares neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.anchors import LENGTH, PIECE, common_parts, find_anchors
from pulseboard.llm.groups import in_blocks, whole_groups
from pulseboard.llm.suffix_groups import equal_strings
from pulseboard.llm.tables import read, stored
from pulseboard.llm.tokens import pieces, text_bytes

#: Different surroundings of one anchor that are compared at a time.
BLOCK = 8192
#: An anchor's strings are stored as one number: the place of the first, times this, plus how many there are.
PLACES = 128


def _texts(part: pa.RecordBatch) -> Iterator[np.ndarray]:
    data, at = text_bytes(part.column("text"))
    return (data[a:b] for a, b in zip(at[:-1], at[1:], strict=True))


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches, "text", PIECE):
        data, edges = text_bytes(part.column("text"))
        gram, around, first, count = find_anchors(data, edges)
        owner = np.searchsorted(edges, first, side="right") - 1
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(gram.view(np.int64)), pa.array(around.view(np.int64)),
                part.column("id").take(pa.array(owner)), pa.array((first - edges[owner]) * PLACES + count),
            ],
            ["gram", "around", "id", "at"],
        )


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of all strings of each open anchor of a text."""
    for part in pieces(batches, "text"):
        for k, (text, marks) in enumerate(zip(_texts(part), part.column("open"), strict=True)):
            first, count = np.divmod(marks.values.field("at").to_numpy(), PLACES)
            end = first + count + LENGTH - 1
            # A row that only shares the id of the text that was marked may be shorter.
            inside = np.flatnonzero(end <= len(text))
            whole = text.tobytes()
            yield pa.RecordBatch.from_arrays(
                [
                    marks.values.field("gram").take(pa.array(inside)), marks.values.field("size").take(pa.array(inside)),
                    part.column("id").take(pa.array(np.full(len(inside), k))), pa.array(first[inside]),
                    pa.array([whole[a:b] for a, b in zip(first[inside].tolist(), end[inside].tolist(), strict=True)], pa.binary()),
                ],
                ["gram", "size", "id", "at", "bytes"],
            )


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each of the surroundings, from where to where its strings occur earlier around the same anchor."""
    for table, group in whole_groups(batches, "gram", "low", "high"):
        held = table.column("bytes").to_pylist()
        data, ends = np.frombuffer(b"".join(held), np.uint8), np.cumsum([len(b) for b in held])
        low, high = common_parts(data, ends, table.column("gram").to_numpy().view(np.uint64), group)
        wide = np.flatnonzero(high - low >= LENGTH)
        if not len(wide):
            continue
        low, size = low[wide], (high - low)[wide]
        starts = np.cumsum(size) - size
        part = data[np.arange(size.sum()) + np.repeat(low - starts, size)]
        count = size - LENGTH + 1
        row = np.repeat(np.arange(len(wide)), count)
        place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        key = equal_strings(part, LENGTH)[starts[row] + place] * len(held) + group[wide][row]
        # Rows are in order of id and place, so the first of equal strings is the earliest.
        order = np.argsort(key, kind="stable")
        later = np.zeros(len(key), bool)
        later[order[1:]] = key[order[1:]] == key[order[:-1]]
        first = table.column("at").to_numpy()[wide] + low - np.append(0, ends)[wide]
        at = first[row[later]] + place[later]
        # Neighbouring places of one row make one span.
        new = np.flatnonzero((np.diff(row[later], prepend=-1) != 0) | (np.diff(at, prepend=-1) != 1))
        if len(new):
            last = np.append(new[1:], len(at)) - 1
            yield pa.RecordBatch.from_arrays(
                [table.column("id").combine_chunks().take(pa.array(wide[row[later][new]])), pa.array(at[new]), pa.array(at[last] + LENGTH)],
                ["id", "from", "to"],
            )


def by_id(texts: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """Join what was found to the texts, which are dealt by ``key``, a hash of the id that is never null."""
    found = found.select(F.col("id").alias("found_id"), F.xxhash64("id").alias("key"), *[c for c in found.columns if c != "id"])
    return texts.join(found, (texts["key"] == found["key"]) & texts["id"].eqNullSafe(found["found_id"]), how).drop(found["key"], found["found_id"])


def repeated_spans(texts: DataFrame, dealt: DataFrame) -> DataFrame:
    """``id, from, to`` of repeated strings in ``texts`` (``id, text, key``); spans of one text may overlap.

    ``dealt`` has the same rows partitioned by ``key``.  Anchors are found where
    the texts lie, so only the join with open anchors moves texts.
    """
    kind = texts.schema["id"].dataType.simpleString()
    anchors = texts.mapInArrow(_anchor_rows, f"gram long, around long, id {kind}, at long")
    # Most anchors occur once.  Part of the hash is enough to leave them out early, and is cheaper to move.
    short = F.shiftrightunsigned("gram", 24)
    often = anchors.groupBy(short.alias("short")).count().where("count > 1").select("short")
    repeated = stored(anchors.join(often, short == F.col("short"), "left_semi"))
    kinds = repeated.groupBy("gram", "around").agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n"))
    seen = repeated.join(kinds.where("n > 1"), ["gram", "around"]).where(F.struct("id", "at") != F.col("first"))
    first = F.floor(F.col("at") / PLACES)
    whole = seen.select("id", first.alias("from"), (first + F.col("at") % PLACES + LENGTH - 1).alias("to"))

    sizes = kinds.groupBy("gram").agg(F.count("*").alias("size")).where("size > 1")
    marks = (
        kinds.join(sizes, "gram").groupBy("first.id").agg(F.collect_list(F.struct("gram", "size", "first.at")).alias("open"))
    )
    around = by_id(dealt, marks, "inner").mapInArrow(
        _surroundings, f"gram long, size long, id {kind}, at long, bytes binary"
    )
    compared = in_blocks(around, ["gram"], ["id", "at"], F.col("size"), BLOCK)
    return whole.unionByName(compared.mapInArrow(_repeats, f"id {kind}, `from` long, `to` long"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches, "text"):
        kept, removed = [], []
        for text, spans in zip(_texts(part), part.column("spans").to_pylist(), strict=True):
            merged: list[list[int]] = []
            for start, end in sorted((max(0, s["from"]), min(len(text), s["to"])) for s in spans or ()):
                if merged and start <= merged[-1][1]:
                    merged[-1][1] = max(merged[-1][1], end)
                elif start < end:
                    merged.append([start, end])
            edges = [0, *(x for span in merged for x in span), len(text)]
            kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
            removed.append([{"from": a, "to": b} for a, b in merged])
        kind = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(kept, pa.binary()), pa.array(removed, kind)], ["id", "kept", "removed"])


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, ``kept`` (the remaining UTF-8 bytes) and ``removed`` (spans of bytes).

    A byte goes if a 100-byte string around it also starts earlier: in a text
    with a smaller id, or in the same text.  Ids must be unique: rows that share
    one are cut alike; rows without an id come first and stay whole.  Null texts are empty.  A cut may fall inside a
    character, so the rest is bytes, not text.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    texts = texts.withColumn("key", F.xxhash64("id"))
    dealt = texts.repartition("key")  # once, for both joins with what is found
    spans = repeated_spans(texts, dealt).where("id IS NOT NULL").groupBy("id").agg(F.collect_list(F.struct("from", "to")).alias("spans"))
    kind = docs.schema[id_col].dataType.simpleString()
    return by_id(dealt, spans, "left").mapInArrow(
        _cut, f"id {kind}, kept binary, removed array<struct<`from`: long, `to`: long>>"
    ).withColumnRenamed("id", id_col)


def repeated_string_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document: its bytes, how many repeated ones are removed in how many spans, and a digest of the rest."""
    size = lambda spans: F.aggregate(spans, F.lit(0).cast("long"), lambda a, s: a + s["to"] - s["from"])
    found = remove_repeats(read(spark, data_dir, "documents")).select(
        "doc_id", F.octet_length("kept").cast("long").alias("n_kept"), size(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"),
    )
    return found.select("doc_id", (F.col("n_kept") + F.col("n_removed")).alias("n_bytes"), "n_removed", "n_spans", "kept_sha256")
