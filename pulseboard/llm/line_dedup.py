"""Line dedup: runs of lines that occur in the corpus before are deleted.

Texts are sequences of line IDs.  Their suffixes are sorted by prefix doubling:
from the rank of every suffix by its first k lines follows that by its first 2k
lines, with one distributed sort of the distinct pairs of ranks.  Suffixes with
a common prefix are an interval of that order; the earliest keeps its lines,
the others lose theirs.  Lines that occur once leave the work at the start, and
longer prefixes follow only where shorter ones repeat.

A repeated run of any length is covered by short ones: from each of its lines
the shortest run with enough words, and up to each of its lines the shortest
such run.  These occur earlier wherever the whole run does, so only they are
compared, and together they delete all of it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import read, stored
from pulseboard.llm.tokens import SPACE, pieces, span_hashes, text_bytes

#: Words that a repeated run of lines must have.  The shortest runs that have them are of as many lines at most.
LEAST_WORDS = 10


def _line_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every line with a word: its text, place among these lines, ID, and the lines of the shortest run from here and up to here.

    The run up to a line is 0 if it is also the run from its own first line.
    """
    for part in pieces(batches, "text"):
        data, at = text_bytes(part.column("text"))
        word = ~SPACE[data]
        begins = word & np.append(True, ~word[:-1]) if len(data) else word
        heads = at[:-1][at[:-1] < at[1:]]
        begins[heads] = word[heads]
        words = np.concatenate([[0], np.cumsum(begins)])
        breaks = np.flatnonzero(data == 10)
        starts = np.unique(np.concatenate([at[:-1], breaks + 1]))
        starts = starts[starts < len(data)]
        line_end = np.append(breaks, len(data))[np.searchsorted(breaks, starts)]
        ends = np.minimum(line_end, at[np.searchsorted(at, starts, side="right")])
        full = words[ends] > words[starts]
        starts, ends = starts[full], ends[full]
        first = np.searchsorted(starts, at)
        owner = np.searchsorted(at, starts, side="right") - 1
        # The run from a line ends with the line that completes the least number of words.
        last = np.searchsorted(words[ends], words[starts] + LEAST_WORDS)
        line = np.arange(len(starts))
        need = np.where(last < first[owner + 1], last - line + 1, 0)
        # The run up to a line begins with the last line from which the words are enough.
        begin = np.searchsorted(words[starts], words[ends] - LEAST_WORDS, side="right") - 1
        back = np.where(begin >= first[owner], line - begin + 1, 0)
        back[(back > 0) & (need[begin] == back)] = 0
        yield pa.RecordBatch.from_arrays(
            [
                part.column("id").take(pa.array(owner)), pa.array(np.arange(len(starts)) - first[owner]),
                pa.array(span_hashes(data, starts, ends).view(np.int64)), pa.array(need), pa.array(back),
            ],
            ["id", "at", "line", "need", "back"],
        )


def _ranked(rows: DataFrame, *keys: str) -> DataFrame:
    """``id, at, rank`` of the rows whose keys repeat; ranks are in the order of the keys."""
    repeated = rows.groupBy(*keys).count().where("count > 1").select(*keys)
    ranks = stored(repeated.orderBy(*keys).withColumn("new_rank", F.monotonically_increasing_id()))
    return stored(rows.join(ranks, list(keys)).select("id", "at", F.col("new_rank").alias("rank")))


def _beside(ranks: DataFrame, offset) -> DataFrame:
    """Ranks under the place that lies ``offset`` lines before them."""
    return ranks.select("id", (F.col("at") - offset).alias("at"), F.col("rank").alias("next_rank"))


def repeated_lines(texts: DataFrame) -> DataFrame:
    """``id, from, to``: runs of lines (places among the lines with a word) that occur earlier; they overlap, and cover all that do."""
    kind = texts.schema["id"].dataType.simpleString()
    lines = texts.mapInArrow(_line_rows, f"id {kind}, at long, line long, need long, back long")
    repeated = stored(lines.join(lines.groupBy("line").count().where("count > 1").select("line"), "line"))
    up_to = repeated.where("back > 0").select("id", (F.col("at") - F.col("back") + 1).alias("at"), F.col("back").alias("need"))
    shortest = repeated.where("need > 0").select("id", "at", "need").unionByName(up_to)
    ranks, runs, length = _ranked(repeated, "line"), None, 1
    while length <= LEAST_WORDS:
        # Two prefixes of this length, the second ending with the run, cover any run of up to twice the length.
        heads = shortest.where((F.col("need") >= length) & (F.col("need") < 2 * length)).join(ranks, ["id", "at"])
        tails = ranks.select("id", F.col("at").alias("tail"), F.col("rank").alias("next_rank"))
        found = heads.withColumn("tail", F.col("at") + F.col("need") - length).join(tails, ["id", "tail"]).drop("tail")
        runs = found if runs is None else runs.unionByName(found)
        if 2 * length > LEAST_WORDS or ranks.isEmpty():
            break
        ranks = _ranked(ranks.join(_beside(ranks, length), ["id", "at"]), "rank", "next_rank")
        length *= 2
    runs = stored(runs)
    interval = ["need", "rank", "next_rank"]
    first = runs.groupBy(*interval).agg(F.min(F.struct("id", "at")).alias("first"), F.count("*").alias("n")).where("n > 1")
    return runs.join(first, interval).where(F.struct("id", "at") != F.col("first")).select(
        "id", F.col("at").alias("from"), (F.col("at") + F.col("need")).alias("to")
    )


def _delete(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches, "text"):
        texts, counts = [], []
        for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
            lines = text.split("\n")
            full = [k for k, line in enumerate(lines) if line.strip(" \t\n\x0b\x0c\r")]
            gone = {full[k] for s in spans or () for k in range(s["from"], min(s["to"], len(full)))}
            texts.append("\n".join(line for k, line in enumerate(lines) if k not in gone) if gone else text)
            counts.append((len(full), len(gone), sum(k - 1 not in gone for k in gone)))
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), *[pa.array([c[k] for c in counts], pa.int64()) for k in range(3)], pa.array(texts, pa.string())],
            ["id", "n_lines", "n_removed", "n_runs", "text"],
        )


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_lines, n_removed, n_runs and the remaining text.

    A run of lines with at least ten words goes, as far as it is the same, if it
    also starts earlier: in a text with a smaller id, or in the same one.  Lines without a word are not
    counted and stay.  Null texts are empty; texts without an id stay whole.
    Ids must be unique: rows that share one are cut alike.
    """
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    spans = repeated_lines(texts.where("id IS NOT NULL")).groupBy("id").agg(F.collect_set(F.struct("from", "to")).alias("spans"))
    kind = docs.schema[id_col].dataType.simpleString()
    return texts.join(spans, "id", "left").mapInArrow(
        _delete, f"id {kind}, n_lines long, n_removed long, n_runs long, text string"
    ).withColumnRenamed("id", id_col)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that occur before it in the corpus."""
    return remove_repeated_lines(read(spark, data_dir, "documents"))
