"""Periodic runs: stretches of a text that repeat the same few words again and again.

Each text gets a dictionary of basic factors: every stretch of 1, 2, 4, ...
words has a name, and equal stretches of a text have equal names.  If a stretch
occurs again within twice its length, the distance is a candidate period, and
the occurrences that follow at the same distance form one arithmetic
progression.  Each progression is extended to both sides as far as the words
repeat, by comparing names of ever shorter stretches, and equal results are
reported once.  Stretches that occur once in their text have no longer stretch
that repeats, so they leave the dictionary early.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.tokens import pieces

#: A run has this many words at least, and repeats its period this often at least.
LEAST_WORDS, LEAST_PERIODS = 24, 3
RUN = "struct<start: bigint, length: bigint, period: bigint>"


def word_numbers(texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """A number for each word, the same for equal words of one text only, and the first word of each text (and the end)."""
    numbers, first = [], [0]
    for words in texts:
        known: dict[bytes, int] = {}
        base = first[-1]
        numbers.append(np.fromiter((known.setdefault(w, base + len(known)) for w in words), np.int64, len(words)))
        first.append(base + len(words))
    return np.concatenate(numbers) if numbers else np.zeros(0, np.int64), np.array(first)


def basic_factors(numbers: np.ndarray, first: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For 1, 2, 4, ... words: the name of the stretch at each place (-1 if it occurs once), and the places of the others."""
    end = np.repeat(first[1:], np.diff(first))
    places, keys, length = np.arange(len(numbers)), numbers, 1
    while len(places):
        _, name, times = np.unique(keys, return_inverse=True, return_counts=True)
        again = times[name] > 1
        places, names = places[again], np.full(len(numbers), -1, np.int32)
        names[places] = name[again]
        yield names, places
        places = places[places + 2 * length <= end[places]]
        places = places[names[places + length] >= 0]
        keys = names[places].astype(np.int64) * len(numbers) + names[places + length]
        length *= 2


def periodic_runs(numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run, by start and period.

    A run of period p repeats it ``LEAST_PERIODS`` times, so its stretch of the
    first power of two from p on occurs again p words later, and not before.
    """
    factors = list(basic_factors(numbers, first))
    starts, periods = [], []
    for level, (names, places) in enumerate(factors):
        length = 1 << level
        order = np.argsort(names[places], kind="stable")
        at = places[order]
        distance = np.zeros(len(names) + 1, np.int64)
        same = names[at[1:]] == names[at[:-1]]
        distance[at[:-1][same]] = (at[1:] - at[:-1])[same]
        close = np.flatnonzero((distance > length // 2) & (distance <= length))
        # Neighbouring places with the same distance lie in the same run.
        close = close[distance[close - 1] != distance[close]]
        starts.append(close)
        periods.append(distance[close])
    if not starts:
        return (np.zeros(0, np.int64),) * 3
    start, period = np.concatenate(starts), np.concatenate(periods)
    text = np.searchsorted(first, start, side="right") - 1
    low, high = first[text], first[text + 1]
    end = start + period
    for level in range(len(factors) - 1, -1, -1):
        names, step = factors[level][0], 1 << level
        ahead = np.flatnonzero(end + step <= high)
        here = names[end[ahead] - period[ahead]]
        ahead = ahead[(here >= 0) & (here == names[end[ahead]])]
        end[ahead] += step
        back = np.flatnonzero(start - step >= low)
        here = names[start[back] - step]
        back = back[(here >= 0) & (here == names[start[back] - step + period[back]])]
        start[back] -= step
    long = end - start >= np.maximum(LEAST_WORDS, LEAST_PERIODS * period)
    found = np.unique(np.stack([start[long], period[long], end[long] - start[long]], axis=1), axis=0)
    return found[:, 0], found[:, 2], found[:, 1]


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches, "text"):
        texts = [(t or b"").split() for t in pc.cast(part.column("text"), pa.binary()).to_pylist()]
        numbers, first = word_numbers(texts)
        start, length, period = periodic_runs(numbers, first)
        # Words that some run repeats: between a repeated stretch's start and end, the running sum is positive.
        change = np.zeros(len(numbers) + 1, np.int64)
        np.add.at(change, start + period, 1)
        np.add.at(change, start + length, -1)
        repeated = np.cumsum(change[:-1]) > 0
        kept = []
        for words, a, b in zip(texts, first[:-1], first[1:], strict=True):
            gone = repeated[a:b]
            kept.append(b" ".join([w for w, g in zip(words, gone, strict=True) if not g] if gone.any() else words))
        edges = np.searchsorted(start, first)
        text = np.repeat(np.arange(len(texts)), np.diff(edges))
        runs = pa.StructArray.from_arrays([pa.array(start - first[text]), pa.array(length), pa.array(period)], ["start", "length", "period"])
        yield pa.RecordBatch.from_arrays(
            [part.column("id"), pa.ListArray.from_arrays(pa.array(edges, pa.int32()), runs), pa.array(kept, pa.binary()).cast(pa.string())],
            ["id", "runs", "collapsed"],
        )


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, ``runs`` (start, length, period, counted in words from 0) and ``collapsed``.

    Words are runs of characters other than ASCII white space.  A run is a
    stretch of at least 24 words that repeats its smallest period at least three
    times and that no neighbouring word continues.  ``collapsed`` has the words
    of the text, joined by one space, without those that only repeat a period.
    A null, empty or blank text has no runs and collapses to an empty one.
    Repeated rows and null ids are reported row by row; other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_reports, f"id {kind}, runs array<{RUN}>, collapsed string")
        .withColumnRenamed("id", id_col)
    )


def _strongest() -> Column:
    """The run that repeats its period most often; ties go to the smallest start, then period."""
    ranked = F.transform(
        "runs", lambda r: F.struct((r["length"] / r["period"]).alias("times"), (-r["start"]).alias("s"), (-r["period"]).alias("p"), r.alias("run"))
    )
    return F.array_max(ranked)["run"]


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, its most repetitive run, and digests of all runs and of the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    listed = F.when(F.size("runs") > 0, F.concat(F.array_join(lines, "\n"), F.lit("\n"))).otherwise("")
    return (
        collapse_runs(docs).withColumn("top", _strongest())
        .select(
            "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
            F.expr("1000 * top.length div top.period").alias("exponent_milli"),
            F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
        )
    )
