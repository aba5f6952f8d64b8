"""Benchmark decontamination by templates.

Numbers, units and names are replaced by typed placeholders, so a question with
other numbers or names has the same template.  Windows of the template are
joined to those of the benchmark by hash; the values behind the placeholders
must then map one to one between the question and the document.  Questions
shorter than a window have one window of their whole length and are found word
for word only: their templates would fit too much.  Chinese and Japanese
characters are words of their own, as these scripts don't part words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import read, row_key, small, stored, without
from pulseboard.llm.tokens import mix, odd_numbers, pieces, span_hashes, text_bytes

WINDOW = 8
#: Words that a window must have besides placeholders.
LITERALS = 3
#: Part of a question's windows that a document must hold.
SHARE = 0.5
#: Part of the distinct values behind a question's placeholders that may stand for one value each.
CONSISTENT = 0.8
#: Units of measure and money, which count as such after a number.
UNITS = (
    "mm cm m km inch inches foot feet yard yards mile miles g kg mg gram grams ton tons pound pounds ounce ounces "
    "l ml liter liters litre litres gallon gallons s sec second seconds min minute minutes h hour hours day days "
    "week weeks month months year years percent degree degrees dollar dollars cent cents euro euros kmh mph"
).split()

_SEPARATOR, _LETTER, _DIGIT, _CHARACTER = 0, 1, 2, 3
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(0x80, 0x100)]] = _LETTER
_KIND[48:58] = _DIGIT
_NUMBER, _UNIT, _NAME = odd_numbers(3, 71)


def _unit_hashes() -> np.ndarray:
    at = np.concatenate([[0], np.cumsum([len(u) for u in UNITS])])
    return np.sort(span_hashes(np.frombuffer("".join(UNITS).encode(), np.uint8), at[:-1], at[1:]))


def templates(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words in lower case, their template, the value behind each placeholder (else 0), and each text's first word."""
    data, at = text_bytes(column)
    kind = _KIND[data]
    after, before = np.append(data[1:], 0), np.append(0, data[:-1])
    # Typographic quotes, dashes and spaces are three bytes, signs such as the degree are two.
    mark = (data == 0xE2) & (after == 0x80)
    sign = data == 0xC2
    for shift, found in ((0, mark), (1, mark), (2, mark), (0, sign), (1, sign)):
        kind[np.minimum(np.flatnonzero(found) + shift, max(len(data) - 1, 0))] = _SEPARATOR
    # Chinese and Japanese characters are U+3040 to U+9FFF, after a block of punctuation; wide forms of ASCII punctuation follow much later.
    third = np.append(after[1:], 0)
    begins_wide = (data >= 0xE3) & (data <= 0xE9)
    wide_mark = ((data == 0xE3) & (after == 0x80)) | (
        (data == 0xEF) & (((after == 0xBC) & ((third <= 0x8F) | ((third >= 0x9A) & (third <= 0xA0)) | (third >= 0xBB))) | ((after == 0xBD) & (third >= 0x9B)))
    )
    begins_wide &= ~wide_mark
    for found, what in ((begins_wide, _CHARACTER), (wide_mark, _SEPARATOR)):
        for shift in range(3):
            kind[np.minimum(np.flatnonzero(found) + shift, max(len(data) - 1, 0))] = what
    digit = _KIND == _DIGIT
    kind[((data == 44) | (data == 46)) & digit[before] & digit[after]] = _DIGIT
    begins = kind != _SEPARATOR
    breaks = (kind[1:] != kind[:-1]) | begins_wide[1:]
    begins[1:] &= breaks
    heads = at[:-1][at[:-1] < at[1:]]
    begins[heads] = kind[heads] != _SEPARATOR
    starts = np.flatnonzero(begins)
    change = np.append(np.flatnonzero(breaks) + 1, len(data))
    if not len(starts):
        none = np.zeros(0, np.uint64)
        return none, none, none, np.zeros(len(column) + 1, np.int64)
    ends = np.minimum(change[np.searchsorted(change, starts, side="right")], at[np.searchsorted(at, starts, side="right")])

    accented = (before == 0xC3) & (data >= 0x80) & (data <= 0x9E)
    upper = ((data >= 65) & (data <= 90)) | accented
    hashes = span_hashes(data + 32 * upper.astype(np.uint8), starts, ends)
    number = kind[starts] == _DIGIT
    name = upper[starts] | ((data[starts] == 0xC3) & upper[np.minimum(starts + 1, len(data) - 1)])
    first = np.searchsorted(starts, at)
    unit = np.zeros(len(starts), bool)
    unit[1:] = number[:-1]
    unit[first[:-1][first[:-1] < first[1:]]] = False
    unit[unit] = np.isin(hashes[unit], _unit_hashes())
    template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, hashes)))
    return hashes, template, np.where(number | unit | name, hashes, 0).astype(np.uint64), first


def _windows(column: pa.Array, short: Iterable[int] | None) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Hash, text, place and the values behind the placeholders, for words as they are and for their template.

    ``short`` lists lengths below ``WINDOW`` whose windows are wanted as well;
    with None, each text that is shorter than a window gives its whole length.
    """
    plain, template, values, first = templates(column)
    counts = np.diff(first)

    def places(n: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        text = np.repeat(np.arange(len(n)), n)
        place = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return text, place, place + first[text]

    def hashed(words: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
        total = np.full(len(at), length, np.uint64)
        for k, factor in enumerate(odd_numbers(length, 83)):
            total += words[at + k] * factor
        return mix(total)

    text, place, at = places(np.maximum(counts - WINDOW + 1, 0))
    none = np.zeros((len(at), WINDOW), np.uint64)
    yield hashed(plain, at, WINDOW), text, place, none
    behind = np.stack([values[at + k] for k in range(WINDOW)], axis=1) if len(at) else none
    keep = (behind == 0).sum(axis=1) >= LITERALS
    yield hashed(template, at[keep], WINDOW), text[keep], place[keep], behind[keep]
    for length in range(1, WINDOW) if short is None else short:
        text, place, at = places((counts == length).astype(np.int64) if short is None else np.maximum(counts - length + 1, 0))
        yield hashed(plain, at, length), text, place, np.zeros((len(at), WINDOW), np.uint64)


def _window_rows(bits=None, short: Iterable[int] | None = None) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows ``id, hash, at, behind`` of all windows, or of those whose bit is set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            for hashes, text, place, behind in _windows(part.column("text"), short):
                if bits is not None:
                    known = bits.value
                    low = (hashes & np.uint64(len(known) * 8 - 1)).astype(np.int64)
                    hit = np.flatnonzero(known[low >> 3] >> (low & 7).astype(np.uint8) & 1)
                    hashes, text, place, behind = hashes[hit], text[hit], place[hit], behind[hit]
                if len(hashes):
                    lists = pa.ListArray.from_arrays(
                        pa.array(np.arange(len(behind) + 1, dtype=np.int32) * WINDOW), pa.array(behind.ravel().view(np.int64))
                    )
                    yield pa.RecordBatch.from_arrays(
                        [part.column("id").take(pa.array(text)), pa.array(hashes.view(np.int64)), pa.array(place), lists],
                        ["id", "hash", "at", "behind"],
                    )

    return rows


def _known_bits(windows: DataFrame) -> np.ndarray:
    """A bit for each hash of the benchmark: 1 MB at least and 16 MB at most, whatever the benchmark's size.

    It only spares the join most of the documents' windows; the join decides.
    """
    size = 1 << min(27, max(23, (windows.count() * 16).bit_length()))
    low = F.col("hash").bitwiseAND(F.lit(size - 1))
    found = windows.groupBy(F.shiftright(low, 3).alias("byte")).agg(F.expr("bit_or(shiftleft(1, int(hash & 7)))").alias("bits"))
    bits = np.zeros(size // 8, np.uint8)
    rows = found.toPandas()
    bits[rows["byte"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.uint8)
    return bits


def _short_lengths(questions: DataFrame) -> set[int]:
    """The numbers of words below ``WINDOW`` that questions have."""

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in pieces(batches, "text"):
            yield pa.RecordBatch.from_arrays([pa.array(np.diff(templates(part.column("text"))[3]))], ["n"])

    return {r["n"] for r in questions.mapInArrow(lengths, "n long").where(F.col("n").between(1, WINDOW - 1)).distinct().collect()}


def find_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", item_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """``id, item, share, changed`` for each document that holds at least half of a benchmark question.

    ``share`` is the part of the question's windows that the document has,
    ``changed`` is true if numbers, units or names differ.  Questions of fewer
    than eight words are found word for word, whatever punctuation stands between.
    Null or empty texts match nothing; rows of one id count as one document.
    """
    rows = lambda df, key: df.select(F.col(key).alias("id"), F.col(text_col).alias("text"))
    schema = lambda df, key: f"id {df.schema[key].dataType.simpleString()}, hash long, at long, behind array<bigint>"
    asked = stored(rows(benchmark, item_col).mapInArrow(_window_rows(), schema(benchmark, item_col)))
    bits = docs.sparkSession.sparkContext.broadcast(_known_bits(asked))
    short = sorted(_short_lengths(rows(benchmark, item_col)))
    held = rows(docs, id_col).mapInArrow(_window_rows(bits, short), schema(docs, id_col))
    questions = asked.select("hash", F.col("id").alias("item"), F.col("at").alias("item_at"), F.col("behind").alias("item_behind"))
    sizes = asked.groupBy(F.col("id").alias("item")).agg(F.countDistinct("at").alias("windows"))
    pairs = F.filter(F.arrays_zip("item_behind", "behind"), lambda p: p["item_behind"] != 0)
    runs = (
        held.join(small(questions), "hash")
        .groupBy("id", "item", (F.col("at") - F.col("item_at")).alias("shift"))
        .agg(F.collect_set("item_at").alias("places"), F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"))
    )
    one_to_one = lambda side: F.size(F.array_distinct(F.transform("pairs", lambda p: p[side]))) >= CONSISTENT * F.size("pairs")
    return (
        runs.where(one_to_one("item_behind") & one_to_one("behind"))
        .withColumn("changed", F.exists("pairs", lambda p: p["item_behind"] != p["behind"]))
        .select("id", "item", "changed", F.explode("places").alias("place"))
        .groupBy("id", "item").agg(F.countDistinct("place").alias("n"), F.max("changed").alias("changed"))
        .join(sizes, "item").withColumn("share", F.col("n") / F.col("windows")).where(F.col("share") >= SHARE)
        .select(F.col("id").alias(id_col), F.col("item").alias(item_col), "share", "changed")
    )


def remove_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark question.  Each row is searched by itself, whatever its id."""
    leaks = find_leaks(docs.select(row_key().alias("row"), "text"), benchmark, "row").select("row").distinct()
    return without(docs, stored(leaks))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark questions, verbatim or with other numbers, units or names."""
    return find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
