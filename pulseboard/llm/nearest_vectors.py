"""Nearest vectors by cosine, exactly: a block matrix join of queries and candidates.

Queries and candidates are cut into blocks, and each pair of blocks is a tile of
its own.  A tile holds its queries and reads its candidates in batches.  Both
are rounded to 8-bit whole numbers, whose products give every cosine up to a
known error.  Only pairs that may still be among a query's best within that
error are computed anew in double precision, and each query keeps its best in a
heap.  The heaps of a query's tiles are merged at the end.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from pulseboard.llm.groups import group_numbers
from pulseboard.llm.tables import read, stored

NEAREST = 5
#: One row in this many is a query.
QUERY_STEP = 50
#: Numbers in a block of queries; with 64 dimensions, 65,536 queries.
BLOCK_NUMBERS = 1 << 22
#: Queries and candidates whose products are in memory at once.
TILE_QUERIES, TILE_CANDIDATES = 1024, 4096
#: Sums of this many products of 8-bit numbers are exact as 32-bit floats.
EXACT_SUM = 1024
#: Covers the rounding of 32-bit floats.
SLACK = 1e-5


class Rounded:
    """Vectors of one length, the same at unit length as 8-bit numbers, and how far these are off."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        # A power of two changes no digit, and keeps the squares of very large and small numbers in range.
        _, exponent = np.frexp(np.abs(vectors).max(axis=1))
        self.ids, self.vectors = ids, np.ldexp(vectors.astype(np.float64), -exponent[:, None])
        self.norms = np.sqrt((self.vectors**2).sum(axis=1))
        unit = self.vectors / self.norms[:, None]
        self.scale = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.scale[:, None]).astype(np.int8)
        self.error = np.sqrt(((unit - self.codes * self.scale[:, None]) ** 2).sum(axis=1))


def products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """All products of the rows of two 8-bit matrices; 32-bit floats hold them exactly and multiply fastest."""
    parts = [a[:, k : k + EXACT_SUM].astype(np.float32) @ b[:, k : k + EXACT_SUM].astype(np.float32).T for k in range(0, a.shape[1], EXACT_SUM)]
    return parts[0] if len(parts) == 1 else sum(p.astype(np.float64) for p in parts)


def search(queries: Rounded, heaps: list[list[tuple[float, int]]], candidates: Rounded, k: int) -> None:
    """Put the candidates that are among a query's ``k`` best so far into its heap of (cosine, -id)."""
    about = products(queries.codes, candidates.codes) * candidates.scale.astype(np.float32)
    known = np.flatnonzero(np.isin(candidates.ids, queries.ids))
    own, column = np.nonzero(queries.ids[:, None] == candidates.ids[known][None, :])
    about[own, known[column]] = -np.inf
    error = queries.error + (1 + queries.error) * candidates.error.max() + SLACK
    least = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    if about.shape[1] > k:
        # The k-th best of this batch is a limit too.
        best = np.partition(about, -k, axis=1)[:, -k] * queries.scale
        least = np.maximum(least, best - error)
    row, column = np.nonzero((about >= ((least - error) / queries.scale)[:, None]) & (about > -np.inf))
    for low in range(0, len(row), 1 << 16):
        q, c = row[low : low + (1 << 16)], column[low : low + (1 << 16)]
        cosine = (queries.vectors[q] * candidates.vectors[c]).sum(axis=1) / (queries.norms[q] * candidates.norms[c])
        for heap, pair in zip([heaps[i] for i in q], zip(cosine.tolist(), (-candidates.ids[c]).tolist(), strict=True), strict=True):
            if len(heap) < k:
                heapq.heappush(heap, pair)
            elif pair > heap[0]:
                heapq.heapreplace(heap, pair)


def _tiles(k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The best of each query within its tile; a tile's queries come before its candidates."""

    def results(parts: list[Rounded], rows: list[np.ndarray], heaps: list[list]) -> pa.RecordBatch:
        ids, numbers = np.concatenate([p.ids for p in parts]), np.concatenate(rows)
        times = [len(heap) for heap in heaps]
        flat = [pair for heap in heaps for pair in heap]
        columns = [np.repeat(ids, times), np.repeat(numbers, times), [-pair[1] for pair in flat], [pair[0] for pair in flat]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(),) * 3 + (pa.float64(),), strict=True)], ["query_id", "query_row", "id", "score"])

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, parts, rows, heaps = None, [], [], []
        for batch in batches:
            if not len(batch):
                continue
            numbers = group_numbers(batch, "dims", "block", "part", "candidate")
            edges = np.flatnonzero(np.diff(numbers, prepend=-1, append=numbers[-1] + 1))
            for start, stop in zip(edges[:-1], edges[1:], strict=True):
                *here, candidate = (batch.column(c)[start].as_py() for c in ("dims", "block", "part", "candidate"))
                step = TILE_CANDIDATES if candidate else TILE_QUERIES
                for low in range(start, stop, step):
                    some = batch.slice(low, min(stop - low, step))
                    if here != tile:
                        if heaps:
                            yield results(parts, rows, heaps)
                        tile, parts, rows, heaps = here, [], [], []
                    if candidate and not heaps:
                        continue
                    values = some.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1)
                    found = Rounded(some.column("id").to_numpy(), values)
                    if not candidate:
                        parts.append(found)
                        rows.append(some.column("row").to_numpy())
                        heaps += [[] for _ in range(len(some))]
                        continue
                    first = 0
                    for part in parts:
                        search(part, heaps[first : first + len(part.ids)], found, k)
                        first += len(part.ids)
        if heaps:
            yield results(parts, rows, heaps)

    return tiles


def _usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector")).where("id IS NOT NULL")
    odd = "exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    return rows.where(f"vector IS NOT NULL AND NOT {odd} AND exists(vector, x -> x != 0)").distinct()


def nearest(vectors: DataFrame, queries: DataFrame, k: int = NEAREST, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, <id_col>, score``: the ``k`` vectors of greatest cosine for each query, best first.

    Ties go to the smaller id.  Rows with the query's own id are no candidates.
    A query with fewer than ``k`` candidates gets them all, one without gets no
    row.  Vectors that are null, zero or hold null or non-finite numbers take no
    part, nor do rows without an id; vectors of different length are not
    compared.  Rows that repeat id and vector count once.  Ids are whole numbers.
    """
    # Of equal vectors only the smallest ids can be among the best, so a vector that fills the table costs no more than others.
    equal = W.partitionBy("vector").orderBy("id")
    candidates = _usable(vectors, id_col, vector_col).withColumn("place", F.row_number().over(equal)).where(F.col("place") <= k + 1).drop("place")
    asked = stored(_usable(queries, id_col, vector_col).withColumns({"dims": F.size("vector"), "row": F.monotonically_increasing_id()}))
    blocks = -(-(asked.agg(F.sum("dims")).first()[0] or 1) // BLOCK_NUMBERS)
    parts = -(-int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) // blocks)

    block, part = F.pmod(F.col("row"), F.lit(blocks)).cast("int"), F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    held = asked.select("id", "vector", "dims", "row", block.alias("block"), every(parts).alias("part"), F.lit(0).alias("candidate"))
    read_by = candidates.select(
        "id", "vector", F.size("vector").alias("dims"), F.lit(0).cast("long").alias("row"), every(blocks).alias("block"), part.alias("part"), F.lit(1).alias("candidate")
    )
    tile = ["dims", "block", "part"]
    found = (
        held.unionByName(read_by).repartition(*tile).sortWithinPartitions(*tile, "candidate")
        .mapInArrow(_tiles(k), "query_id long, query_row long, id long, score double")
    )
    order = W.partitionBy("query_row").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_col), "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where(f"vec_id % {QUERY_STEP} = 0"))
