"""Groups of rows as units of work: cut into blocks if large, and read whole from sorted Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def group_numbers(rows: pa.Table | pa.RecordBatch, *keys: str) -> np.ndarray:
    """0 for the rows of the first group, 1 for those of the next, and so on; rows are sorted by the keys."""
    change = np.zeros(len(rows), bool)
    for key in keys:
        column = rows.column(key).to_numpy()
        change[1:] |= column[1:] != column[:-1]
    return np.cumsum(change)


def whole_groups(batches: Iterator[pa.RecordBatch], *keys: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables that hold whole groups of sorted rows, each with its rows' group numbers."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        rows = (pa.concat_tables([held, new]) if held is not None else new).combine_chunks()
        numbers = group_numbers(rows, *keys)
        cut = int(np.searchsorted(numbers, numbers[-1])) if len(rows) else 0
        if cut:
            yield rows.slice(0, cut), numbers[:cut]
        held = rows.slice(cut)
    if held is not None and len(held):
        yield held, group_numbers(held, *keys)


def in_blocks(rows: DataFrame, keys: list[str], item: list[str], size: Column, block: int) -> DataFrame:
    """Bring every two rows of a group into one task, without a task that holds a whole large group.

    A group of more than ``block`` rows is cut into blocks by ``item``, and each
    row occurs once for every pair of blocks (``low, high``) that its own
    (``block``) is part of.  Rows come sorted by keys, pair and item.
    """
    n = F.ceil(size / F.lit(block)).cast("int")
    return (
        rows.withColumns({"block": F.pmod(F.xxhash64(*item), n).cast("int"), "other": F.explode(F.sequence(F.lit(0), n - 1))})
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .drop("other")
        .repartition(*keys, "low", "high")
        .sortWithinPartitions(*keys, "low", "high", *item)
    )
