"""Nearest vectors, against all cosines."""

from __future__ import annotations

import math

import numpy as np
import pytest

from pulseboard.llm import nearest_vectors
from pulseboard.llm.nearest_vectors import nearest

SCHEMA = "vec_id long, embedding array<double>, id string, part string, score string"


def _frame(spark, rows):
    """Vectors beside columns whose names the search uses inside."""
    return spark.createDataFrame([(i, v, "x", "x", "x") for i, v in rows], SCHEMA)


def _expected(rows, queries, k):
    out = {}
    for query, own in queries:
        cosines = [(-sum(map(float.__mul__, own, v)) / math.sqrt(sum(x * x for x in own) * sum(x * x for x in v)), i) for i, v in rows if i != query]
        out[query] = [(i, -c) for c, i in sorted((round(c, 12), i) for c, i in cosines)[:k]]
    return out


def _by_query(found):
    out: dict[int, list] = {}
    for r in sorted(found.collect(), key=lambda r: (r["query_id"], r["rank"])):
        out.setdefault(r["query_id"], []).append((r["vec_id"], round(r["score"], 12)))
    return out


@pytest.mark.parametrize("numbers", [1 << 22, 64])
def test_equals_all_cosines(spark, monkeypatch, numbers):
    """With close neighbours, many copies of one vector, other lengths of one direction, and one or many blocks."""
    monkeypatch.setattr(nearest_vectors, "BLOCK_NUMBERS", numbers)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(5, 12))
    vectors = [(centres[k % 5] + rng.normal(size=12) * 10.0 ** -(k % 4)).tolist() for k in range(400)]
    vectors += [vectors[0]] * 150 + [[2.0 * x for x in vectors[1]]] * 3
    rows = list(enumerate(vectors))
    queries = rows[::9]
    assert _by_query(nearest(_frame(spark, rows), _frame(spark, queries))) == _expected(rows, queries, 5)


def test_long_vectors(spark):
    rng = np.random.default_rng(2)
    rows = [(k, rng.normal(size=2500).tolist()) for k in range(12)]
    assert _by_query(nearest(_frame(spark, rows), _frame(spark, rows[:3]), k=2)) == _expected(rows, rows[:3], 2)


def test_odd_vectors(spark):
    good = [(1, [1.0, 0.0]), (2, [2.0**600, 2.0**600]), (3, [0.0, 2.0**-600])]
    odd = [(4, None), (5, []), (6, [0.0, 0.0]), (7, [1.0, None]), (8, [1.0, math.nan]), (9, [math.inf, 1.0]), (None, [1.0, 1.0]), (10, [1.0, 2.0, 3.0])]
    rows = _frame(spark, good + good + odd)
    found = _by_query(nearest(rows, rows))
    assert found == {1: [(2, round(0.5**0.5, 12)), (3, 0.0)], 2: [(1, round(0.5**0.5, 12)), (3, round(0.5**0.5, 12))], 3: [(2, round(0.5**0.5, 12)), (1, 0.0)]}
    assert nearest(rows.limit(0), rows.limit(0)).count() == 0 and nearest(rows, rows.limit(0)).count() == 0
