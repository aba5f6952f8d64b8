"""Periodic runs of words, against a search through all periods."""

from __future__ import annotations

import random

from pulseboard.llm.periodic_runs import collapse_runs, run_digests
from tests.llm.tables import documents, odd_documents


def _runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch in which words one period apart are equal, unless a smaller period has the same stretch."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 3 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(24, 3 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def _texts(rng: random.Random) -> list[str]:
    out = []
    for _ in range(150):
        words: list[str] = []
        for _ in range(rng.randint(0, 6)):
            part = [rng.choice(rng.choice(["ab", "abcdef"])) for _ in range(rng.randint(1, 14))]
            words += (part * rng.randint(1, 15))[: rng.randint(1, 90)]
        out.append(rng.choice([" ", "\n", " \t"]).join(words))
    return out


def test_runs_and_collapsed_text_equal_a_direct_search(spark):
    texts = _texts(random.Random(7))
    got = {r["doc_id"]: r for r in collapse_runs(documents(spark, texts)).collect()}
    assert any(len(r["runs"]) > 1 for r in got.values())
    for k, text in enumerate(texts):
        words, expected = text.split(), _runs(text.split())
        assert [tuple(r) for r in got[k]["runs"]] == expected
        gone = {i for start, length, period in expected for i in range(start + period, start + length)}
        assert got[k]["collapsed"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_strongest_run_and_ties(spark):
    texts = ["x " * 30 + "y " * 30, "a b " * 15 + "c d " * 20, "no run here"]
    got = {r["doc_id"]: r for r in run_digests(documents(spark, texts)).collect()}
    assert (got[0]["start"], got[0]["length"], got[0]["period"], got[0]["exponent_milli"]) == (0, 30, 1, 30_000)
    assert (got[1]["start"], got[1]["length"], got[1]["period"]) == (30, 40, 2)
    assert (got[2]["n_runs"], got[2]["start"], got[2]["exponent_milli"]) == (0, None, None)


def test_odd_rows(spark):
    rows = odd_documents(spark)
    got = collapse_runs(rows).collect()
    assert len(got) == rows.count()
    by_id = {r["doc_id"]: r for r in got}
    assert all(by_id[k]["collapsed"] == "" and by_id[k]["runs"] == [] for k in (0, 1, 2))
    assert [tuple(r) for r in by_id[10]["runs"]] == [(0, 180, 60)] and [tuple(r) for r in by_id[11]["runs"]] == [(0, 50, 1)]
    assert run_digests(rows.limit(0)).count() == 0
