"""The n-gram Jaccard join finds the links and classes that comparing all pairs finds."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pulseboard.llm import components, near_duplicates
from pulseboard.llm.near_duplicates import jaccard_join, least_matches, likely_pairs, one_of_each_class
from tests.llm.tables import documents, odd_documents, prose


def _brute_force(texts: list[str]) -> tuple[list[int], list[int]]:
    """Links per text (to different texts) and the smallest index of each class, from all pairs."""
    words = [tuple(t.split()) for t in texts]
    sets = [{w[k : k + 5] for k in range(len(w) - 4)} for w in words]
    links, label = [set() for _ in texts], list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            either = len(sets[a] | sets[b])
            if words[a] == words[b] or (either and len(sets[a] & sets[b]) / either >= 0.8):
                if words[a] != words[b]:
                    links[a].add(words[b])
                    links[b].add(words[a])
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = [new if x == old else x for x in label]
    return [len(x) for x in links], label


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    out = []
    for _ in range(25):
        own = prose(rng, rng.choice([4, 5, 30, 80, 200])).split()
        for _ in range(rng.choice([1, 2, 6])):
            changed = list(own)
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                changed[rng.randrange(len(changed))] = prose(rng, 1)
            out.append(" ".join(changed))
    return out


def test_links_and_classes_equal_all_pairs(spark, texts):
    links, label = _brute_force(texts)
    got = {r["id"]: r for r in jaccard_join(documents(spark, texts)).collect()}
    assert [got[k]["n_links"] for k in range(len(texts))] == links
    assert [got[k]["class_id"] for k in range(len(texts))] == label


def test_large_groups_are_cut_into_blocks_without_losing_links(spark):
    rng = random.Random(2)
    own = prose(rng, 150).split()
    texts = []
    for k in range(600):
        changed = list(own)
        changed[k % 150] = f"word{k}"
        texts.append(" ".join(changed))
    got = jaccard_join(documents(spark, texts)).collect()
    links, _ = _brute_force(texts)
    assert {r["class_id"] for r in got} == {0}
    assert [r["n_links"] for r in sorted(got, key=lambda r: r["id"])] == links


def test_links_of_large_groups_with_many_differences(spark, monkeypatch):
    """Pairs on both sides of the threshold, in groups that need several blocks of texts and of differences."""
    monkeypatch.setattr(near_duplicates, "DIFFERENCE_BLOCK", 100)
    rng = random.Random(3)
    texts = []
    for length, copies in ((200, 420), (90, 300)):
        own = prose(rng, length).split()
        common = [(rng.randrange(length), f"edit{k}") for k in range(6)]
        for k in range(copies):
            changed = list(own)
            for at, word in rng.sample(common, rng.choice([0, 1, 3])):
                changed[at] = word
            for _ in range(rng.choice([0, 1, 2, 4])):
                changed[rng.randrange(length)] = f"word{rng.randrange(1000)}"
            texts.append(" ".join(changed[: length - rng.choice([0, 0, 5])]))
    links, label = _brute_force(texts)
    assert len(set(links)) > 100
    got = {r["id"]: r for r in jaccard_join(documents(spark, texts)).collect()}
    assert [got[k]["n_links"] for k in range(len(texts))] == links
    assert [got[k]["class_id"] for k in range(len(texts))] == label


def test_odd_rows(spark):
    rows = odd_documents(spark)
    got = jaccard_join(rows).collect()
    assert len(got) == rows.count()
    known = {r["id"]: r for r in got if r["id"] is not None}
    assert known[0]["class_id"] == 0 and known[1]["class_id"] == 1 and known[2]["class_id"] == 2
    assert known[4]["class_id"] == known[5]["class_id"] == 4 and known[4]["n_copies"] == 4
    assert all(r["class_id"] is None for r in got if r["id"] is None)
    kept = one_of_each_class(rows)
    assert kept.columns == rows.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert sorted(i for i in ids if i is not None) == [0, 1, 2, 3, 4, 9, 11, 90]
    assert jaccard_join(documents(spark, [])).count() == 0


def test_pruning_drops_unlikely_pairs_only():
    rng = np.random.default_rng(0)
    base = rng.integers(0, 1 << 32, (2, 96), dtype=np.uint32)
    near = base[0].copy()
    near[rng.random(96) < 0.2] = 7
    signature = np.stack([base[0], base[1], near])
    assert likely_pairs(signature, np.array([0, 0]), np.array([1, 2])).tolist() == [1]
    assert list(least_matches()) == sorted(least_matches()) and least_matches()[96] < 0.8 * 96


def test_few_edges_are_kept_in_few_partitions(spark, monkeypatch):
    """Passes over a small graph don't cost a task for every shuffle partition."""
    kept, store = [], components.stored
    monkeypatch.setattr(components, "stored", lambda df: kept.append(store(df)) or kept[-1])
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.adaptive.coalescePartitions.enabled")}
    spark.conf.set("spark.sql.shuffle.partitions", 30)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        edges = spark.range(60).selectExpr("id AS a", "id + 1 AS b").where("a % 20 != 19")
        found = {r["node"]: r["root"] for r in components.components(edges).collect()}
        assert found == {n: n // 20 * 20 for n in range(60)}
        assert len(kept) > 2 and max(df.rdd.getNumPartitions() for df in kept[1:]) <= 8
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
