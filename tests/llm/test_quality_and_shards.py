"""Quality rules against plain counts and planted junk; shards against what they promise."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pulseboard.llm.quality import CONSISTENCY, CORE, STEPS, VECTOR, judge, keep_good, robust_estimates
from pulseboard.llm.sharding import kd_shards, with_shards
from tests.llm.tables import documents, odd_documents, prose


def _counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    times, covered = Counter(windows), set()
    for k, window in enumerate(windows):
        if times[window] > 1:
            covered |= set(range(k, k + 5))
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_equal_plain_counts(spark):
    rng = random.Random(6)
    pool = [prose(rng, n) for n in (1, 4, 5, 6, 7)] + ["a", "a a a a a a a", "#*$ %&|<>", "漢字 \U0001f600", "\x0b\x0c", " x"]
    texts = [None, "", *[rng.choice([" ", "\n", "\n\n"]).join(rng.choices(pool, k=rng.randrange(14))) for _ in range(200)]]
    got = sorted(judge(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    for row, text in zip(got, texts, strict=True):
        n_words, _, _, _, repeated = expected = _counts(text)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == expected
        assert row["base_failed"] == (n_words < 10 or 100 * repeated > 20 * n_words)


def test_outliers_go_and_ordinary_texts_stay(spark):
    rng = random.Random(7)
    good = [". ".join(prose(rng, 12).capitalize() for _ in range(rng.randrange(4, 40))) for _ in range(600)]
    junk = [" ".join(rng.choice(["$$$", "###", "<<>>", "|*|", "WIN", "NOW!!!"]) + str(rng.random()) for _ in range(80)) for _ in range(60)]
    kept = {r["doc_id"]: r["kept"] for r in judge(documents(spark, good + junk)).collect()}
    assert sum(kept[k] for k in range(600)) >= 597
    assert not any(kept[k] for k in range(600, 660))
    assert keep_good(documents(spark, good + junk)).count() == sum(kept.values())


def test_small_sources_are_judged_by_their_language(spark):
    """A source of junk alone has no good texts to compare with, nor does one of a few good ones."""
    rng = random.Random(9)
    good = lambda n: [". ".join(prose(rng, 12).capitalize() for _ in range(rng.randrange(4, 40))) for _ in range(n)]
    junk = [" ".join(rng.choice(["$$$", "###", "<<>>", "|*|", "WIN", "NOW!!!"]) + str(rng.random()) for _ in range(80)) for _ in range(50)]
    groups = [("web", good(600)), ("spam", junk), ("notes", good(50)), ("mixed", good(25) + junk[:25])]
    docs = documents(spark, [])
    for k, (source, texts) in enumerate(groups):
        docs = docs.unionByName(documents(spark, texts, 1000 * k, source=source))
    kept = Counter((r["doc_id"] // 1000, r["doc_id"] % 1000 >= 25) for r in judge(docs).where("kept").collect())
    assert kept[1, False] == kept[1, True] == kept[3, True] == 0
    assert kept[2, False] + kept[2, True] >= 49 and kept[3, False] >= 24


def test_estimate_equals_a_plain_one(spark):
    """Centre and covariance of the core, against the same steps in NumPy."""
    rng = np.random.default_rng(3)
    names = list(VECTOR)
    rows = rng.normal(size=(4000, 5)) @ rng.normal(size=(5, 5)) + 3
    rows[:400] += 40
    frame = spark.createDataFrame([("a", *map(float, row)) for row in rows], ["cohort", *names])
    got = robust_estimates(frame).first()
    centre, spread = np.median(rows, axis=0), np.diag(np.subtract(*np.percentile(rows, [75, 25], axis=0)) / 1.349)
    for _ in range(STEPS):
        distance = (np.linalg.solve(spread, (rows - centre).T) ** 2).sum(axis=0)
        core = rows[distance <= np.quantile(distance, CORE)]
        centre = core.mean(axis=0)
        spread = np.linalg.cholesky(np.cov(core.T, bias=True) * CONSISTENCY + np.diag([v**2 for v in VECTOR.values()]))
    assert [got[f"mean_{n}"] for n in names] == pytest.approx(centre, abs=0.05)
    assert [got[f"l_{i}_{j}"] for i in range(5) for j in range(i + 1)] == pytest.approx([spread[i, j] for i in range(5) for j in range(i + 1)], abs=0.05)


def test_rows_are_judged_by_their_text_not_their_id(spark):
    rng = random.Random(10)
    good = [prose(rng, 60) for _ in range(5)]
    rows = documents(spark, [(1, good[0]), (1, "too short"), (None, "short"), (None, good[1]), (2, None), (3, good[2])])
    assert sorted(r["text"] for r in keep_good(rows).collect()) == sorted(good[:3])


def test_odd_rows_of_quality_rules(spark):
    rows = odd_documents(spark)
    assert judge(rows).count() == rows.count()
    assert keep_good(rows).columns == rows.columns
    assert judge(documents(spark, [])).count() == 0 and keep_good(documents(spark, [])).count() == 0


def test_shards_are_of_equal_bytes_with_gapless_slots(spark):
    rng = random.Random(8)
    texts = [prose(rng, rng.choice([2, 20, 60])) for _ in range(4000)]
    texts += [texts[0]] * 2000
    rows = kd_shards(documents(spark, texts).withColumn("lang", F.element_at(F.array(F.lit("en"), F.lit("de")), (F.col("doc_id") % 2 + 1).cast("int"))), 40).collect()
    assert len(rows) == 6000
    sizes, slots = Counter(), {}
    for r in rows:
        data = texts[r["doc_id"]].encode()
        assert r["size"] == len(data) + 16 and r["text_crc32"] == zlib.crc32(data)
        sizes[r["shard"]] += r["size"]
        slots.setdefault(r["shard"], []).append(r["slot"])
    assert set(sizes) == set(range(40))
    assert max(sizes.values()) - min(sizes.values()) < 0.1 * sum(sizes.values()) / 40
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_equal_texts_share_a_shard(spark):
    """Groups from two copies to nearly a shard stay whole, one that is larger than a shard is split, and sizes stay near equal."""
    rng = random.Random(11)
    texts = [prose(rng, 30) for _ in range(3000)]
    for copies in (2, 5, 20, 100, 300, 560, 2500):
        texts += [prose(rng, 30)] * copies
    shards, sizes = {}, Counter()
    for r in kd_shards(documents(spark, texts), 10).collect():
        shards.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
        sizes[r["shard"]] += r["size"]
    assert [len(s) for s in shards.values()].count(1) == len(shards) - 1 and len(shards[texts[-1]]) > 1
    assert len(sizes) == 10 and max(sizes.values()) - min(sizes.values()) < 0.05 * sum(sizes.values()) / 10


def test_odd_rows_of_shards(spark):
    rows = odd_documents(spark)
    placed = with_shards(rows.drop("shard", "slot"), 4)
    assert placed.count() == rows.count()
    assert placed.select("shard", "slot").distinct().count() == rows.count()
    assert kd_shards(documents(spark, [])).count() == 0 and with_shards(documents(spark, [])).count() == 0
