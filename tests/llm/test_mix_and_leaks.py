"""Source mixing against its targets, decontamination against planted questions, and the pipeline as a whole."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

import corpus_pipeline
from pulseboard.llm.decontamination import find_leaks, remove_leaks
from pulseboard.llm.mixing import draw, mixed
from tests.llm.tables import documents, odd_documents, prose

QUESTIONS = "item_id long, text string"


@pytest.fixture(scope="module")
def sources(spark):
    rng = random.Random(14)
    parts = [documents(spark, [prose(rng, 50) for _ in range(n)], first, source=s) for first, n, s in ((0, 800, "web"), (1000, 150, "books"), (2000, 50, "code"))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _tokens(rows) -> Counter:
    out = Counter()
    for r in rows:
        out[r["source"]] += r["_mix"]["n_tokens"]
    return out


def test_repetition_limit(sources):
    rows = draw(sources, repeats=2.0).collect()
    times, tokens = Counter(r["doc_id"] for r in rows), _tokens(rows)
    assert len(times) == 1000 and max(times.values()) == 2
    weights = {r["source"]: r["_mix"]["weight"] for r in rows}
    assert sum(weights.values()) == pytest.approx(1)
    for source, weight in weights.items():
        assert tokens[source] / sum(tokens.values()) == pytest.approx(weight, abs=0.01)


def test_every_stretch_has_the_target_weights(sources):
    rows = sorted(draw(sources).collect(), key=lambda r: r["_mix"]["position"])
    weights = {r["source"]: r["_mix"]["weight"] for r in rows}
    for k in range(4):
        tokens = _tokens(r for r in rows if k / 4 <= r["_mix"]["position"] < (k + 1) / 4)
        for source, weight in weights.items():
            assert tokens[source] / max(sum(tokens.values()), 1) == pytest.approx(weight, abs=0.1)


def test_entropy_and_budget(sources):
    rows = draw(sources, budget=20_000, repeats=None, entropy=0.9).collect()
    weights = {r["source"]: r["_mix"]["weight"] for r in rows}
    assert -sum(w * math.log(w) for w in weights.values()) == pytest.approx(0.9 * math.log(3), abs=0.01)
    tokens = _tokens(rows)
    for source, weight in weights.items():
        assert tokens[source] == pytest.approx(20_000 * weight, abs=101)


def test_impossible_limit_and_characters_as_tokens(spark, sources):
    with pytest.raises(ValueError):
        draw(sources, budget=200_000)
    row = draw(documents(spark, ["火车从北京 to Tokyo きょう, end"])).first()
    assert row["_mix"]["n_tokens"] == 12


def test_odd_rows_of_the_mix(spark):
    rows = odd_documents(spark)
    out = mixed(rows)
    assert out.columns == rows.columns and out.count() >= rows.count()
    assert mixed(documents(spark, [])).count() == 0


QUESTION = "A train leaves Boston at 9 and travels 120 miles in 3 hours before it stops for coffee , how fast did the train travel on average ?"


def test_leaks_with_changed_numbers_and_names(spark):
    rng = random.Random(15)
    noise = lambda: prose(rng, 60)
    changed = QUESTION.replace("Boston", "Denver").replace("120", "350").replace("3 hours", "7 hours").replace("9", "11")
    texts = [
        f"{noise()} {QUESTION} {noise()}", f"{noise()} {changed} {noise()}", noise(),
        f"{noise()} A train leaves Boston at 9 and {noise()}", None, "",
    ]
    asked = spark.createDataFrame([(7, QUESTION), (8, None), (9, "Why ?"), (None, prose(rng, 20))], QUESTIONS)
    docs = documents(spark, texts)
    got = {(r["doc_id"], r["item_id"]): r["changed"] for r in find_leaks(docs, asked).collect()}
    assert got == {(0, 7): False, (1, 7): True}
    assert sorted(r["doc_id"] for r in remove_leaks(docs, asked).collect()) == [2, 3, 4, 5]
    assert find_leaks(documents(spark, []), asked).count() == 0 and find_leaks(docs, asked.limit(0)).count() == 0


def test_questions_of_any_length_and_script(spark):
    """Every question is found where a direct search for its words finds it, and nowhere else."""
    rng = random.Random(17)
    chinese, kana = "一列火车从北京开往上海行驶多少公里需要几个小时", "あいうえおかきくけこさしすせそたちつてと"
    questions = ["Why?", "What is 12 times 15?", "Name the capital of Peru", "多少公里？", "从北京开往上海，需要几个小时？", "きょうはなんようびですか。", *(prose(rng, n) for n in range(1, 12))]
    texts = []
    for _ in range(150):
        parts = [rng.choice([prose(rng, rng.randrange(6)), "".join(rng.choices(chinese + kana, k=9)), "12 times", "the capital"]) for _ in range(4)]
        parts.insert(rng.randrange(5), rng.choice(questions))
        texts.append(rng.choice([" ", "\n", "。", ", "]).join(parts))
    words = lambda text: [w.lower() for w in re.findall("[\u3040-\u9fff]|[0-9]+|[a-zA-Z]+", text)]
    held = lambda q, t: any(t[k : k + len(q)] == q for k in range(len(t) - len(q) + 1))
    expected = {(d, i) for d, t in enumerate(texts) for i, q in enumerate(questions) if held(words(q), words(t))}
    got = find_leaks(documents(spark, texts), spark.createDataFrame(list(enumerate(questions)), QUESTIONS)).collect()
    assert expected <= {(r["doc_id"], r["item_id"]) for r in got}
    assert {(r["doc_id"], r["item_id"]) for r in got if len(words(questions[r["item_id"]])) < 8} == {p for p in expected if len(words(questions[p[1]])) < 8}


def test_odd_rows_of_leaks(spark):
    rows = odd_documents(spark)
    asked = spark.createDataFrame([(1, QUESTION)], QUESTIONS)
    assert remove_leaks(rows, asked).count() == rows.count()
    assert remove_leaks(rows, asked).columns == rows.columns


def test_pipeline_keeps_one_clean_copy_of_each_text(spark, tmp_path):
    rng = random.Random(16)
    good = [". ".join(prose(rng, 12).capitalize() for _ in range(10)) for _ in range(300)]
    texts = [*good, good[0], good[1] + " end", f"{good[2]} {QUESTION}", "too short", None]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, QUESTION)], QUESTIONS).write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {r["doc_id"] for r in out}
    assert ids <= set(range(300)) and len(ids) >= 297 and {0, 1} <= ids
    assert len({(r["shard"], r["slot"]) for r in out}) == len(out)
