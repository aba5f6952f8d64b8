"""The stages together, over rows that are easy to lose or to let pass."""

from __future__ import annotations

import os
import random

import corpus_pipeline
from pulseboard.session import checkpoint_dir
from tests.llm.tables import CLASHING, documents, odd_documents, prose


def _run(spark, folder, docs, questions):
    docs.write.parquet(str(folder / "documents.parquet"))
    spark.createDataFrame(questions, "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    before = set(os.listdir(checkpoint_dir(spark)))
    rows = corpus_pipeline.run(spark, str(folder)).collect()
    made = [f for f in set(os.listdir(checkpoint_dir(spark))) - before if f.startswith("corpus-")]
    assert [sorted(os.listdir(os.path.join(checkpoint_dir(spark), f))) for f in made] == [["4"]]
    return rows


def test_rows_are_judged_by_text_not_by_id(spark, tmp_path):
    rng = random.Random(8)
    good, nameless, namesake, question = (prose(rng, 60) for _ in range(4))
    leak = f"{prose(rng, 30)} {question} {prose(rng, 30)}"
    texts = [(1, good), (2, good), (None, nameless), (None, "too short"), (None, leak), (7, namesake), (7, "short too"), (8, leak), (None, good)]
    docs = documents(spark, texts).selectExpr("*", *[f"'x' AS {name}" for name in CLASHING if name not in ("shard", "slot")])
    rows = _run(spark, tmp_path, docs, [(1, question), (2, None), (3, "")])
    assert {(r["doc_id"], r["text"]) for r in rows} == {(1, good), (None, nameless), (7, namesake)}


def test_odd_and_empty_tables(spark, tmp_path):
    for name in ("odd", "empty"):
        (tmp_path / name).mkdir()
    odd = odd_documents(spark)
    kept = {r["doc_id"] for r in _run(spark, tmp_path / "odd", odd, [(1, "Is this one asked?")])}
    assert 4 in kept and 90 in kept and not kept & {0, 1, 2, 5, 9}
    assert _run(spark, tmp_path / "empty", odd.limit(0), []) == []
