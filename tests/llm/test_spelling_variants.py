"""Words at one letter's distance, against all words that one change can make."""

from __future__ import annotations

import random
import re
from collections import Counter

from pulseboard.llm.spelling_variants import spelling_variants
from tests.llm.tables import documents, odd_documents

LETTERS = "abnéz"


def _changed(word: str) -> set[str]:
    """All strings that one added, missing or replaced letter makes of the word."""
    cuts = range(len(word) + 1)
    added = {word[:i] + a + word[i:] for i in cuts for a in LETTERS}
    replaced = {word[:i] + a + word[i + 1 :] for i in cuts[:-1] for a in LETTERS}
    return (added | replaced | {word[:i] + word[i + 1 :] for i in cuts[:-1]}) - {word}


def _expected(texts: list[str | None]) -> dict[str, tuple]:
    found = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", (t or "").replace("A", "a")))
    n = {w: times for w, times in found.items() if len(w) >= 7 and times >= 2}
    near = {w: sorted(_changed(w) & n.keys(), key=lambda v: (-n[v], v)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 10 * n[w] else None for w in n}

    def root(word: str) -> str:
        return root(form[word]) if form[word] else word

    return {w: (form[w], root(w), n[w], len(near[w]), n[form[w]] if form[w] else None) for w in n}


def test_equals_a_direct_search(spark):
    rng, texts = random.Random(2), [None, "", "Abnabna " * 3]
    for _ in range(40):
        # Words of few letters, often doubled, so that a missing letter can stand in several places.
        word = "".join(rng.choice(LETTERS) * rng.choice([1, 1, 2, 3]) for _ in range(6))
        texts.append(f"{word} " * rng.choice([2, 3, 400]))
        for other in rng.sample(sorted(_changed(word)), 6):
            texts.append(f"{other}, " * rng.choice([1, 2, 30, 40]))
            texts.append(f"{rng.choice(sorted(_changed(other)))}\n" * rng.choice([2, 3]))
    expected = _expected(texts)
    assert any(root != form for form, root, *_ in expected.values() if form)
    assert {r["word"]: tuple(r)[1:] for r in spelling_variants(documents(spark, texts)).collect()} == expected


def test_ties_go_to_the_first_word(spark):
    row = spelling_variants(documents(spark, ["bananaz " * 20 + "bananab " * 20 + "bananan " * 2])).where("word = 'bananan'").first()
    assert (row["form"], row["n_near"], row["form_n"]) == ("bananab", 2, 20)


def test_odd_rows(spark):
    rows = odd_documents(spark)
    assert spelling_variants(rows).count() == spelling_variants(rows).select("word").distinct().count()
    assert spelling_variants(rows.limit(0)).count() == 0
