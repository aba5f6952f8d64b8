"""Removal of repeated strings and lines, against direct searches over all earlier text."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from pulseboard.llm.line_dedup import LEAST_WORDS, remove_repeated_lines
from pulseboard.llm.repeated_strings import remove_repeats
from tests.llm.tables import documents, odd_documents, prose

SIZE = 100


def _remaining(texts: list[bytes]) -> list[bytes]:
    """What stays when every byte of a 100-byte string that starts earlier elsewhere goes."""
    seen, out = set(), []
    for text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - SIZE + 1):
            part = text[at : at + SIZE]
            if part in seen:
                gone[at : at + SIZE] = b"\1" * SIZE
            seen.add(part)
        out.append(bytes(b for b, g in zip(text, gone, strict=True) if not g))
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    passages = [prose(rng, 40) for _ in range(6)] + ["été 漢字 " * 15, "ab" * 130, "x" * 400]
    out = []
    for _ in range(60):
        parts = [prose(rng, rng.choice([3, 30]))]
        for _ in range(rng.choice([0, 1, 3])):
            passage = rng.choice(passages)
            start = rng.randrange(len(passage) // 2)
            parts += [passage[start : start + rng.choice([99, 100, 101, 200, 400])], prose(rng, rng.choice([0, 1, 20]))]
        out.append(rng.choice(["", " "]).join(parts))
    return out


def test_bytes_equal_a_direct_search(spark, texts):
    expected = _remaining([t.encode() for t in texts])
    got = sorted(remove_repeats(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    assert [bytes(r["kept"]) for r in got] == expected
    for row, text in zip(got, texts, strict=True):
        assert len(row["kept"]) + sum(s["to"] - s["from"] for s in row["removed"]) == len(text.encode())
        assert all(a["to"] < b["from"] for a, b in zip(row["removed"], row["removed"][1:], strict=False))


def test_odd_rows_of_strings(spark):
    rows = odd_documents(spark)
    got = {r["doc_id"]: r for r in remove_repeats(rows).collect()}
    assert remove_repeats(rows).count() == rows.count()
    assert bytes(got[0]["kept"]) == b"" and bytes(got[1]["kept"]) == b"" and bytes(got[2]["kept"]) == b" \n\t\n"
    same = [bytes(r["kept"]) for r in remove_repeats(rows).collect() if r["doc_id"] is None]
    assert bytes(got[4]["kept"]) == b"" and max(same, key=len).decode() in [r["text"] for r in rows.collect()]
    assert remove_repeats(documents(spark, [])).count() == 0


def _lines_left(texts: list[str]) -> list[str]:
    """Direct version of the rule: from each line, the longest run that starts earlier goes if it has ten words."""
    earlier, out = {}, []
    for text in texts:
        lines = text.split("\n")
        full = [k for k, line in enumerate(lines) if line.split()]
        own = [lines[k] for k in full]
        gone = set()
        for k, line in enumerate(own):
            for other, at in earlier.get(line, ()):
                n = 0
                while k + n < len(own) and at + n < len(other) and own[k + n] == other[at + n]:
                    n += 1
                if sum(len(x.split()) for x in own[k : k + n]) >= LEAST_WORDS:
                    gone |= set(full[k : k + n])
            earlier.setdefault(line, []).append((own, k))
        out.append("\n".join(line for k, line in enumerate(lines) if k not in gone))
    return out


def test_short_lines_at_the_end_of_a_repeated_passage_go(spark):
    rng = random.Random(6)
    footer = f"{prose(rng, 13)}\nTerms of use\nContact us"
    own = [prose(rng, 12) for _ in range(4)]
    texts = [f"{own[0]}\n{footer}", f"{own[1]}\n{footer}", f"{own[2]}\n{footer}\n{own[3]}", "Terms of use\nContact us"]
    got = {r["doc_id"]: r["text"] for r in remove_repeated_lines(documents(spark, texts)).collect()}
    assert got == {0: texts[0], 1: own[1], 2: f"{own[2]}\n{own[3]}", 3: texts[3]}


def test_lines_equal_a_direct_search(spark):
    rng = random.Random(4)
    shared = [prose(rng, n) for n in (1, 1, 2, 3, 3, 5, 9, 10, 12, 30)]
    texts = ["\n".join(rng.choice([*shared, "", prose(rng, 4)]) for _ in range(rng.choice([0, 1, 5, 30]))) for _ in range(80)]
    got = sorted(remove_repeated_lines(documents(spark, texts)).collect(), key=lambda r: r["doc_id"])
    assert [r["text"] for r in got] == _lines_left(texts)
    assert sum(r["n_removed"] for r in got) > 100


def test_odd_rows_of_lines(spark):
    rows = odd_documents(spark)
    got = remove_repeated_lines(rows)
    assert got.count() == rows.count() and got.where(F.col("text").isNull()).count() == 0
    assert {r["doc_id"]: r["n_removed"] for r in got.collect()}[10] == 3
    assert remove_repeated_lines(documents(spark, [])).count() == 0
