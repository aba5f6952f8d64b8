"""Suffix order and equal strings, against plain sorting and comparison."""

from __future__ import annotations

import random

import numpy as np
import pytest

from pulseboard.llm import suffix_groups


@pytest.mark.parametrize("wide", [1, 3, 48])
def test_order_equals_plain_sorting(monkeypatch, wide):
    monkeypatch.setattr(suffix_groups, "WIDE", wide)
    rng = random.Random(wide)
    texts = [b"", b"a", b"\0" * 300, b"ab" * 200, bytes(range(256)), bytes(range(255, -1, -1)) * 2]
    for letters in (1, 2, 3, 26):
        texts += [bytes(rng.randrange(letters) for _ in range(rng.randrange(400))) for _ in range(60)]
    for text in texts:
        got = suffix_groups.suffix_order(np.frombuffer(text, np.uint8)).tolist()
        assert got == sorted(range(len(text)), key=lambda i: text[i:])


def test_equal_strings_share_a_number():
    rng = random.Random(6)
    parts = [bytes(rng.choices(b"abc ", k=20)) for _ in range(8)]
    for size in (1, 5, 12):
        text = b"".join(rng.choices(parts, k=60))
        numbers = suffix_groups.equal_strings(np.frombuffer(text, np.uint8), size).tolist()
        strings = [text[i : i + size] for i in range(len(text) - size + 1)]
        assert len(numbers) == len(strings)
        assert len(set(zip(numbers, strings, strict=True))) == len(set(numbers)) == len(set(strings))
    assert len(suffix_groups.equal_strings(np.frombuffer(b"abc", np.uint8), 4)) == 0
