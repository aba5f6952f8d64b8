"""Secret scans: patterns against a direct search, and random strings beside sensitive words.

All credentials here are made up for the tests.
"""

from __future__ import annotations

import base64
import random
import re
import string

from pulseboard.llm.secret_scan import find_secrets, scan
from tests.llm.tables import documents, odd_documents, prose


def _by_patterns(text: str) -> set[tuple[int, str, int]]:
    out = set()
    for kind, pattern, group, least in (
        ("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
        ("access", r"AKIA[A-Z0-9]+", 0, 18),
        ("hex", r"[0-9a-f]+", 0, 16),
    ):
        out |= {(m.start(), kind, m.end()) for m in re.finditer(pattern, text, re.A) if len(m[group]) >= least}
    return out


def test_patterns_equal_a_direct_search(spark):
    rng = random.Random(12)
    pool = ["password", "PassWd", "toKen", "api_key", "apikey", "secret", "AKIA", "AKIAAKIA", ":", " = ", '"', "'", " ", "\n", "deadbeef", "0123456789", "ABCDEFGH1234", "x.y-z/", "é", "\U0001f600"]
    texts = ["".join(rng.choices(pool, k=rng.randrange(60))) for _ in range(400)]
    for row in scan(documents(spark, texts)).collect():
        found = {(s["start"], s["kind"], s["end"]) for s in row["spans"]}
        assert {x for x in found if x[1] != "novel"} == _by_patterns(texts[row["doc_id"]])


def test_random_strings_beside_sensitive_words():
    rng = random.Random(13)
    letters = string.ascii_letters + string.digits
    caught = 0
    for _ in range(100):
        value = "".join(rng.choices(letters, k=32))
        text = f"{prose(rng, 30)}\nauthorization bearer {value}\n{prose(rng, 30)}"
        caught += any(kind == 3 and text[a:b] == value for a, kind, b in find_secrets(text))
    assert caught >= 98
    plain = "the session_key_for_authentication_of_users and client_secret_of_the_authorization_server2 are names"
    assert find_secrets(plain) == []
    assert find_secrets(f"{prose(rng, 200)} key {prose(rng, 20)}") == []


def test_unquoted_assignments_to_any_name():
    rng = random.Random(17)
    for name in ("AWS_SECRET_ACCESS_KEY", "client_private_key", "export SESSION_SIGNATURE", "https://example.org/?page=1&auth"):
        for padding in ("", "=="):
            value = "".join(rng.choices(string.ascii_letters, k=36)) + "7Qx9" + padding
            text = f"{prose(rng, 30)}\n{name}={value}\n{prose(rng, 30)}"
            assert [(text[a:b], kind) for a, kind, b in find_secrets(text)] == [(value, 3)]


def test_long_keys_and_encoded_key_files():
    rng = random.Random(18)
    for size in (100, 600, 1800, 6000):
        body = base64.encodebytes(rng.randbytes(size)).decode()
        file = f"-----BEGIN RSA PRIVATE KEY-----\n{body}-----END RSA PRIVATE KEY-----\n"
        for value in (base64.b64encode(rng.randbytes(size)).decode(), base64.b64encode(file.encode()).decode()):
            text = f"{prose(rng, 30)}\n    client-key-data: {value}\n{prose(rng, 30)}"
            assert [(text[a:b], kind) for a, kind, b in find_secrets(text)] == [(value, 3)]
    slug = "-".join(prose(rng, 60).split()) + "-2024"
    assert find_secrets(f"the key is at {slug}") == []


def test_every_string_near_a_sensitive_word():
    rng = random.Random(19)
    value = "".join(rng.choices(string.ascii_letters, k=36)) + "7Qx9"
    text = f"{prose(rng, 30)} credential customer_address_line_number {value} {prose(rng, 30)}"
    assert [text[a:b] for a, _, b in find_secrets(text)] == [value]


def test_odd_rows(spark):
    rows = odd_documents(spark)
    got = scan(rows).collect()
    assert len(got) == rows.count() and all(r["spans"] is not None for r in got)
    assert scan(documents(spark, [])).count() == 0
