"""Secret scans: known patterns, and strings that are new to a compressor.

Three patterns find assignments of secrets, access keys and long hexadecimal
strings.  Beyond them, a string that stands close to a sensitive word is
compressed by zstandard, primed with common identifiers and the text around
the string.  Identifiers and words that the text repeats cost a few bytes then;
a random key costs about as much as other random text of its alphabet and length.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import read
from pulseboard.llm.tokens import pieces

KINDS = ("assign", "access", "hex", "novel")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGNED = re.compile("password|passwd|secret|token|api_?key", re.I | re.A)
ACCESS = re.compile("AKIA[A-Z0-9]{14,}")
HEX = re.compile("[0-9a-f]{16,}")
LEAST_VALUE = 12

SENSITIVE = re.compile("key|token|secret|passw|pwd|auth|bearer|credential|private|signature|session", re.I | re.A)
#: An equals sign may stand before a candidate, as in NAME=value, and pad its end.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{20,}(?:={1,2}(?![A-Za-z0-9+/_=-]))?")
#: Characters between a sensitive word and a candidate at most, and characters of text around it that prime the compressor.
REACH, AROUND = 40, 2000
#: Part of the cost of random text that a candidate must cost.
NOVELTY = 0.8
#: Alphabets of random strings; the first that has all characters of a candidate is its own.
ALPHABETS = (
    string.digits, string.digits + "abcdef", string.digits + "ABCDEF", string.digits + string.ascii_lowercase,
    string.digits + string.ascii_uppercase, string.digits + string.ascii_letters + "+/_-=",
)
#: Lengths at which the cost of random text is taken: multiples of a step, up to one from where it hardly changes.
LENGTH_STEP, LONGEST = 16, 4096
#: Names and phrases that often stand beside secrets without being any.
IDENTIFIERS = (
    "access_token refresh_token client_id client_secret authorization_code redirect_uri grant_type public_key private_key "
    "primary_key foreign_key api_key key_file keystore keyboard session_id session_key authentication authorization "
    "password_hash password_reset password_confirmation secret_manager signature_version credentials_provider "
    "AWS_ACCESS_KEY_ID AWS_SECRET_ACCESS_KEY BEGIN PRIVATE KEY END PUBLIC KEY https://www.example.com/ "
    "abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 00000000000000000000 xxxxxxxxxxxxxxxxxxxx"
).encode()


def _cost(own: bytes, around: bytes) -> float:
    """Compressed bytes of a string per byte, given common identifiers and the text around it."""
    known = zstandard.ZstdCompressionDict(IDENTIFIERS + around, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    press = zstandard.ZstdCompressor(level=19, dict_data=known, write_content_size=False, write_checksum=False, write_dict_id=False)
    return (len(press.compress(own)) - len(press.compress(b""))) / len(own)


@lru_cache(maxsize=None)
def _random_cost(alphabet: str, length: int) -> float:
    """What random text of an alphabet costs per byte."""
    return _cost("".join(random.Random(length).choices(alphabet, k=length)).encode(), b"")


def novelty(text: str, start: int, end: int) -> float:
    """The cost of a string beside the text on both sides, as a part of what random text of its alphabet and length costs."""
    own = text[start:end]
    around = text[max(0, start - AROUND) : start] + "\n" + text[end : end + AROUND]
    alphabet = next(a for a in ALPHABETS if not set(own) - set(a))
    length = min(max(len(own) // LENGTH_STEP, 1) * LENGTH_STEP, LONGEST)
    return _cost(own.encode(), around.encode("utf-8", "replace")) / _random_cost(alphabet, length)


def _looks_random(value: str) -> bool:
    return any(c.isdigit() for c in value) and any(c.isalpha() for c in value)


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` in reading order; ``kind`` is a place in ``KINDS``, positions count code points."""
    found = []
    if ASSIGNED.search(text):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known, seen = sorted((start, end) for start, _, end in found), set()
    for word in SENSITIVE.finditer(text):
        for near in CANDIDATE.finditer(text, word.end(), word.end() + REACH + 20):
            if near.start() in seen:
                continue
            start, end = CANDIDATE.match(text, near.start()).span()
            seen.add(start)
            if _looks_random(text[start:end]) and not any(a < end and start < b for a, b in known) and novelty(text, start, end) >= NOVELTY:
                found.append((start, 3, end))
    return sorted(found)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in pieces(batches, "text"):
        found = [find_secrets(text or "") for text in part.column("text").to_pylist()]
        spans = [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in one] for one in found]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(spans, kind)], ["id", "spans"])


def scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id and its secrets as ``spans`` (kind, start, end).

    Spans are in order of start; ends are exclusive.  A null or empty text has
    none.  Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    return (
        docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        .mapInArrow(_scan, f"id {kind}, spans array<struct<kind: string, start: bigint, end: bigint>>")
        .withColumnRenamed("id", id_col)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of secrets by kind, a digest of those that patterns find, and all spans as text."""
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return scan(read(spark, data_dir, "documents")).select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(joined(F.filter("spans", lambda s: s["kind"] != "novel")), 256).alias("base_sha256"),
        joined("spans").alias("spans"),
        count("novel").alias("n_novel"),
    )
