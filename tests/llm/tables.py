"""Small made-up tables for the tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"

#: Names that the operators use inside; an input may have columns of the same names.
CLASHING = ("id", "key", "size", "node", "at", "block", "shard", "slot", "cohort", "count", "spans", "tokens", "hash", "n_words", "_key")


def documents(spark: SparkSession, texts: list, first: int = 0, lang: str | None = "en", source: str | None = "web") -> DataFrame:
    """One row per text, with ids from ``first``; an entry may also be ``(id, text)``."""
    pairs = [t if isinstance(t, tuple) else (first + k, t) for k, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, lang, source, len(t or "")) for i, t in pairs], DOCUMENTS)


def odd_documents(spark: SparkSession) -> DataFrame:
    """Null, empty, blank and very long texts, nulls in every column, equal texts, repeated rows, clashing columns."""
    rng = random.Random(5)
    long = " ".join(prose(rng, 40) for _ in range(500))
    same = prose(rng, 60)
    texts = [None, "", " \n\t\n", long, same, same, (5, same), (None, same), (None, None), "one", "\n".join([same] * 3), "é漢\U0001f600 " * 50]
    rows = documents(spark, texts).unionByName(documents(spark, [prose(rng, 50)], 90, None, None))
    return rows.selectExpr("*", *[f"'x' AS {name}" for name in CLASHING])


def prose(rng: random.Random, words: int) -> str:
    """Random words of a vocabulary of 4,000."""
    return " ".join(f"{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice('bdfgklmnprst')}{rng.choice('aeiou')}{rng.choice(['', 'n', 'r', 's', 't'])}" for _ in range(words))
