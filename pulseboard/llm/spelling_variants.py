"""Spelling variants: words of a corpus that differ by one letter, and the common form behind each rare one.

Every word gets an end mark and is turned round letter by letter (permuterm
rotations), so that any place in it is the end of some rotation.  Two words that
differ in one letter have rotations that differ in their last letter only, and a
word with one letter less is a rotation of the longer one without its last
letter.  So the rotations are sorted by all but their last letter, and words
that meet under one such prefix are neighbours.  A prefix and a last letter
spell one word, so a group has no more members than the alphabet has letters,
however common a word is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.tables import stored

LEAST_LETTERS, LEAST_TIMES = 7, 2
#: A neighbour is a word's form if it occurs this many times as often.
COMMONER = 10
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def vocabulary(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``word, n``: runs of Latin letters, A-Z in lower case, of at least 7 letters and 2 occurrences."""
    text = F.translate(text_col, UPPER, LOWER)
    words = docs.select(F.explode(F.regexp_extract_all(text, F.lit(f"[a-zÀ-ÿ]{{{LEAST_LETTERS},}}"), F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= LEAST_TIMES)


def _rotations(words: DataFrame) -> DataFrame:
    """Each word under all its rotations (``last`` is null), and under these without their last letter (``last``).

    Taking one of several equal letters in a row away gives the same word, so
    only the first of them counts as left out (``first``).
    """
    turned = """transform(sequence(0, length(word)), i -> struct(
        concat(substr(word, i + 1), '$', substr(word, 1, i)) AS prefix, CAST(NULL AS string) AS last, false AS first))"""
    open_end = """transform(sequence(1, length(word)), i -> struct(
        concat(substr(word, i + 1), '$', substr(word, 1, i - 1)) AS prefix, substr(word, i, 1) AS last,
        i = 1 OR substr(word, i, 1) != substr(word, i - 1, 1) AS first))"""
    return words.select("word", "n", F.expr(f"inline(concat({turned}, {open_end}))"))


def neighbours(words: DataFrame) -> DataFrame:
    """``word, n_near, near``: how many words differ from it by one letter, and the most common of them (word, n).

    ``words`` has distinct words and their counts.  Letters may be replaced,
    added or left out.  Ties go to the first word in code-point order; words
    without neighbours have no row.
    """
    groups = (
        _rotations(words).groupBy("prefix").agg(F.collect_list(F.struct("word", "n", "last", "first")).alias("members"))
        .where(F.size("members") > 1)
    )
    near = """filter(members, m -> m.word != own.word AND CASE
        WHEN own.last IS NULL THEN m.first WHEN m.last IS NULL THEN own.first ELSE true END)"""
    met = groups.select("members", F.explode("members").alias("own")).select("own.word", F.expr(near).alias("near")).where(F.size("near") > 0)
    best = F.array_min(F.transform("near", lambda m: F.struct((-m["n"]).alias("order"), m["word"].alias("word"))))
    return (
        met.select("word", F.size("near").alias("n_near"), best.alias("best"))
        .groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min("best").alias("best"))
        .select("word", "n_near", F.struct(F.col("best.word").alias("word"), (-F.col("best.order")).alias("n")).alias("near"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word, root`` for the words that have a form: where following forms ends.  Each pass doubles the steps taken."""
    ways = stored(forms.select("word", F.col("form").alias("root")))
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = stored(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        ways = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return ways


def spelling_variants(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """One row per word of the corpus: ``word, form, root, n, n_near, form_n``.

    ``form`` is the most common word at one letter's distance if it is at least
    ten times as common as the word, else null; ``root`` is where following
    forms ends, the word itself if it has none.  Null and empty texts have no
    words, repeated rows count each time, and other columns are ignored.
    """
    words = stored(vocabulary(docs, text_col))
    clear = F.col("near.n") >= COMMONER * F.col("n")
    placed = stored(
        words.join(neighbours(words), "word", "left").select(
            "word", F.when(clear, F.col("near.word")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(clear, F.col("near.n")).alias("form_n"),
        )
    )
    roots = _roots(placed.where("form IS NOT NULL"))
    return placed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
