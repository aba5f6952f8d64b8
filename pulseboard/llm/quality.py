"""Quality rules: plain text statistics, fixed limits, and robust multivariate outliers.

Each text is described by a vector of statistics.  Per language and source, a
minimum-covariance-determinant estimate finds the centre and the spread of the
bulk of the texts, unmoved by the junk among them; texts far from the centre by
their Mahalanobis distance are rejected.  Everything is built-in Spark
expressions: texts are read once, and the estimates come from small aggregates
over one narrow row per text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulseboard.llm.tables import read, row_key, small, stored, without

SPACES = "[ \\t-\\r]"
SYMBOLS = "#*$%&|<>"
WINDOW = 5

#: The statistics of the vector, and the least standard deviation assumed of each.
VECTOR = {"symbols": 0.1, "capitals": 0.05, "word_length": 0.15, "marks": 0.1, "repeats": 0.1}
#: Share of a group's texts that the estimate rests on.
CORE = 0.75
#: Makes the covariance of that core agree with that of normal data: CORE / P(chi2(7) <= 6.626), 6.626 being the CORE quantile of chi2(5).
CONSISTENCY = 1.41
#: Squared distance beyond which one of ten thousand normal texts lies (chi2(5)).
REJECT = 25.7
#: Texts of n words count with n / (n + SHORT) of their squared distance: averages of few words vary more.
SHORT = 100
#: Smaller groups are judged by the estimate of all texts of their language, or of all texts if these are few too.
LEAST_GROUP = 200
STEPS = 3


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the columns n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words (long).

    Words are runs of characters other than ASCII white space.  A line counts as
    duplicate if it has a word and equals an earlier line.  Repeated words are
    those inside a run of five words that occurs more than once in the text.
    A null text counts as empty.  Columns of ``docs`` with these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.length(F.btrim(x, F.lit(" \t\n\x0b\x0c\r"))) > 0)
    split = docs.withColumns({"_words": F.array_remove(F.split(text, SPACES + "+"), ""), "_lines": lines})
    hashed = split.withColumn(
        "_runs",
        F.when(
            F.size("_words") >= WINDOW,
            F.transform(F.sequence(F.lit(1), F.size("_words") - (WINDOW - 1)), lambda i: F.xxhash64(F.slice("_words", i, WINDOW))),
        ),
    )
    # Only a text with a repeated run needs its runs in order.
    placed = hashed.withColumn(
        "_sorted",
        F.when(
            F.size(F.array_distinct("_runs")) < F.size("_runs"),
            F.sort_array(F.transform("_runs", lambda x, i: F.struct(x.alias("run"), i.alias("at")))),
        ),
    )
    near = lambda e, i: F.coalesce(F.get("_sorted", i)["run"] == e["run"], F.lit(False))
    repeated = placed.withColumn(
        "_at",
        F.sort_array(F.transform(F.filter("_sorted", lambda e, i: near(e, i - 1) | near(e, i + 1)), lambda e: e["at"])),
    )
    covered = F.transform("_at", lambda x, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_at", i + 1) - x, F.lit(WINDOW))))
    return repeated.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_symbols": _count_of(text, SYMBOLS).cast("long"),
            "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
            "n_repeat_words": F.coalesce(F.aggregate(covered, F.lit(0), lambda a, x: a + x), F.lit(0)).cast("long"),
        }
    ).drop("_words", "_lines", "_runs", "_sorted", "_at")


def _vector(text: Column) -> dict[str, Column]:
    """Rates per word or letter; the square root evens out the spread of low and high rates."""
    words, letters = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    capitals = F.length(text) - F.length(F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZÄÖÜÉÈÊÀÇÑÓÍÚÁ", ""))
    return {
        "symbols": F.sqrt(F.col("n_symbols") / words),
        "capitals": F.sqrt(capitals / letters),
        "word_length": F.log((F.col("word_chars") + 1) / words),
        "marks": F.sqrt(_count_of(text, "!?;:_=/\\~^+{}[]()\"@") / words),
        "repeats": F.sqrt(F.col("n_repeat_words") / words),
    }


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's vector, from the group's mean and Cholesky factor."""
    names, solved = list(VECTOR), []
    for i, name in enumerate(names):
        rest = F.col(name) - F.col(f"mean_{name}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * solved[j]
        solved.append(rest / F.col(f"l_{i}_{i}"))
    return sum((y * y for y in solved[1:]), solved[0] * solved[0])


def _cholesky(moments: DataFrame) -> DataFrame:
    """Group means and the Cholesky factor of each covariance, from means of values and of products."""
    names = list(VECTOR)
    out = moments
    for i, a in enumerate(names):
        for j, b in enumerate(names[: i + 1]):
            cov = (F.col(f"prod_{j}_{i}") - F.col(f"mean_{a}") * F.col(f"mean_{b}")) * CONSISTENCY
            for k in range(j):
                cov = cov - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            if i == j:
                value = F.sqrt(F.greatest(cov + VECTOR[a] ** 2, F.lit(VECTOR[a] ** 2)))
            else:
                value = cov / F.col(f"l_{j}_{j}")
            out = out.withColumn(f"l_{i}_{j}", value)
    return out.drop(*[f"prod_{j}_{i}" for i in range(len(names)) for j in range(i + 1)])


def robust_estimates(vectors: DataFrame) -> DataFrame:
    """Minimum-covariance-determinant estimates per ``cohort``.

    Starts from medians and quartiles, then repeats the concentration step: take
    the ``CORE`` share of the texts that lie nearest to the centre, and estimate
    centre and covariance anew from them.  A step never raises the determinant.
    """
    names = list(VECTOR)
    quartiles = vectors.groupBy("cohort").agg(*[F.percentile_approx(n, [0.25, 0.5, 0.75]).alias(n) for n in names])
    estimate = quartiles.select(
        "cohort",
        *[F.col(n)[1].alias(f"mean_{n}") for n in names],
        *[
            (F.greatest((F.col(n)[2] - F.col(n)[0]) / 1.349, F.lit(VECTOR[n])) if i == j else F.lit(0.0)).alias(f"l_{i}_{j}")
            for i, n in enumerate(names)
            for j in range(i + 1)
        ],
    )
    for _ in range(STEPS):
        placed = vectors.join(small(stored(estimate)), "cohort").select("cohort", *names, _distance().alias("distance"))
        edge = placed.groupBy("cohort").agg(F.percentile_approx("distance", CORE).alias("edge"))
        core = placed.join(small(stored(edge)), "cohort").where("distance <= edge")
        estimate = _cholesky(
            core.groupBy("cohort").agg(
                *[F.avg(n).alias(f"mean_{n}") for n in names],
                *[
                    F.avg(F.col(a) * F.col(b)).alias(f"prod_{j}_{i}")
                    for i, a in enumerate(names)
                    for j, b in enumerate(names[: i + 1])
                ],
            )
        )
    return estimate


def _cohorts(sizes: DataFrame) -> DataFrame:
    """For each language and source: the ``cohort`` that its texts are judged by, and those that they count in."""
    own, language, every = F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang")), F.lit("all")
    totals = sizes.groupBy("lang").agg(F.sum("count").alias("of_lang"))
    return sizes.join(totals, "lang").select(
        "lang", "source", F.array(own, language, every).alias("member_of"),
        F.when(F.col("count") >= LEAST_GROUP, own).when(F.col("of_lang") >= LEAST_GROUP, language).otherwise(every).alias("cohort"),
    )


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, statistics, base_failed, distance and kept.

    ``base_failed``: fewer than 10 words, or over a fifth of the words repeated.
    ``kept`` is false for these and for outliers among the texts of the same
    language and source; a source with few texts is compared with its language.  Null or missing texts have no words and fail; a null
    language or source forms a group of its own.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keys = [F.coalesce(F.col(k), F.lit("")).alias(k) if k in docs.columns else F.lit("").alias(k) for k in ("lang", "source")]
    narrow = docs.select(F.col(id_col).alias("id"), *keys, text.alias("text"))
    counted = text_statistics(narrow)
    measured = stored(
        counted.withColumns(_vector(F.col("text"))).drop("text")
        .withColumn("base_failed", (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words")))
    )
    cohorts = stored(_cohorts(measured.where("NOT base_failed").groupBy("lang", "source").count()))
    judged_by = cohorts.select("lang", "source", "cohort")
    placed = measured.join(small(judged_by), ["lang", "source"], "left")
    # A text counts in the estimates of its group, its language and all texts, as far as some group is judged by them.
    counts_in = cohorts.select("lang", "source", F.explode("member_of").alias("cohort")).join(judged_by.select("cohort").distinct(), "cohort", "left_semi")
    vectors = measured.where("NOT base_failed").join(small(counts_in), ["lang", "source"]).select("cohort", *VECTOR)
    estimates = small(stored(robust_estimates(vectors)))
    far = _distance() * F.col("n_words") / (F.col("n_words") + SHORT)
    return placed.join(estimates, "cohort", "left").select(
        F.col("id").alias(id_col),
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(far <= REJECT, F.lit(True))).alias("kept"),
        F.when(~F.col("base_failed"), far).alias("distance"),
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules.  Each row is judged by its own text, whatever its id."""
    rejected = judge(docs.withColumn("row", row_key()), "row").where("NOT kept").select("row").distinct()
    return without(docs, stored(rejected))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the verdict of the quality rules for every document."""
    return judge(read(spark, data_dir, "documents"))
