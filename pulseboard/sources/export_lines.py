"""Reader of exported tab-separated feed files, one row per physical line.

Each export batch is a text file whose first line names the columns; data
lines carry the seven feed fields, ``\\N`` marking a null.  Parsing is done with
built-in string functions (split, regex, ``try_to_timestamp``), so it runs
vectorised per task and never parses a whole file in one place.  Lines that
cannot be read are set aside with the first reason they fail.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulseboard.functions.labels import action_norm, is_feed_action

# Header line of an export file, and the marker written for a null field.
HEADER = "user_id\ttime\taction\tgender\tage\tos\tsource"
NULL_MARKER = "\\N"
FIELDS = ("user_id", "time", "action", "gender", "age", "os", "source")

_INT = r"^-?[0-9]+$"
_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
AGE_MIN, AGE_MAX = 0, 150


def _field(i: int) -> Column:
    return F.col("_fields")[i]


def _int_or_null(i: int, cast: str) -> Column:
    """Null for the marker, the number for an integer text, else a failing sentinel (not null)."""
    return F.when(_field(i) == NULL_MARKER, F.lit(None).cast(cast)).otherwise(_field(i).try_cast(cast))


def _number_ok(i: int, cast: str) -> Column:
    return (_field(i) == NULL_MARKER) | (_field(i).rlike(_INT) & _field(i).try_cast(cast).isNotNull())


def split_lines(lines: DataFrame) -> DataFrame:
    """Strip one trailing carriage return, drop empty and header lines, split into fields.

    The text and its fields come out of a one-element ``inline``: the
    optimizer cannot push the field checks below a generator, so each line is
    split once instead of once per field reference.
    """
    line = F.col("line")
    text = F.when(line.endswith("\r"), F.expr("substring(line, 1, length(line) - 1)")).otherwise(line)
    parts = F.struct(text.alias("text"), F.split(text, "\t", -1).alias("_fields"))
    return (
        lines.select("batch_id", "line_no", F.inline(F.array(parts)))
        .where((F.col("text") != "") & (F.col("text") != HEADER))
    )


def reject_reason() -> Column:
    """First failing test of a split line, or null for a good line."""
    parsed_time = F.try_to_timestamp(_field(1), F.lit("yyyy-MM-dd HH:mm:ss"))
    in_range = F.coalesce(_field(4).try_cast("int").between(AGE_MIN, AGE_MAX), F.lit(False))
    return (
        F.when(F.size("_fields") != len(FIELDS), F.lit("field_count"))
        .when(~(_field(0).rlike(_INT) & _field(0).try_cast("bigint").isNotNull()), F.lit("user_id"))
        .when(~(_field(1).rlike(_TIME) & parsed_time.isNotNull()), F.lit("time"))
        .when(~is_feed_action(_field(2)), F.lit("action"))
        .when(~(_number_ok(3, "int") & ((_field(4) == NULL_MARKER) | _field(4).rlike(_INT))), F.lit("number"))
        .when((_field(4) != NULL_MARKER) & ~in_range, F.lit("age"))
    )


def _text_or_null(i: int) -> Column:
    return F.when(_field(i) == NULL_MARKER, F.lit(None).cast("string")).otherwise(_field(i))


def parse_export(lines: DataFrame, *keep: str) -> DataFrame:
    """Good lines as typed feed rows; identical good lines of a batch once, at the smallest line_no.

    ``keep`` may name ``text``, the stripped line, which ``merge_parts`` needs.

    Duplicates are dropped on the plain text (a string key hashes cheaply);
    the surviving lines are split again afterwards instead of carrying the
    field arrays through the aggregation.
    """
    good = split_lines(lines).where(reject_reason().isNull())
    first = good.groupBy("batch_id", "text").agg(F.min("line_no").alias("line_no"))
    fields = first.withColumn("_fields", F.split("text", "\t", -1))
    return fields.select(
        "batch_id",
        F.col("line_no").cast("int").alias("line_no"),
        _field(0).try_cast("bigint").alias("user_id"),
        F.try_to_timestamp(_field(1), F.lit("yyyy-MM-dd HH:mm:ss")).alias("time"),
        action_norm(_field(2)).alias("action"),
        _int_or_null(3, "int").alias("gender"),
        _int_or_null(4, "int").alias("age"),
        _text_or_null(5).alias("os"),
        _text_or_null(6).alias("source"),
        *keep,
    )


def merge_parts(rows: DataFrame) -> DataFrame:
    """Rows of batches that were parsed in parts, with their ``text``: identical lines of a batch once again."""
    fields = [c for c in rows.columns if c not in ("batch_id", "text")]
    first = rows.groupBy("batch_id", "text").agg(F.min_by(F.struct(*fields), "line_no").alias("row"))
    return first.select("batch_id", "row.*")


def export_rejects(lines: DataFrame) -> DataFrame:
    """Every line that is not good (repeats each), with the first failing reason and its text."""
    split = split_lines(lines).withColumn("reason", reject_reason())
    return split.where(F.col("reason").isNotNull()).select("batch_id", "line_no", "reason", F.col("text").alias("line"))

