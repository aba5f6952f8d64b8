"""Column expressions that normalise raw event fields and derive profile labels.

All of them are built-in Spark expressions, so they stay inside whole-stage
codegen and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Feed actions that count as activity, after trimming and lower-casing.
FEED_ACTIONS = ("view", "like")

# Age band labels of the per-dimension table, youngest first.
AGE_BANDS = ("0 - 18", "18-35", "35+")

# Label for a device or channel value that cannot be mapped.
UNKNOWN = "unknown"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def action_norm(col: str | Column = "action") -> Column:
    """Action trimmed and lower-cased (` View` -> `view`)."""
    return F.lower(F.trim(_c(col)))


def is_feed_action(col: str | Column = "action") -> Column:
    """True for views and likes in any case or padding; never null for a non-null action."""
    return action_norm(col).isin(*FEED_ACTIONS)


def is_view(col: str | Column = "action") -> Column:
    return action_norm(col) == "view"


def is_like(col: str | Column = "action") -> Column:
    return action_norm(col) == "like"


def gender_label(col: str | Column = "gender") -> Column:
    """'male' for gender 1, 'female' for anything else, null included."""
    return F.when(_c(col) == 1, F.lit("male")).otherwise(F.lit("female"))


def age_band(col: str | Column = "age") -> Column:
    """'0 - 18' below 18, '18-35' for 18..34, '35+' otherwise (null included)."""
    age = _c(col)
    return (
        F.when(age < 18, F.lit(AGE_BANDS[0]))
        .when(age < 35, F.lit(AGE_BANDS[1]))
        .otherwise(F.lit(AGE_BANDS[2]))
    )


def os_clean(col: str | Column = "os") -> Column:
    """'Android' / 'iOS' for those names in any case or padding, else null."""
    low = F.lower(F.trim(_c(col)))
    return F.when(low == "android", F.lit("Android")).when(low == "ios", F.lit("iOS"))


def os_label(col: str | Column = "os") -> Column:
    """Device label of the per-dimension table: 'Android', 'iOS' or 'unknown'."""
    return F.coalesce(os_clean(col), F.lit(UNKNOWN))


def source_clean(col: str | Column = "source") -> Column:
    """Acquisition channel: 'organic', 'ads' (also raw 'ads?utm...' strings), else null."""
    low = F.lower(F.trim(_c(col)))
    return F.when(low == "organic", F.lit("organic")).when(
        (low == "ads") | low.startswith("ads?"), F.lit("ads")
    )


def source_label(col: str | Column = "source") -> Column:
    """Channel label with 'unknown' for anything that is not organic or ads."""
    return F.coalesce(source_clean(col), F.lit(UNKNOWN))


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double, null when den is 0 or null (never NaN, never an error)."""
    return F.try_divide(_c(num).cast("double"), _c(den).cast("double"))
