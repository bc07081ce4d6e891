"""Column expressions: cleaning, encoders, thresholds and blends.

All of these are built-in Spark SQL expressions, so they run inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skiplens import schema as S


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_category(c) -> Column:
    """Trim spaces and tabs, lower-case, and turn an empty result into null."""
    trimmed = F.lower(F.btrim(col_(c), F.lit(" \t")))
    return F.when(trimmed == "", F.lit(None).cast("string")).otherwise(trimmed)


def bool_to_int(c) -> Column:
    """Logical flag as 0/1, null kept."""
    return col_(c).cast("int")


def nan_to_null(c) -> Column:
    """NaN counts as a missing value everywhere scores are used."""
    x = col_(c)
    return F.when(F.isnan(x), F.lit(None).cast("double")).otherwise(x)


def threshold(score, at: float = 0.5) -> Column:
    """1 when ``score >= at``, else 0; null stays null."""
    return (col_(score) >= F.lit(at)).cast("int")


def is_correct(label, decision) -> Column:
    """1 when the 0/1 decision equals the label as 0/1."""
    return (col_(label).cast("int") == col_(decision).cast("int")).cast("int")


def weekday_name(date) -> Column:
    """English full day name of a date (Monday .. Sunday), null for null."""
    return F.date_format(col_(date), "EEEE")


def indicator(c, value, absent=None) -> Column:
    """1 when ``c`` equals ``value``, else ``absent`` (null by default)."""
    return F.when(col_(c) == F.lit(value), F.lit(1)).otherwise(F.lit(absent))


def indicator_array(c, values, absent=None) -> Column:
    """Array of :func:`indicator` over ``values`` in order."""
    return F.array(*[indicator(c, v, absent).cast("int") for v in values])


def min_max_scale(c, low, high) -> Column:
    """``(x - low) / (high - low)``; null when x is null or the range is empty."""
    if low is None or high is None or high == low:
        return F.lit(None).cast("double")
    return (col_(c).cast("double") - F.lit(float(low))) / F.lit(float(high) - float(low))


def clip(c, low: float, high: float) -> Column:
    return F.least(F.greatest(col_(c), F.lit(low)), F.lit(high))


# --- blends of model scores ----------------------------------------------------------
# t is the sum of five bagged tree probabilities (0..5); p5, p6, p7 are sequence
# model probabilities. The arithmetic is kept in this order so ties at 0.5 agree.


def blend_expression(blend: int, t, p5, p6, p7) -> Column:
    t, p5, p6, p7 = col_(t), col_(p5), col_(p6), col_(p7)
    if blend == 1:
        return (p5 + p6 + p7 + t / 5) / 4
    if blend == 2:
        return (p5 + p6 + p7 + t * 3 / 5) / 6
    if blend == 3:
        return (p5 + p6 + p7) / 3
    if blend == 4:
        return (p5 + t / 5) / 2
    raise ValueError(f"unknown blend {blend}")


BLENDS = [1, 2, 3, 4]


def blend_with_prior(m1, m2, m4, m5, prior) -> Column:
    """Weighted blend of four model probabilities and the track prior: weights
    1, 4, 2, 1 and 5 over 13."""
    return (col_(m1) + 4 * col_(m2) + 2 * col_(m4) + col_(m5) + 5 * col_(prior)) / 13


def tree_probability(model, prediction) -> Column:
    """A model score as a probability: the tree score is a sum of five bags."""
    return F.when(col_(model) == S.TREE_MODEL, col_(prediction) / S.TREE_BAGS).otherwise(col_(prediction))
