"""Scalar column expressions for the feature preparation steps.

Checks over all features of a row run over one array.  Written out per feature
they make a generated method that Java never compiles, as it is too long.  They
use array functions that Spark compiles; it interprets those that take a lambda.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def fractional(df: DataFrame, cols: list[str]) -> list[str]:
    """The columns of ``cols`` that are floating point (the only ones that can hold NaN or -0.0)."""
    kinds = {f.name: f.dataType for f in df.schema.fields}
    return [c for c in cols if isinstance(kinds[c], (T.DoubleType, T.FloatType))]


def as_double(col: str | Column) -> Column:
    return _c(col).cast("double")


def log_amount(col: str | Column) -> Column:
    """Natural log of a money amount, with no offset; null for values <= 0 or null."""
    c = as_double(col)
    return F.when(c > 0, F.log(c))


def replace_sentinel(col: str | Column, sentinel: float = -999999, value: float = 2.0) -> Column:
    """The column as a double with the unknown marker replaced by a fixed code."""
    c = _c(col)
    return F.when(c == F.lit(sentinel), F.lit(float(value))).otherwise(c.cast("double"))


def zero_count(cols: list[str | Column]) -> Column:
    """How many of ``cols`` equal 0 in the row; -0.0 counts, null and NaN do not."""
    if not cols:
        return F.lit(0)
    return F.lit(len(cols)) - F.size(F.array_remove(F.array(*[as_double(c) for c in cols]), 0.0))


def any_null(cols: list[str]) -> Column:
    if not cols:
        return F.lit(False)
    return F.array_contains(F.array(*[F.col(c).isNull() for c in cols]), True)


def any_nan(cols: list[str]) -> Column:
    """True when one of the (floating point) ``cols`` holds NaN."""
    if not cols:
        return F.lit(False)
    return F.coalesce(F.array_contains(F.array(*[as_double(c) for c in cols]), float("nan")), F.lit(False))


def bad_row_reason(features: list[str], float_features: list[str], amount_col: str) -> Column:
    """Why a row cannot enter a model, or null when it can.

    The first reason that applies wins: a null feature, a NaN feature, then an
    amount that is 0 or negative (its log would be undefined).
    """
    return (
        F.when(any_null(features), F.lit("null_feature"))
        .when(any_nan(float_features), F.lit("nan_feature"))
        .when(F.col(amount_col) <= 0, F.lit("nonpositive_amount"))
    )


def clean_value(col: str | Column) -> Column:
    """The value as a double with NaN turned into null, so aggregates skip it."""
    c = as_double(col)
    return F.when(~F.isnan(c), c)


def is_negative_zero(col: str | Column) -> Column:
    """True for a value stored as -0.0: it equals 0 and its reciprocal is -infinity."""
    c = as_double(col)
    return (c == 0) & (F.pow(c, F.lit(-1.0)) < 0)


def numeric_equal(a: str | Column, b: str | Column) -> Column:
    """Null-safe numeric equality: null matches null, NaN matches NaN, -0.0 matches 0.0."""
    return as_double(a).eqNullSafe(as_double(b))
