"""Numeric column expressions, with guards for null and non-finite values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fallback score for photos that could not be scored.
NEUTRAL_SCORE = 0.5


def finite_or_null(value: Column) -> Column:
    """Replace infinities and NaN with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def score_or_neutral(score: Column) -> Column:
    """Replace null, NaN and infinite scores with `NEUTRAL_SCORE`. FLOAT inputs keep their type."""
    return F.coalesce(finite_or_null(score), F.lit(NEUTRAL_SCORE).cast("float"))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sigmoid(margin: Column) -> Column:
    return 1.0 / (1.0 + F.exp(-margin))


def softplus(value: Column) -> Column:
    """Compute ln(1 + exp(value)) without overflowing for large values."""
    return F.when(value > 0, value).otherwise(0.0) + F.log1p(F.exp(-F.abs(value)))


def predicted_label(score: Column, threshold: Column | float) -> Column:
    """Return 1 if the score is at or above the threshold, otherwise 0.

    Both are compared as FLOAT, the storage type of scores, because FLOAT 0.7 is less than DOUBLE 0.7.
    """
    return (score.cast("float") >= F.lit(threshold).cast("float")).cast("int")
