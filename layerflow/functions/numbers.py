"""Numeric readings of text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from layerflow.functions.text import java_trim

PLAIN_DECIMAL = "\\A-?[0-9]+(\\.[0-9]+)?\\z"


def plain_decimal(c: Column, type_name: str = "decimal(18,2)") -> Column:
    """Trimmed text that is an optional '-', digits and optional '.digits', cast to a decimal (half up)."""
    t = java_trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast(type_name))


def signed_decimal(c: Column, type_name: str = "decimal(18,2)") -> Column:
    """Like ``plain_decimal``, but a '+' may stand in front too."""
    t = java_trim(c)
    return F.when(t.rlike("\\A[+-]?[0-9]+(\\.[0-9]+)?\\z"), t.try_cast(type_name))


def to_decimal(c: Column, type_name: str = "decimal(18,2)") -> Column:
    """Text cast to a decimal, rounded half up, exponent accepted; NULL when it does not cast."""
    return java_trim(c).try_cast(type_name)


def label_by_limit(c: Column, limit: float = 100.0) -> Column:
    """'correct' above ``limit``, 'incorrect' otherwise (NaN included), NULL when not a Java double."""
    from layerflow.functions.checks import java_double

    d = java_double(c)
    # Spark orders NaN above every number; Java's comparison is false for NaN, hence the guard.
    return (
        F.when(d.isNull(), F.lit(None))
        .when(~F.isnan(d) & (d > F.lit(limit)), F.lit("correct"))
        .otherwise(F.lit("incorrect"))
    )
