"""Column expressions for risk scores, which are 32-bit floats."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_BIN_INDEX = 50
_FLOAT_DIGITS = 9


def is_finite(score: Column) -> Column:
    """Check whether a score is finite, propagating nulls. Spark sorts NaN above infinity."""
    return F.abs(score) < math.inf


def score_bin(score: Column) -> Column:
    """Floor a finite score to an integer bin, clamping outliers to the first or last bin."""
    clamped = F.greatest(F.least(score, F.lit(MAX_BIN_INDEX)), F.lit(-MAX_BIN_INDEX))
    return F.floor(clamped).cast("int")


def needs_exponent(score: Column) -> Column:
    """Check whether a score is serialized to JSON in scientific notation."""
    magnitude = F.abs(score)
    return ((magnitude > 0) & (magnitude < 1e-3)) | (
        (magnitude >= 1e7) & (magnitude < math.inf)
    )


def format_scientific(score: Column) -> Column:
    """Format a finite score like `2.5E8`, using the fewest digits that round-trip."""
    candidates = [
        F.format_string(f"%.{precision}E", score) for precision in range(_FLOAT_DIGITS)
    ]
    shortest = F.coalesce(
        *(F.when(text.try_cast("float") == score, text) for text in candidates)
    )
    with_decimal_point = F.regexp_replace(shortest, r"^(-?\d)E", "$1.0E")
    return F.regexp_replace(with_decimal_point, r"E\+?(-?)0*(?=\d)", "E$1")
