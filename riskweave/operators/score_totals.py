"""Partial score aggregates that can be merged across batches, slices and groups."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TOTALS_SCHEMA = "readings long, score_sum double, min_score float, max_score float"


def single_row_totals() -> list[Column]:
    """Initialize the partial aggregates from a single row's `score`."""
    score = F.col("score")
    return [
        F.lit(1).cast("long").alias("readings"),
        score.cast("double").alias("score_sum"),
        score.alias("min_score"),
        score.alias("max_score"),
    ]


def totals_aggregates() -> list[Column]:
    """Return the expressions that merge partial aggregates within a group."""
    return [
        F.sum("readings").alias("readings"),
        F.sum("score_sum").alias("score_sum"),
        F.min("min_score").alias("min_score"),
        F.max("max_score").alias("max_score"),
    ]


def mean_score() -> Column:
    """Compute the mean score from the aggregated sum and count."""
    return (F.col("score_sum") / F.col("readings")).alias("mean_score")
