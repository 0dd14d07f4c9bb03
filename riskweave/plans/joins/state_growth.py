"""Estimate the state size of the streaming join, with and without a time bound."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.times import shift_timestamp, utc_day
from riskweave.operators.changes import profiles
from riskweave.operators.pairs import WATERMARK_DELAY, LOOKAHEAD, LOOKBACK
from riskweave.operators.risk import scores_with_customer
from riskweave.sources.inputs import read_changes, read_risk_events


def compute_state_growth(
    profiles_df: DataFrame,
    scores: DataFrame,
    profile_ttl: timedelta,
    score_ttl: timedelta,
) -> DataFrame:
    """Return rows added and end-of-day state size for each join side and day with records.

    The main job keeps all rows in state indefinitely. A bounded join evicts each row after the
    TTL for its side.
    """
    retention_counts = _count_by_retention_period(
        profiles_df, "profiles", profile_ttl
    ).union(_count_by_retention_period(scores, "scores", score_ttl))
    cumulative_window = Window.partitionBy("side").orderBy("record_day")
    return (
        retention_counts.unpivot(
            ["side", "count"], ["added", "dropped"], "event", "record_day"
        )
        .groupBy("side", "record_day")
        .agg(
            F.sum(F.when(F.col("event") == "added", F.col("count"))).alias("added"),
            F.sum(F.expr("if(event = 'added', count, -count)")).alias("net"),
        )
        .withColumn("held", F.sum("added").over(cumulative_window))
        .withColumn("held_if_bounded", F.sum("net").over(cumulative_window))
        .filter("added IS NOT NULL")
        .drop("net")
    )


def _count_by_retention_period(df: DataFrame, side: str, ttl: timedelta) -> DataFrame:
    """Count rows by the day they enter state (`added`) and the day they are evicted (`dropped`)."""
    record_ts = F.col("record_ts")
    day_columns = (
        utc_day(record_ts).alias("added"),
        utc_day(shift_timestamp(record_ts, ttl)).alias("dropped"),
    )
    return df.groupBy(F.lit(side).alias("side"), *day_columns).count()


def join_state_growth(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = LOOKBACK,
    lookahead: timedelta = LOOKAHEAD,
    disorder: timedelta = WATERMARK_DELAY,
) -> DataFrame:
    """Compare the main job's daily state row count with that of a time-bounded join."""
    profiles_df = profiles(read_changes(spark, data_dir))
    scores = scores_with_customer(read_risk_events(spark, data_dir))
    return compute_state_growth(
        profiles_df, scores, lookback + disorder, lookahead + disorder
    )
