"""Measure week-over-week drift in the score distribution to detect upstream changes."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.scores import score_bin
from riskweave.functions.times import WEEK, utc_day
from riskweave.operators.risk import readings
from riskweave.sources.inputs import read_risk_events


def compute_weekly_drift(readings_df: DataFrame) -> DataFrame:
    """Compare each calendar week's scores with those of the previous week.

    Weeks start on Monday and are based on `record_ts`. `distance` is the Kolmogorov-Smirnov
    statistic over integer score bins: the maximum difference between the two weeks' empirical
    CDFs, from 0 (identical) to 1 (disjoint).
    """
    week_start = F.trunc(utc_day(F.col("record_ts")), "week")
    histogram = readings_df.groupBy(
        week_start.alias("monday"), score_bin(F.col("score")).alias("bin")
    ).agg(F.count("*").alias("count"), F.sum("score").alias("total"))
    # Emit each bin twice: for its own week and as the baseline for the following week.
    cdf_diffs = (
        histogram.withColumn("age", F.explode(F.lit([0, WEEK.days])))
        .withColumn("week_start", F.date_add("monday", "age"))
        .withColumn("gap", F.abs(_cdf_for_week(0) - _cdf_for_week(WEEK.days)))
    )
    return (
        cdf_diffs.groupBy("week_start")
        .agg(
            _sum_for_week("count", 0).alias("readings"),
            _mean_for_week(0).alias("mean_score"),
            (_mean_for_week(0) - _mean_for_week(WEEK.days)).alias("mean_shift"),
            F.max("gap").alias("distance"),
        )
        .filter("readings IS NOT NULL")
    )


def _sum_for_week(column: str, lag_days: int) -> Column:
    return F.sum(F.when(F.col("age") == lag_days, F.col(column)))


def _mean_for_week(lag_days: int) -> Column:
    return _sum_for_week("total", lag_days) / _sum_for_week("count", lag_days)


def _cdf_for_week(lag_days: int) -> Column:
    week_window = Window.partitionBy("week_start")
    count = _sum_for_week("count", lag_days)
    return F.zeroifnull(count.over(week_window.orderBy("bin"))) / count.over(
        week_window
    )


def weekly_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the week-over-week change in the mean and distribution of scores."""
    return compute_weekly_drift(readings(read_risk_events(spark, data_dir)))
