"""Rolling mean scores per customer: daily, trailing week and previous week."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from riskweave.functions.times import utc_day
from riskweave.operators.risk import readings
from riskweave.sources.inputs import read_risk_events


def compute_rolling_means(readings_df: DataFrame) -> DataFrame:
    """Return one row per customer and event date. Windows run over the daily aggregates."""
    daily_df = readings_df.groupBy(
        "customer", utc_day(F.col("risk_ts")).alias("risk_day")
    ).agg(F.count("*").alias("readings"), F.sum("score").alias("score_sum"))
    window = Window.partitionBy("customer").orderBy(F.unix_date("risk_day"))
    trailing_week = window.rangeBetween(-6, 0)
    previous_week = window.rangeBetween(-13, -7)
    return daily_df.select(
        "customer",
        "risk_day",
        "readings",
        (F.col("score_sum") / F.col("readings")).alias("day_mean"),
        F.sum("readings").over(trailing_week).alias("week_readings"),
        _mean_over(trailing_week).alias("week_mean"),
        _mean_over(previous_week).alias("previous_week_mean"),
    )


def _mean_over(window: WindowSpec) -> Column:
    return F.sum("score_sum").over(window) / F.sum("readings").over(window)


def customer_rolling_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's daily, trailing-week and previous-week mean scores."""
    return compute_rolling_means(readings(read_risk_events(spark, data_dir)))
