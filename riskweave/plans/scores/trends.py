"""Linear score trends per customer, used to identify customers whose risk is rising."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import utc_day
from riskweave.operators.risk import readings
from riskweave.sources.inputs import read_risk_events

MIN_DAYS = 3
ZERO_TOLERANCE = 1e-9


def fit_score_trends(readings_df: DataFrame) -> DataFrame:
    """Fit a least-squares regression of score on record date for each customer.

    Customers with readings on fewer than `MIN_DAYS` distinct days are excluded.
    """
    epoch_day = F.unix_date("day")
    regression_df = (
        readings_df.withColumn("day", utc_day(F.col("record_ts")))
        .groupBy("customer")
        .agg(
            F.count("*").alias("readings"),
            F.count_distinct("day").alias("days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.regr_slope("score", epoch_day).alias("slope"),
            (F.max(epoch_day) - F.avg(epoch_day)).alias("days_past_mean"),
            F.avg("score").alias("mean_score"),
        )
    )
    return regression_df.filter(F.col("days") >= MIN_DAYS).select(
        "customer",
        "readings",
        "first_day",
        "last_day",
        _zero_if_negligible(F.col("slope")).alias("slope_per_day"),
        _zero_if_negligible(F.expr("mean_score + slope * days_past_mean")).alias(
            "current_level"
        ),
    )


def _zero_if_negligible(value: Column) -> Column:
    return F.when(F.abs(value) < ZERO_TOLERANCE, 0.0).otherwise(value)


def customer_risk_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's score slope per day and fitted score on their latest record date."""
    return fit_score_trends(readings(read_risk_events(spark, data_dir)))
