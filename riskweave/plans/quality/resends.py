"""Measure the frequency and delay of resent readings to size a consumer's deduplication window."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import millis_between, utc_day
from riskweave.operators.risk import readings
from riskweave.sources.inputs import read_risk_events


def count_daily_resends(readings_df: DataFrame) -> DataFrame:
    """Return distinct, resent and duplicate counts and the maximum delay by day first sent."""
    distinct_readings = readings_df.groupBy("customer", "risk_ts", "score").agg(
        (F.count("*") - 1).alias("copies"),
        F.min("record_ts").alias("first_sent"),
        F.max("record_ts").alias("last_sent"),
    )
    first_sent = F.col("first_sent")
    return distinct_readings.groupBy(utc_day(first_sent).alias("record_day")).agg(
        F.count("*").alias("readings"),
        F.count_if(F.col("copies") > 0).alias("resent"),
        F.sum("copies").alias("copies"),
        F.max(millis_between(first_sent, F.col("last_sent"))).alias("longest_wait_ms"),
    )


def risk_resend_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily count of resent readings and the maximum delay since the first send."""
    return count_daily_resends(readings(read_risk_events(spark, data_dir)))
