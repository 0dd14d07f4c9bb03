"""Arrival delays of risk readings, used to decide how long streaming jobs wait for late data."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import DAY, HOUR, millis_between, utc_day
from riskweave.operators.percentiles import exact_percentiles
from riskweave.operators.risk import readings
from riskweave.sources.inputs import read_risk_events
from riskweave.storage.scratch import materialize

PERCENTILES = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
_MILLISECOND = timedelta(milliseconds=1)


def compute_daily_delays(readings_df: DataFrame) -> DataFrame:
    """Return early and late reading counts and exact delay percentiles per record date."""
    record_ts = F.col("record_ts")
    grouped = readings_df.groupBy(
        utc_day(record_ts).alias("record_day"),
        millis_between(F.col("risk_ts"), record_ts).alias("delay"),
    )
    histogram_df = materialize(grouped.count())
    delay = F.col("delay")
    conditions = {
        "readings": delay.isNotNull(),
        "ahead": delay < 0,
        "over_hour": delay > HOUR // _MILLISECOND,
        "over_day": delay > DAY // _MILLISECOND,
    }
    counts_df = histogram_df.groupBy("record_day").agg(
        *(
            F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
            for name, condition in conditions.items()
        )
    )
    return counts_df.join(
        exact_percentiles(histogram_df, "record_day", "delay", PERCENTILES),
        "record_day",
    )


def risk_arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily statistics on the delay from event time to record timestamp, in milliseconds."""
    return compute_daily_delays(readings(read_risk_events(spark, data_dir)))
