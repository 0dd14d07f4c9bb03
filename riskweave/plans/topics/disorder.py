"""Out-of-order record statistics for the topics, used to choose a watermark delay.

A record lags if a lower offset in its partition has a later timestamp. A streaming job whose
`disorder` setting is below the maximum lag may treat such a record as late data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import DAY, HOUR, millis_between, shift_timestamp
from riskweave.operators.positions import PARTITION_KEYS, offset_timeline
from riskweave.sources.inputs import read_both_topics


def disorder(records: DataFrame) -> DataFrame:
    """Return out-of-order record counts and the maximum timestamp lag per partition."""
    record_ts = F.col("record_ts")
    running_max_ts = F.greatest("latest_before", "record_ts")
    offsets_df = records.select(*PARTITION_KEYS, "record_offset", record_ts)
    return (
        offset_timeline()
        .running(offsets_df, F.max, latest_before="record_ts")
        .groupBy(PARTITION_KEYS)
        .agg(
            F.count("*").alias("records"),
            F.count_if(running_max_ts > record_ts).alias("lagging"),
            F.count_if(running_max_ts > shift_timestamp(record_ts, HOUR)).alias(
                "over_hour"
            ),
            F.count_if(running_max_ts > shift_timestamp(record_ts, DAY)).alias(
                "over_day"
            ),
            F.max(millis_between(record_ts, running_max_ts)).alias("max_lag_ms"),
        )
    )


def topic_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return out-of-order record statistics for each partition of both topics."""
    return disorder(read_both_topics(spark, data_dir))
