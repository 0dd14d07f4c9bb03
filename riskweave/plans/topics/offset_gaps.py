"""Offset gaps within a partition, which jobs that tolerate data loss skip silently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.positions import PARTITION_KEYS, offset_timeline
from riskweave.sources.inputs import read_both_topics


def find_offset_gaps(records: DataFrame) -> DataFrame:
    """Return one row per range of missing offsets between consecutive records."""
    offset = F.col("record_offset")
    prev_offset = F.col("previous.record_offset")
    offsets_df = records.select(
        *PARTITION_KEYS, offset, F.struct(offset, "record_ts").alias("record")
    )
    return (
        offset_timeline()
        .steps(offsets_df, "record", keep=offset - 1 > prev_offset)
        .select(
            *PARTITION_KEYS,
            (prev_offset + 1).alias("first_missing"),
            (offset - 1).alias("last_missing"),
            (offset - prev_offset - 1).alias("missing"),
            F.col("previous.record_ts").alias("before_ts"),
            F.col("record.record_ts").alias("after_ts"),
        )
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing offset ranges within each partition of both topics."""
    return find_offset_gaps(read_both_topics(spark, data_dir))
