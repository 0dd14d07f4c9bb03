"""Archive both topics to durable storage before their records expire.

`Topics.in_archive` reads the archive, so any job can be replayed from beyond the brokers'
retention period.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.times import utc_day
from riskweave.sources.folders import ARCHIVE_PARTITION_COLUMNS
from riskweave.streaming.job import SinkJob


class ArchiveJob(SinkJob):
    """Appends each raw record exactly once, unchanged, partitioned by topic and day."""

    partition_by = ARCHIVE_PARTITION_COLUMNS

    def rows(self) -> DataFrame:
        records = self.topics.stream_both(self.spark)
        return records.withColumn("record_day", utc_day(F.col("record_ts")))


def summarize_archive(archive_df: DataFrame) -> DataFrame:
    """Return record counts, offset ranges and byte totals per topic, day and partition."""
    return archive_df.groupBy(*ARCHIVE_PARTITION_COLUMNS, "partition_id").agg(
        F.count("*").alias("records"),
        F.count_if(F.col("record_value").isNull()).alias("null_values"),
        F.min("record_offset").alias("min_offset"),
        F.max("record_offset").alias("max_offset"),
        _total_bytes("record_key").alias("key_bytes"),
        _total_bytes("record_value").alias("value_bytes"),
    )


def _total_bytes(column: str) -> Column:
    return F.sum(F.coalesce(F.octet_length(column), F.lit(0)))
