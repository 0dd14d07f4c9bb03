"""Consumer offsets and offset ranges for topic partitions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.operators.timelines import Timeline

PARTITION_KEYS = ["topic", "partition_id"]
BLOCK_BITS = 16


def offset_block(offset: Column) -> Column:
    """Return an offset's block index, where a block spans 2 ** `BLOCK_BITS` partition offsets."""
    return F.shiftright(offset, BLOCK_BITS)


def offset_timeline() -> Timeline:
    """Return a timeline ordered by offset, sliced by block so no task sorts a whole partition."""
    return Timeline(
        PARTITION_KEYS, ["record_offset"], offset_block(F.col("record_offset"))
    )


def latest_committed_offsets(commits: DataFrame) -> DataFrame:
    """Return the last committed `next_offset` per consumer and partition, even after a rewind."""
    latest_commit = F.max(F.struct("committed_at", "next_offset"))
    return commits.groupBy("reader", *PARTITION_KEYS).agg(
        latest_commit["next_offset"].alias("next_offset")
    )


def partition_offset_ranges(records: DataFrame) -> DataFrame:
    """Return the `first_offset` and `last_offset` retained in each partition."""
    return records.groupBy(*PARTITION_KEYS).agg(
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    )


def expired_record_count() -> Column:
    """Count the offsets between a consumer's position and the earliest retained record."""
    return F.greatest(F.col("first_offset") - F.col("next_offset"), F.lit(0))
