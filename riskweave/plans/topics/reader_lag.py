"""Consumer lag: each consumer's backlog on restart and the records that expired unread."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.lookups import broadcast_if_small
from riskweave.operators.positions import (
    PARTITION_KEYS,
    expired_record_count,
    latest_committed_offsets,
    offset_block,
)
from riskweave.sources.inputs import read_both_topics, read_commits
from riskweave.storage.scratch import materialize

_POSITION_COLUMNS = ["reader", *PARTITION_KEYS, "next_offset"]


def compute_reader_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Return one row per consumer and non-empty partition, including partitions it has never read.

    Records are pre-aggregated by offset block once for all consumers. They are counted
    individually only in the block that contains a consumer's committed offset.
    """
    committed_offsets = materialize(latest_committed_offsets(commits))
    next_offset = F.col("next_offset")
    status = (
        F.when(next_offset.isNull(), "never_read")
        .when(expired_record_count() > 0, "lost")
        .when(F.col("unread") > 0, "behind")
        .when(next_offset - 1 > F.col("last_offset"), "beyond_end")
        .otherwise("current")
    )
    records_with_block = records.withColumn(
        "block", offset_block(F.col("record_offset"))
    )
    return (
        _backlog_in_later_blocks(records_with_block, committed_offsets)
        .unionByName(
            _backlog_in_current_block(records_with_block, committed_offsets),
            allowMissingColumns=True,
        )
        .groupBy(_POSITION_COLUMNS)
        .agg(
            F.zeroifnull(F.sum("backlog.records")).alias("unread"),
            F.min("backlog.oldest_ts").alias("oldest_unread_ts"),
            F.min("first_offset").alias("first_offset"),
            F.max("last_offset").alias("last_offset"),
        )
        .withColumns({"expired": expired_record_count(), "status": status})
        .drop("first_offset", "last_offset")
    )


def _backlog_in_later_blocks(
    records_with_block: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    """Return each block's offset range per consumer, with `backlog` set for unreached blocks."""
    block_stats_df = records_with_block.groupBy(*PARTITION_KEYS, "block").agg(
        F.struct(
            F.count("*").alias("records"), F.min("record_ts").alias("oldest_ts")
        ).alias("all"),
        F.min("record_offset").alias("first_offset"),
        F.max("record_offset").alias("last_offset"),
    )
    # Consumers are applications, so the collected set does not grow with data volume.
    readers = committed_offsets.agg(F.collect_set("reader")).scalar()
    is_later_block = F.col("next_offset").isNull() | (
        F.col("block") > offset_block(F.col("next_offset"))
    )
    return (
        block_stats_df.withColumn("readers", readers)
        .withColumn("reader", F.explode("readers"))
        .join(committed_offsets, ["reader", *PARTITION_KEYS], "left")
        .withColumn("backlog", F.when(is_later_block, F.col("all")))
        .select(*_POSITION_COLUMNS, "backlog", "first_offset", "last_offset")
    )


def _backlog_in_current_block(
    records_with_block: DataFrame, committed_offsets: DataFrame
) -> DataFrame:
    record_backlog = F.struct(
        F.lit(1).cast("long").alias("records"), F.col("record_ts").alias("oldest_ts")
    )
    current_blocks_df = committed_offsets.withColumn(
        "block", offset_block(F.col("next_offset"))
    )
    return (
        records_with_block.join(
            broadcast_if_small(current_blocks_df), [*PARTITION_KEYS, "block"]
        )
        .filter("record_offset >= next_offset")
        .select(*_POSITION_COLUMNS, record_backlog.alias("backlog"))
    )


def reader_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each reader's position, backlog and lost records in every partition of both topics."""
    return compute_reader_lag(
        read_both_topics(spark, data_dir), read_commits(spark, data_dir)
    )
