"""Deduplication of resent readings, so consumers receive each reading once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.risk import readings
from riskweave.storage.tables import AppendTable
from riskweave.streaming.job import TableJob, advance_state

READING_SCHEMA = "customer string, risk_ts timestamp, score float"


class DeduplicationJob(TableJob):
    """Appends the first occurrence of each reading and drops duplicates, however late they arrive.

    `dropDuplicates` would send all duplicates of a reading to one task. An aggregation combines
    them before the shuffle, and its state shows whether an earlier batch contained the reading.
    """

    def __post_init__(self) -> None:
        self.distinct = AppendTable(self.spark, self.path("readings"), READING_SCHEMA)

    def rows(self) -> DataFrame:
        dedup_keys = self.distinct.schema.names
        # In a stream this is the batch timestamp, which Spark checkpoints and reuses on replay.
        batch_ts = F.current_timestamp().alias("batch_ts")
        return (
            readings(self.topics.risk.stream(self.spark))
            .select(*dedup_keys, batch_ts)
            .groupBy(*dedup_keys)
            .agg((F.min("batch_ts") == F.max("batch_ts")).alias("is_new"))
            .filter("is_new")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.distinct.has_batch(batch_id):
            advance_state(batch_df)
        self.distinct.append(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.distinct.read()


def stream_risk_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the risk events and deduplicate them by customer, reading timestamp and score."""
    return DeduplicationJob.on_tables(spark, data_dir).catch_up()
