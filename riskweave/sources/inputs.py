"""Job inputs: the two source topics and a directory of exported tables."""

from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from riskweave.schemas import CUSTOMER_SNAPSHOT_SCHEMA, READER_COMMIT_SCHEMA
from riskweave.sources.folders import ArchivedTopic, FolderTopic
from riskweave.sources.kafka import KafkaTopic
from riskweave.sources.topic import Topic

CHANGES = "store_changes"
RISK_EVENTS = "risk_events"
PUBLISHED = "published_records"


@dataclass(frozen=True)
class Topics:
    """The store change log and risk event topics. Factory methods pass `options` to both."""

    changes: Topic
    risk: Topic

    @classmethod
    def in_folder(
        cls,
        data_dir: str,
        changes: str = CHANGES,
        risk: str = RISK_EVENTS,
        **options: Any,
    ) -> Self:
        return cls(
            FolderTopic(table_path(data_dir, changes), changes, **options),
            FolderTopic(table_path(data_dir, risk), risk, **options),
        )

    @classmethod
    def in_archive(
        cls, path: str, changes: str = CHANGES, risk: str = RISK_EVENTS, **options: Any
    ) -> Self:
        return cls(
            ArchivedTopic(path, changes, **options),
            ArchivedTopic(path, risk, **options),
        )

    @classmethod
    def on_brokers(
        cls,
        brokers: str,
        changes: str = CHANGES,
        risk: str = RISK_EVENTS,
        **options: Any,
    ) -> Self:
        return cls(
            KafkaTopic(brokers, changes, **options),
            KafkaTopic(brokers, risk, **options),
        )

    def stream_both(self, spark: SparkSession) -> DataFrame:
        """Return the union of both topic streams, distinguished by the `topic` column."""
        return self.changes.stream(spark).unionByName(self.risk.stream(spark))


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table's Parquet file or directory under `data_dir`."""
    return f"{data_dir}/{table}.parquet"


def read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the store's change log."""
    return Topics.in_folder(data_dir).changes.history(spark)


def read_risk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the risk topic."""
    return Topics.in_folder(data_dir).risk.history(spark)


def read_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the main job's output topic."""
    return FolderTopic(table_path(data_dir, PUBLISHED), PUBLISHED).history(spark)


def read_both_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from both topics, distinguished by the `topic` column."""
    return read_changes(spark, data_dir).unionByName(read_risk_events(spark, data_dir))


def read_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the customer snapshot, renaming columns to match the customer JSON schema."""
    snapshot_df = spark.read.schema(CUSTOMER_SNAPSHOT_SCHEMA).parquet(
        table_path(data_dir, "customer_snapshot")
    )
    return snapshot_df.withColumnsRenamed(
        {"customer_name": "customerName", "birth_day": "birthDay"}
    )


def read_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the offsets committed by topic consumers."""
    return spark.read.schema(READER_COMMIT_SCHEMA).parquet(
        table_path(data_dir, "reader_commits")
    )
