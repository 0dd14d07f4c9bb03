"""Kafka-backed topics. Requires Spark's `spark-sql-kafka-0-10` package."""

import json
from collections.abc import Mapping
from dataclasses import KW_ONLY, dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.sources.topic import Topic

_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class KafkaTopic(Topic):
    """A Kafka topic, identified by bootstrap servers and name.

    `tolerate_loss` controls whether a job continues when records expire before it reads them.
    `records_per_batch` limits the size of each micro-batch, and `records_per_task` splits a large
    partition across multiple tasks. `partitions` is only needed to resume from committed offsets
    when the topic's highest-numbered partitions are empty.
    """

    brokers: str
    name: str
    _: KW_ONLY
    tolerate_loss: bool
    records_per_batch: int | None = None
    records_per_task: int = 2_000_000
    partitions: int = 1
    client_options: Mapping[str, str] = field(default_factory=dict)

    connector: ClassVar[str] = "kafka"

    def history(self, spark: SparkSession) -> DataFrame:
        return _to_records(
            spark.read.load(format=self.connector, **self._read_options())
        )

    def stream(
        self, spark: SparkSession, starting_offsets: DataFrame | None = None
    ) -> DataFrame:
        options = self._read_options()
        if starting_offsets is not None:
            options["startingOffsets"] = self._starting_offsets(starting_offsets)
        if self.records_per_batch:
            options["maxOffsetsPerTrigger"] = str(self.records_per_batch)
        return _to_records(spark.readStream.load(format=self.connector, **options))

    def publish(self, records: DataFrame) -> None:
        """Publish record keys and values. Kafka assigns the partitions, offsets and timestamps."""
        messages = records.select(
            F.col("record_key").alias("key"), F.col("record_value").alias("value")
        )
        writer = messages.write.format(self.connector).options(**self._connection())
        writer.save(mode="append", topic=self.name)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.brokers, **self.client_options}

    def _read_options(self) -> dict[str, str]:
        return {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "failOnDataLoss": str(not self.tolerate_loss).lower(),
            "maxRecordsPerPartition": str(self.records_per_task),
            **self._connection(),
        }

    def _starting_offsets(self, offsets_df: DataFrame) -> str:
        """Build the `startingOffsets` JSON, in which Spark requires every partition.

        Collects only one small row per partition to the driver.
        """
        committed = {row.partition_id: row.next_offset for row in offsets_df.collect()}
        offsets = dict.fromkeys(
            range(max([self.partitions - 1, *committed]) + 1), _EARLIEST_OFFSET
        )
        offsets |= {
            partition: max(offset, 0)
            for partition, offset in committed.items()
            if offset is not None
        }
        return json.dumps({self.name: offsets})


def _to_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        F.col("offset").alias("record_offset"),
        F.col("partition").cast("long").alias("partition_id"),
        "topic",
        F.col("timestamp").alias("record_ts"),
        F.col("timestampType").alias("ts_type"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
    )
