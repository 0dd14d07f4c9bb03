"""Append-only sinks for streaming jobs."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


class Sink(ABC):
    """Base class for append-only streaming sinks."""

    @abstractmethod
    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer configured for this sink, without starting the query."""

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """Read all rows written to this sink."""
        raise NotImplementedError(f"{type(self).__name__} keeps nothing to read back")


@dataclass(frozen=True)
class ConsoleSink(Sink):
    """Prints each micro-batch for monitoring. Spark collects the entire batch to the driver."""

    rows_shown: int = 20
    truncate: bool = False

    def writer(self, df: DataFrame) -> DataStreamWriter:
        return df.writeStream.format("console").options(
            numRows=self.rows_shown, truncate=self.truncate
        )


@dataclass(frozen=True)
class FolderSink(Sink):
    """Appends Parquet files to a directory, with exactly-once semantics across restarts.

    With `partition_by`, rows are first rebalanced on those columns so that a micro-batch does not
    write one file per task into each partition. Use it for stateless streams: only there does
    Spark split a large partition across multiple tasks.
    """

    path: str
    partition_by: tuple[str, ...] = ()

    def writer(self, df: DataFrame) -> DataStreamWriter:
        writer = df.writeStream
        if partition_cols := self.partition_by:
            writer = df.hint("rebalance", *partition_cols).writeStream.partitionBy(
                *partition_cols
            )
        return writer.format("parquet").option("path", self.path)

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        return spark.read.schema(schema).parquet(self.path).select(*schema.names)


@dataclass(frozen=True)
class KafkaSink(Sink):
    """Publishes to a Kafka topic with at-least-once delivery.

    If there is no `value` column, each row is serialized as JSON.
    """

    brokers: str
    topic: str
    client_options: Mapping[str, str] = field(default_factory=dict)

    connector: ClassVar[str] = "kafka"

    def options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.topic,
            **self.client_options,
        }

    def writer(self, df: DataFrame) -> DataStreamWriter:
        if "value" not in df.columns:
            null_key = F.lit(None).cast("string").alias("key")
            df = df.select(null_key, F.to_json(F.struct("*")).alias("value"))
        return df.writeStream.format(self.connector).options(**self.options())

    def read(self, spark: SparkSession, schema: StructType) -> DataFrame:
        records = spark.read.load(
            format=self.connector, subscribe=self.topic, **self.options()
        )
        return records.select(
            F.col("key").cast("string"), F.col("value").cast("string")
        )
