"""Common interface for raw record sources."""

from abc import ABC, abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import DAY, utc_midnight


class LostRecordsError(RuntimeError):
    """Raised when expected records are missing and the source does not tolerate data loss."""


class Topic(ABC):
    """A named, partitioned log whose rows follow `riskweave.schemas.RECORD_SCHEMA`."""

    name: str
    tolerate_loss: bool

    @abstractmethod
    def history(self, spark: SparkSession) -> DataFrame:
        """Read all records currently in the topic as a batch."""

    def sent_on(self, spark: SparkSession, day: date) -> DataFrame:
        """Read the records whose timestamp falls on the given UTC day."""
        record_ts = F.col("record_ts")
        start, end = (utc_midnight(F.lit(boundary)) for boundary in (day, day + DAY))
        return self.history(spark).filter((record_ts >= start) & (record_ts < end))

    @abstractmethod
    def stream(
        self, spark: SparkSession, starting_offsets: DataFrame | None = None
    ) -> DataFrame:
        """Read the topic as a stream, from the earliest offset by default.

        `starting_offsets` (`partition_id`, `next_offset`) overrides this for the listed partitions.
        """

    @abstractmethod
    def publish(self, records: DataFrame) -> None:
        """Append a batch of records to the topic."""
