"""Base class for jobs that process each customer's records in event-time order."""

from abc import abstractmethod
from dataclasses import dataclass, field
from datetime import timedelta
from functools import cached_property
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from riskweave.functions.ordering import RECORD_ORDER
from riskweave.operators.pairs import WATERMARK_DELAY
from riskweave.operators.records import with_watermark
from riskweave.streaming.clock import EventTimeClock
from riskweave.streaming.job import TableJob


@dataclass
class OrderedJob(TableJob):
    """A job that sorts within each micro-batch but requires event-time order across batches.

    Records may arrive out of order by up to the watermark delay `disorder`, so each is buffered
    that long in Spark's state store. With a delay of zero, records are processed immediately.
    Either way, records that exceed the allowed lateness are counted in `too_late`.
    """

    disorder: timedelta = field(default=WATERMARK_DELAY, kw_only=True)

    reads_batch_twice = True

    @classmethod
    def on_tables(cls, spark: SparkSession, data_dir: str, **kwargs: Any) -> Self:
        """Create a job with no watermark delay by default, since all records arrive in one batch."""
        return super().on_tables(spark, data_dir, **{"disorder": timedelta(0)} | kwargs)

    def writer(self) -> DataStreamWriter:
        stream_df = (
            _buffer_until_watermark(self.rows(), self.disorder)
            if self.disorder
            else self.rows()
        )
        return stream_df.writeStream.outputMode("append").foreachBatch(
            self._process_batch
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.disorder:
            self._report_overtaken(batch_df, batch_id)
        self.process_in_order(batch_df, batch_id)

    @abstractmethod
    def process_in_order(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of `rows`."""

    @cached_property
    def _clock(self) -> EventTimeClock:
        return EventTimeClock(self.spark, self.path("clock"))

    def _report_overtaken(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_max_ts, _ = self._clock.advance(batch_df, "record_ts", batch_id)
        self.report_too_late(
            batch_df.filter(F.col("record_ts") < previous_max_ts).count(), batch_id
        )


def _buffer_until_watermark(df: DataFrame, watermark_delay: timedelta) -> DataFrame:
    """Buffer each record in its own group, which Spark emits once the watermark passes it."""
    by_record = with_watermark(df, watermark_delay).groupBy(*RECORD_ORDER)
    return by_record.agg(F.first(F.struct(*df.columns)).alias("row")).select("row.*")
