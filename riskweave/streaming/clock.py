"""Event-time tracking for a stream, persisted across batches and restarts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.storage.tables import VersionedTable


class EventTimeClock:
    """Tracks the maximum event time seen so far in a single-row table."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = VersionedTable(spark, path, "micros long")

    def advance(
        self, batch_df: DataFrame, time_col: str, batch_id: int
    ) -> tuple[Column, Column]:
        """Advance the clock and return the maximum event time before and after the batch.

        Both are constant columns, and are null until a record has been seen.
        """
        previous_df = self._table.read(before=batch_id).selectExpr(
            "micros", "micros AS before"
        )
        times_df = previous_df.union(
            batch_df.select(F.unix_micros(time_col), F.lit(None))
        )
        max_times = times_df.agg(F.max("before"), F.max("micros")).first()
        before, after = (F.lit(micros).cast("long") for micros in max_times)
        single_row_df = batch_df.sparkSession.range(1, numPartitions=1)
        self._table.replace(single_row_df.select(after.alias("micros")), batch_id)
        return F.timestamp_micros(before), F.timestamp_micros(after)
