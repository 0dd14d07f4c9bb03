"""Hourly aggregation of the risk stream by reading timestamp."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import DAY, shift_timestamp
from riskweave.operators.risk import readings
from riskweave.operators.score_totals import (
    TOTALS_SCHEMA,
    totals_aggregates,
    mean_score,
    single_row_totals,
)
from riskweave.storage.tables import AppendTable, MergedTable
from riskweave.streaming.job import TableJob

HOURLY_TOTALS_SCHEMA = f"hour_start timestamp, {TOTALS_SCHEMA}"
QUARANTINE_SCHEMA = """
    partition_id long, record_offset long, record_ts timestamp,
    customer string, score float, risk_ts timestamp, reason string
"""


@dataclass
class HourlyScores(TableJob):
    """Aggregates readings by hour and quarantines those flagged as `late` or `future`.

    A reading is late if `record_ts` is more than `max_delay` after `risk_ts`. This depends only on
    the record, whereas a watermark would depend on batching and one bad clock could advance it.
    """

    max_delay: timedelta = DAY

    reads_batch_twice = True

    def __post_init__(self) -> None:
        self.hours = MergedTable(
            self.spark, self.path("hours"), HOURLY_TOTALS_SCHEMA, _merge_hourly_totals
        )
        self.set_aside = AppendTable(
            self.spark, self.path("set_aside"), QUARANTINE_SCHEMA
        )

    def rows(self) -> DataFrame:
        record_ts = F.col("record_ts")
        risk_ts = F.col("risk_ts")
        reason = F.when(record_ts < risk_ts, "future").when(
            record_ts > shift_timestamp(risk_ts, self.max_delay), "late"
        )
        return readings(self.topics.risk.stream(self.spark)).withColumn(
            "reason", reason
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        hour_start = F.window("risk_ts", "1 hour")["start"].alias("hour_start")
        on_time_df = batch_df.filter("reason IS NULL").select(
            hour_start, *single_row_totals()
        )
        self.hours.upsert(on_time_df, batch_id)
        self.set_aside.append(batch_df.filter("reason IS NOT NULL"), batch_id)

    def result(self) -> DataFrame:
        hourly_df = self.hours.read()
        return hourly_df.select(
            "hour_start", "readings", mean_score(), "min_score", "max_score"
        )


def _merge_hourly_totals(hours: DataFrame) -> DataFrame:
    return hours.groupBy("hour_start").agg(*totals_aggregates())


def stream_risk_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the on-time readings and return the count and mean, min and max score per hour."""
    return HourlyScores.on_tables(spark, data_dir).catch_up()
