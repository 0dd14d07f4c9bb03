"""Sessionization of each customer's readings, so that repeated attempts count as one."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.risk import readings
from riskweave.operators.score_totals import (
    TOTALS_SCHEMA,
    totals_aggregates,
    mean_score,
    single_row_totals,
)
from riskweave.operators.spans import SPAN_SCHEMA, merge_spans, point_span
from riskweave.storage.tables import MergedTable
from riskweave.streaming.job import TableJob

SESSION_SCHEMA = f"{SPAN_SCHEMA}, {TOTALS_SCHEMA}"


@dataclass
class Sessions(TableJob):
    """Maintains a session table; inactivity longer than `gap` starts a new session.

    Sessions are never closed, so a late reading can extend one or merge two. Spark's session
    window would need a watermark to emit sessions, and would then drop such readings.
    """

    gap: timedelta = timedelta(minutes=30)

    def __post_init__(self) -> None:
        self.sessions = MergedTable(
            self.spark, self.path("sessions"), SESSION_SCHEMA, self._merge
        )

    def rows(self) -> DataFrame:
        readings_df = readings(self.topics.risk.stream(self.spark))
        return readings_df.select(*point_span("risk_ts"), *single_row_totals())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.sessions.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.sessions.read().select(
            "customer", "first_ts", "last_ts", "readings", mean_score(), "max_score"
        )

    def _merge(self, sessions_df: DataFrame) -> DataFrame:
        return merge_spans(sessions_df, self.gap, *totals_aggregates())


def stream_risk_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the readings and sessionize them with a 30-minute inactivity gap."""
    return Sessions.on_tables(spark, data_dir).catch_up()
