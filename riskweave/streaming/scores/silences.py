"""Inactivity alerts for customers who have stopped sending risk scores."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.times import WEEK, shift_timestamp
from riskweave.operators.risk import risk_values
from riskweave.operators.spans import SPAN_SCHEMA, merge_spans, point_span
from riskweave.storage.tables import AppendTable, MergedTable
from riskweave.streaming.clock import EventTimeClock
from riskweave.streaming.job import TableJob

ALERT_SCHEMA = "customer string, last_seen timestamp, resumed_at timestamp, stands boolean, batch_id long"
SESSION_END_SCHEMA = "customer string, last_ts timestamp"


@dataclass
class SilentCustomers(TableJob):
    """Raises an alert when a customer has been inactive for longer than the `patience` timeout.

    Event time is the latest record timestamp across all customers, so an alert fires without a new
    record from the inactive customer. That customer's next record closes the alert, and a
    late-arriving record inside the inactivity gap corrects it.

    State holds one row per activity session, regardless of how many records the session contains.
    Each micro-batch updates alerts for the customers in it and for those who just became inactive.
    """

    patience: timedelta = WEEK

    def __post_init__(self) -> None:
        spark = self.spark
        self.activity = MergedTable(
            spark, self.path("activity"), SPAN_SCHEMA, self._merge, "customer"
        )
        self.endings = AppendTable(
            spark, self.path("endings"), SESSION_END_SCHEMA, sorted_by="last_ts"
        )
        self.alerts = MergedTable(
            spark, self.path("alerts"), ALERT_SCHEMA, _get_latest_revisions, "customer"
        )
        self.clock = EventTimeClock(spark, self.path("clock"))

    def rows(self) -> DataFrame:
        return risk_values(self.topics.risk.stream(self.spark)).select(
            *point_span("record_ts")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.activity.upsert(batch_df, batch_id)
        updated_sessions = self.activity.changes(batch_id)
        self.endings.append(updated_sessions, batch_id)
        previous_event_time, event_time = self.clock.advance(
            updated_sessions, "last_ts", batch_id
        )
        is_newly_inactive = self._silent_until(event_time) & ~self._silent_until(
            previous_event_time
        )
        timed_out_sessions = self.endings.read(before=batch_id).filter(
            is_newly_inactive
        )
        affected_customers = updated_sessions.select("customer").union(
            timed_out_sessions.select("customer")
        )

        sessions = self.activity.read(before=batch_id + 1, keys=affected_customers)
        raised_alerts = self._silences(sessions, event_time).withColumn(
            "stands", F.lit(True)
        )
        retracted_alerts = self.alerts.read(
            batch_id, keys=affected_customers
        ).withColumn("stands", F.lit(False))
        revisions = raised_alerts.unionByName(
            retracted_alerts, allowMissingColumns=True
        )
        self.alerts.upsert(
            revisions.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )

    def result(self) -> DataFrame:
        return (
            self.alerts.read()
            .filter("stands")
            .select("customer", "last_seen", "resumed_at")
        )

    def _merge(self, sessions: DataFrame) -> DataFrame:
        return merge_spans(sessions, self.patience)

    def _silences(self, sessions: DataFrame, event_time: Column) -> DataFrame:
        resumed_at = F.lead("first_ts").over(
            Window.partitionBy("customer").orderBy("first_ts")
        )
        return (
            sessions.withColumn("resumed_at", resumed_at)
            .filter(self._silent_until(F.coalesce("resumed_at", event_time)))
            .select("customer", F.col("last_ts").alias("last_seen"), "resumed_at")
        )

    def _silent_until(self, timestamp: Column) -> Column:
        return F.col("last_ts") < shift_timestamp(timestamp, -self.patience)


def _get_latest_revisions(alerts: DataFrame) -> DataFrame:
    """Return the latest revision of each alert. Within a batch, re-raising overrides a retraction."""
    key_columns = ["customer", "last_seen"]
    latest_revision = F.max(F.struct("batch_id", "stands", "resumed_at")).alias("last")
    return (
        alerts.groupBy(key_columns).agg(latest_revision).select(*key_columns, "last.*")
    )


def stream_silent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the risk events and return one row per inactivity gap longer than seven days."""
    return SilentCustomers.on_tables(spark, data_dir).catch_up()
