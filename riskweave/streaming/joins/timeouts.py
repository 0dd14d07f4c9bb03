"""Detection of scores that time out waiting for their customer's profile."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ORDER
from riskweave.functions.times import HOUR, shift_timestamp
from riskweave.operators.changes import customer_records, is_profile
from riskweave.operators.pairs import WATERMARK_DELAY
from riskweave.operators.risk import risk_values
from riskweave.storage.tables import AppendTable, MergedTable, VersionedTable
from riskweave.streaming.clock import EventTimeClock
from riskweave.streaming.job import TableJob

TIMEOUT_SCHEMA = "partition_id long, record_offset long, customer string, score float, deadline timestamp"
FIRST_PROFILE_SCHEMA = "email string, first_ts timestamp"


@dataclass
class UnmatchedTimeouts(TableJob):
    """Appends each risk record with no profile sent by its deadline (record time + `patience`).

    A record stays pending until both topics pass its deadline, so a lagging change log causes no
    false timeouts. The watermark delay `disorder` extends the wait for out-of-order records. Any
    profile later than that may have caused a false timeout and is counted in `too_late`.
    """

    patience: timedelta = HOUR
    disorder: timedelta = WATERMARK_DELAY

    reads_batch_twice = True

    def __post_init__(self) -> None:
        self.timeouts = AppendTable(self.spark, self.path("timeouts"), TIMEOUT_SCHEMA)
        self.unmatched = VersionedTable(
            self.spark, self.path("unmatched"), f"{TIMEOUT_SCHEMA}, timed_out boolean"
        )
        self.first_profiles = MergedTable(
            self.spark,
            self.path("first_profiles"),
            FIRST_PROFILE_SCHEMA,
            _get_first_profile_times,
            "email",
        )
        self.clocks = {
            ts_col: EventTimeClock(self.spark, self.path(ts_col))
            for ts_col in ("change_sent", "risk_sent")
        }

    def rows(self) -> DataFrame:
        changes_df = customer_records(self.topics.changes.stream(self.spark)).select(
            F.col("record_ts").alias("change_sent"),
            F.when(is_profile(), F.col("email")).alias("email"),
        )
        risk_df = risk_values(self.topics.risk.stream(self.spark))
        risk_df = risk_df.select(*RECORD_ORDER, "customer", "score")
        return changes_df.unionByName(
            risk_df.withColumnRenamed("record_ts", "risk_sent"),
            allowMissingColumns=True,
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        profiles_df = batch_df.select(
            "email", F.col("change_sent").alias("first_ts")
        ).dropna()
        self.first_profiles.upsert(profiles_df, batch_id)
        previous_watermark, watermark = self._advance_clock(batch_df, batch_id)
        self.report_too_late(
            profiles_df.filter(F.col("first_ts") < previous_watermark).count(), batch_id
        )

        pending_df = self._waiting(batch_df, batch_id)
        pending_keys_df = pending_df.select(F.col("customer").alias("email"))
        stored_profiles_df = self.first_profiles.read(
            before=batch_id, keys=pending_keys_df
        )
        known_profiles_df = stored_profiles_df.unionByName(
            self.first_profiles.changes(batch_id)
        )
        join_condition = F.expr("email = customer AND first_ts <= deadline")
        timed_out = F.coalesce(F.col("deadline") < watermark, F.lit(False))
        unmatched_df = pending_df.join(
            known_profiles_df, join_condition, "left_anti"
        ).withColumn("timed_out", timed_out)
        self.unmatched.replace(unmatched_df, batch_id)
        self.timeouts.append(self.unmatched.read().filter("timed_out"), batch_id)

    def result(self) -> DataFrame:
        return self.timeouts.read()

    def _advance_clock(self, batch_df: DataFrame, batch_id: int) -> list[Column]:
        """Advance the watermark and return its old and new values; null until both topics have data."""
        event_times = (
            clock.advance(batch_df, ts_col, batch_id)
            for ts_col, clock in self.clocks.items()
        )
        return [
            shift_timestamp(
                F.when(change_ts < risk_ts, change_ts).when(
                    change_ts >= risk_ts, risk_ts
                ),
                -self.disorder,
            )
            for change_ts, risk_ts in zip(*event_times)
        ]

    def _waiting(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        columns = self.timeouts.schema.names
        deadline = shift_timestamp(F.col("risk_sent"), self.patience)
        new_df = batch_df.dropna(subset="customer").withColumn("deadline", deadline)
        pending_df = self.unmatched.read(before=batch_id).filter("NOT timed_out")
        return new_df.select(*columns).unionByName(pending_df.select(*columns))


def _get_first_profile_times(written: DataFrame) -> DataFrame:
    return written.groupBy("email").agg(F.min("first_ts").alias("first_ts"))


def stream_unmatched_risk_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics and return the risk records with no matching profile after one hour."""
    # All records arrive in a single batch, so no watermark delay is needed.
    return UnmatchedTimeouts.on_tables(
        spark, data_dir, disorder=timedelta(0)
    ).catch_up()
