"""Alerts for customers whose risk score rises sharply from one reading to the next."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.risk import readings
from riskweave.operators.timelines import Timeline
from riskweave.storage.tables import AppendTable, MergedTable
from riskweave.streaming.ordered import OrderedJob

ALERT_SCHEMA = """
    customer string, risk_ts timestamp, score float, previous_ts timestamp, previous_score float
"""
LAST_ACCEPTED_SCHEMA = """
    customer string, reading struct<risk_ts: timestamp, seniority: array<long>, score: float>
"""


@dataclass
class ScoreJumps(OrderedJob):
    """Appends an alert when an accepted score exceeds the previous one by at least `threshold`.

    A reading is accepted if its `risk_ts` is after all of the customer's previous ones and not
    after its `record_ts`. Duplicate, out-of-order and future-dated readings thus raise no alerts.
    """

    threshold: float = 10.0

    def __post_init__(self) -> None:
        self.alerts = AppendTable(self.spark, self.path("alerts"), ALERT_SCHEMA)
        self.last_accepted = MergedTable(
            self.spark,
            self.path("last_accepted"),
            LAST_ACCEPTED_SCHEMA,
            _get_last_accepted,
            "customer",
        )

    def rows(self) -> DataFrame:
        return readings(self.topics.risk.stream(self.spark)).filter(
            "risk_ts <= record_ts"
        )

    def process_in_order(self, batch_df: DataFrame, batch_id: int) -> None:
        ranked_df = batch_df.withColumn("reading", _ranked_reading(batch_id))
        # Stored rows have no record timestamp, so they sort before all rows in the batch.
        stored_df = self.last_accepted.read(before=batch_id, keys=batch_df)
        with_previous_df = Timeline.measured(batch_df, ["customer"]).running(
            ranked_df.unionByName(stored_df, allowMissingColumns=True),
            F.max,
            previous="reading",
        )
        reading = F.col("reading")
        previous = F.col("previous")
        is_accepted = reading["risk_ts"] > previous["risk_ts"]
        score_delta = reading["score"].cast("double") - previous["score"].cast("double")
        alerts_df = with_previous_df.filter(
            is_accepted & (score_delta >= self.threshold)
        ).select(
            "customer",
            "reading.risk_ts",
            "reading.score",
            previous["risk_ts"].alias("previous_ts"),
            previous["score"].alias("previous_score"),
        )
        self.alerts.append(alerts_df, batch_id)
        self.last_accepted.upsert(ranked_df, batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


def _ranked_reading(batch_id: int) -> Column:
    """Build a struct whose max is the last accepted reading: latest `risk_ts`, then first to arrive."""
    arrival_order = (
        F.lit(batch_id),
        F.unix_micros("record_ts"),
        "record_offset",
        "partition_id",
    )
    tiebreaker = F.array(*map(F.bitwise_not, arrival_order))
    return F.struct("risk_ts", tiebreaker.alias("seniority"), "score")


def _get_last_accepted(ranked: DataFrame) -> DataFrame:
    return ranked.groupBy("customer").agg(F.max("reading").alias("reading"))


def stream_score_jumps(
    spark: SparkSession, data_dir: str, threshold: float = 10.0
) -> DataFrame:
    """Stream the readings and alert each time a customer's score rises by at least `threshold`."""
    return ScoreJumps.on_tables(spark, data_dir, threshold=threshold).catch_up()
