"""The graph's data points: one per customer, with the latest birth year and score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ORDER
from riskweave.operators.changes import profiles
from riskweave.operators.risk import readings
from riskweave.storage.tables import MergedTable
from riskweave.streaming.job import TableJob, advance_state

POINT_SCHEMA = (
    "email string, birthYear string, score float, risk_ts timestamp, batch_id long"
)


class GraphPointJob(TableJob):
    """Upserts a customer's data point whenever either stream has a record for that customer.

    The latest score is chosen by `risk_ts`, so late data never overwrites a newer reading. Readings
    with `risk_ts` after `record_ts` indicate clock skew and are ignored. State holds one profile
    and one reading per email, and partial aggregation reduces hot keys before the shuffle.
    """

    def __post_init__(self) -> None:
        self.points = MergedTable(
            self.spark, self.path("points"), POINT_SCHEMA, _get_latest_points
        )

    def rows(self) -> DataFrame:
        profiles_df = profiles(self.topics.changes.stream(self.spark)).select(
            "email", F.struct(*RECORD_ORDER, "birthYear").alias("profile")
        )
        readings_df = (
            readings(self.topics.risk.stream(self.spark))
            .filter("risk_ts <= record_ts")
            .select(
                F.col("customer").alias("email"),
                F.struct("risk_ts", *RECORD_ORDER, "score").alias("reading"),
            )
        )
        return (
            profiles_df.unionByName(readings_df, allowMissingColumns=True)
            .groupBy("email")
            .agg(F.max("profile").alias("profile"), F.max("reading").alias("reading"))
            .dropna()
            .select("email", "profile.birthYear", "reading.score", "reading.risk_ts")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.points.has_batch(batch_id):
            advance_state(batch_df)
        self.points.upsert(
            batch_df.withColumn("batch_id", F.lit(batch_id).cast("long")), batch_id
        )

    def result(self) -> DataFrame:
        return self.points.read().drop("batch_id")


def _get_latest_points(points: DataFrame) -> DataFrame:
    latest_point = F.max(F.struct("batch_id", "birthYear", "score", "risk_ts")).alias(
        "last"
    )
    return points.groupBy("email").agg(latest_point).select("email", "last.*")


def stream_graph_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics and return the latest birth year and score for each customer."""
    return GraphPointJob.on_tables(spark, data_dir).catch_up()
