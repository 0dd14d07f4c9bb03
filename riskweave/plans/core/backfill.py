"""Backfill the joined customer risk table, partitioned by the day each score was sent."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import utc_day
from riskweave.operators.changes import profiles
from riskweave.operators.pairs import PAIR_COLUMNS, pairs, prepare_profiles_for_join
from riskweave.operators.risk import scores_with_customer
from riskweave.sources.inputs import Topics
from riskweave.storage.scratch import scratch_folder

DATED_PAIR_SCHEMA = (
    "email string, birthYear string, customer string, score float, record_day date"
)


@dataclass
class PairTable:
    """A Parquet table at `path` with the profile-score pairs from `topics`, partitioned by day.

    A rebuild overwrites only the partitions for which the topics yield pairs, so days whose source
    records have expired are preserved. The change log is decoded once and reused across rebuilds.
    """

    spark: SparkSession
    topics: Topics
    path: str

    def rebuild(self, day: date | None = None) -> None:
        """Rebuild the partition for one UTC day, or the full history if `day` is None."""
        risk_topic = self.topics.risk
        records = (
            risk_topic.history(self.spark)
            if day is None
            else risk_topic.sent_on(self.spark, day)
        )
        (
            pairs(self._profiles, scores_with_customer(records))
            .select(*PAIR_COLUMNS, utc_day(F.col("record_ts")).alias("record_day"))
            # Avoid having every task write to every partition. Only large partitions are split.
            .hint("rebalance", "record_day")
            .write.option("partitionOverwriteMode", "dynamic")
            .parquet(self.path, mode="overwrite", partitionBy="record_day")
        )

    def read(self) -> DataFrame:
        return self.spark.read.schema(DATED_PAIR_SCHEMA).parquet(self.path)

    @cached_property
    def _profiles(self) -> DataFrame:
        return prepare_profiles_for_join(
            profiles(self.topics.changes.history(self.spark))
        )


def backfill_customer_risk_table(
    spark: SparkSession, data_dir: str, table_path: str | None = None
) -> DataFrame:
    """Rebuild and return the customer risk table from the full history of both topics.

    Scores keep arriving during the backfill, so the latest partition is rebuilt again at the end.
    """
    table = PairTable(
        spark, Topics.in_folder(data_dir), table_path or scratch_folder(spark, "pairs")
    )
    table.rebuild()
    latest_day = table.read().agg(F.max("record_day")).first()[0]
    if latest_day is not None:
        table.rebuild(latest_day)
    return table.read()


def backfill_one_day(
    spark: SparkSession, data_dir: str, table_path: str, day: date
) -> DataFrame:
    """Rebuild and return the `day` partition of the customer risk table at `table_path`."""
    table = PairTable(spark, Topics.in_folder(data_dir), table_path)
    table.rebuild(day)
    return table.read().filter(F.col("record_day") == day)
