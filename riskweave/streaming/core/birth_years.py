"""Streaming extraction of the email and birth year from each customer write."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.changes import profiles
from riskweave.streaming.job import SinkJob


class BirthYears(SinkJob):
    """Appends `email` and `birthYear` for each profile in the change log."""

    def rows(self) -> DataFrame:
        return profiles(self.topics.changes.stream(self.spark)).select(
            "email", "birthYear"
        )


def stream_customer_birth_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return the email and birth year of each customer write."""
    return BirthYears.on_tables(spark, data_dir).catch_up()
