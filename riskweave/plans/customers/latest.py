"""Compact the change log into a lookup table of the latest profile per email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import newest
from riskweave.operators.changes import PROFILE_FIELDS, profiles
from riskweave.sources.inputs import read_changes
from riskweave.storage.scratch import scratch_folder
from riskweave.storage.tables import VersionedTable

LATEST_PROFILE_SCHEMA = """
    email string, customerName string, phone string, birthDay string, birthYear string,
    writes long, first_ts timestamp, last_ts timestamp
"""


def get_latest_profiles(profile_writes: DataFrame) -> DataFrame:
    """Return each email's entire latest profile, its write count and first and last write times."""
    return (
        profile_writes.groupBy("email")
        .agg(
            newest(*PROFILE_FIELDS, "birthYear").alias("newest"),
            F.count("*").alias("writes"),
            F.min("record_ts").alias("first_ts"),
            F.max("record_ts").alias("last_ts"),
        )
        .select("email", "newest.*", "writes", "first_ts", "last_ts")
    )


def customer_latest_profiles(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Overwrite the lookup table of latest profiles and return its contents."""
    table = VersionedTable(
        spark, folder or scratch_folder(spark, "profiles"), LATEST_PROFILE_SCHEMA
    )
    table.replace(get_latest_profiles(profiles(read_changes(spark, data_dir))))
    return table.read()
