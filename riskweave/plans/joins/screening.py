"""Prefilter scores against a Bloom filter of known emails before the join."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.changes import profiles
from riskweave.operators.membership import (
    BLOOM_FILTER_SCHEMA,
    build_bloom_filter,
    with_membership,
)
from riskweave.operators.risk import scores_with_customer
from riskweave.sources.inputs import read_changes, read_risk_events
from riskweave.storage.scratch import scratch_folder
from riskweave.storage.tables import VersionedTable


def approx_known_customer_filter(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store a Bloom filter of profile emails and flag the scored customers that pass it.

    The filter has no false negatives, so prefiltering never drops a join match.
    """
    filter_table = VersionedTable(
        spark, folder or scratch_folder(spark, "known"), BLOOM_FILTER_SCHEMA
    )
    filter_table.replace(
        build_bloom_filter(profiles(read_changes(spark, data_dir)), "email")
    )
    scores = scores_with_customer(read_risk_events(spark, data_dir))
    customers = scores.groupBy("customer").agg(F.count("*").alias("records"))
    return with_membership(customers, "customer", filter_table.read(), "passes")
