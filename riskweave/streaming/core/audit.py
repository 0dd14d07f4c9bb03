"""Reconciliation of the main job's output against the records expected from the input topics.

Delivery to Kafka is at-least-once, and published records have no unique ID. Counting identical
records is therefore the only way to detect data loss or duplicates after a failure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.deliveries import (
    delivery_count_aggregates,
    reconcile_deliveries,
    with_content,
)
from riskweave.sources.inputs import Topics, read_published
from riskweave.sources.kafka import KafkaTopic


def audit_delivery(published_df: DataFrame, topics: Topics) -> DataFrame:
    """Count the `expected`, `published`, `missing` and `surplus` records per birth year.

    `published_df` holds each record's JSON in a `value` column. Empty records are ignored.
    """
    counts_df = reconcile_deliveries(
        published_df.sparkSession, topics, with_content(published_df, "value")
    )
    return counts_df.groupBy("birthYear").agg(
        *delivery_count_aggregates(),
        F.sum(F.expr("greatest(expected - published, 0)")).alias("missing"),
        F.sum(F.expr("greatest(published - expected, 0)")).alias("surplus"),
    )


def stream_delivery_audit(
    spark: SparkSession,
    data_dir: str,
    published: str | None = None,
    brokers: str | None = None,
) -> DataFrame:
    """Count missing and duplicate records in the main job's output, per birth year.

    `published` is the job's output directory, or its output topic if `brokers` is set. Audits the
    `published_records` table by default.
    """
    if not published:
        records_df = read_published(spark, data_dir)
    elif brokers:
        records_df = KafkaTopic(brokers, published, tolerate_loss=False).history(spark)
    else:
        records_df = spark.read.parquet(published)
    values_df = records_df.withColumnRenamed("record_value", "value").select("value")
    return audit_delivery(values_df, Topics.in_folder(data_dir))
