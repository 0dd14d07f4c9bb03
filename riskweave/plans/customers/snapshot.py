"""Compare the store's customer snapshot with the change log, and backfill the log from it."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import newest
from riskweave.functions.text import to_base64
from riskweave.operators.changes import PROFILE_FIELDS, profiles, snapshot_profiles
from riskweave.operators.lookups import with_shuffle_hint
from riskweave.operators.records import decode_records
from riskweave.schemas import CUSTOMER_SCHEMA
from riskweave.sources.folders import FolderTopic
from riskweave.sources.inputs import CHANGES, read_changes, read_snapshot
from riskweave.storage.scratch import scratch_folder

CUSTOMER_SET = "customer_docs"
# Envelope for a single-entry sorted-set write. Takes the base64-encoded key and element.
WRITE_ENVELOPE_TEMPLATE = (
    '{"key":"%s","existType":"NONE","ch":false,"incr":false,'
    '"zSetEntries":[{"element":"%s","score":0.0}]}'
)
# In a folder topic, snapshot records get a dedicated partition and a timestamp before all changes.
SNAPSHOT_PARTITION = -1
SNAPSHOT_TS = datetime(1970, 1, 1, tzinfo=UTC)

_CHANGE_FLAG_FIELDS = {
    "name_changed": "customerName",
    "phone_changed": "phone",
    "birth_day_changed": "birthDay",
}


def diff_against_snapshot(snapshot: DataFrame, profile_writes: DataFrame) -> DataFrame:
    """Compare the latest profile with the snapshot, field by field, for emails on either side."""
    baseline = snapshot_profiles(snapshot).select(
        "email", F.struct(*PROFILE_FIELDS).alias("old")
    )
    latest = profile_writes.groupBy("email").agg(newest(*PROFILE_FIELDS).alias("new"))
    old, new = F.col("old"), F.col("new")
    status = (
        F.when(new.isNull(), "only_snapshot")
        .when(old.isNull(), "only_log")
        .when(old == new, "same")
        .otherwise("changed")
    )

    def has_changed(field: str) -> Column:
        return F.when(
            old.isNotNull() & new.isNotNull(), ~old[field].eqNullSafe(new[field])
        )

    return baseline.join(latest, "email", "full").select(
        "email",
        status.alias("status"),
        *(
            has_changed(field).alias(flag)
            for flag, field in _CHANGE_FLAG_FIELDS.items()
        ),
    )


def to_change_records(snapshot: DataFrame) -> DataFrame:
    """Convert each snapshot row to a raw record that writes its customer, for `Topic.publish`."""
    document = F.to_json(F.struct(*CUSTOMER_SCHEMA.names), {"ignoreNullFields": "true"})
    key = F.lit(CUSTOMER_SET)
    value = F.format_string(
        WRITE_ENVELOPE_TEMPLATE, to_base64(key), to_base64(document)
    )
    return snapshot.select(
        F.col("entry_no").alias("record_offset"),
        F.lit(SNAPSHOT_PARTITION).cast("long").alias("partition_id"),
        F.lit(SNAPSHOT_TS).alias("record_ts"),
        F.lit(0).alias("ts_type"),
        key.cast("binary").alias("record_key"),
        value.cast("binary").alias("record_value"),
    )


def snapshot_log_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as new, changed, unchanged or missing in the log versus the snapshot."""
    return diff_against_snapshot(
        read_snapshot(spark, data_dir), profiles(read_changes(spark, data_dir))
    )


def snapshot_to_change_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Backfill a change record folder from the snapshot so that streams see existing customers.

    Entries already in the folder are skipped. Returns all of its snapshot records decoded as text.
    """
    topic = FolderTopic(folder or scratch_folder(spark, "exported"), CHANGES)
    topic.create(spark)

    def read_backfill() -> DataFrame:
        return topic.history(spark).filter(F.col("partition_id") == SNAPSHOT_PARTITION)

    records = to_change_records(read_snapshot(spark, data_dir))
    topic.publish(
        records.join(with_shuffle_hint(read_backfill()), "record_offset", "left_anti")
    )
    return decode_records(read_backfill()).select(
        F.col("record_offset").alias("entry_no"), "key", "value"
    )
