"""A field-level change feed derived from full-document customer writes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ORDER
from riskweave.operators.changes import PROFILE_FIELDS, profiles
from riskweave.operators.timelines import Timeline
from riskweave.storage.tables import AppendTable, MergedTable
from riskweave.streaming.ordered import OrderedJob

FIELD_CHANGE_SCHEMA = """
    partition_id long, record_offset long, field string, email string, record_ts timestamp,
    old_value string, new_value string
"""

# The struct starts with the record ordering columns, so a later profile compares as greater.
LAST_PROFILE_SCHEMA = """
    email string,
    profile struct<
        record_ts: timestamp, record_offset: long, partition_id: long,
        customerName: string, phone: string, birthDay: string
    >
"""


class FieldChanges(OrderedJob):
    """Appends the old and new value of each field that changed since the previous profile.

    Changes are buffered for the `disorder` interval. A profile that arrives further out of order
    than that is ignored and counted in `too_late`.
    """

    def __post_init__(self) -> None:
        self.feed = AppendTable(self.spark, self.path("feed"), FIELD_CHANGE_SCHEMA)
        self.last_profiles = MergedTable(
            self.spark,
            self.path("last_profiles"),
            LAST_PROFILE_SCHEMA,
            _get_latest_profiles,
            "email",
        )

    def rows(self) -> DataFrame:
        profile = F.struct(*RECORD_ORDER, *PROFILE_FIELDS).alias("profile")
        profiles_df = profiles(self.topics.changes.stream(self.spark))
        return profiles_df.select("email", *RECORD_ORDER, profile)

    def process_in_order(self, batch_df: DataFrame, batch_id: int) -> None:
        # State rows have a null record timestamp, so they sort before all rows in the batch.
        state_df = self.last_profiles.read(before=batch_id, keys=batch_df)
        with_previous_df = Timeline.measured(batch_df, ["email"]).running(
            batch_df.unionByName(state_df, allowMissingColumns=True),
            F.max,
            previous="profile",
        )
        self.feed.append(
            _explode_changed_fields(with_previous_df.filter("profile > previous")),
            batch_id,
        )
        self.last_profiles.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.feed.read()


def _get_latest_profiles(written: DataFrame) -> DataFrame:
    return written.groupBy("email").agg(F.max("profile").alias("profile"))


def _explode_changed_fields(df: DataFrame) -> DataFrame:
    fields = (
        F.struct(
            F.lit(name).alias("field"),
            F.col("previous")[name].alias("old_value"),
            F.col("profile")[name].alias("new_value"),
        )
        for name in PROFILE_FIELDS
    )
    return df.select("*", F.inline(F.array(*fields))).filter(
        "NOT old_value <=> new_value"
    )


def stream_customer_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the change log and return one row per changed field, with its old and new value."""
    return FieldChanges.on_tables(spark, data_dir).catch_up()
