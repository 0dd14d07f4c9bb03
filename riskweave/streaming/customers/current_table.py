"""A current-state customer table, bootstrapped from a snapshot and updated from the change log."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.functions.ordering import RECORD_ORDER, record_position
from riskweave.operators.changes import (
    PROFILE_FIELDS,
    parse_envelopes,
    first_element,
    is_profile,
    snapshot_profiles,
    with_customer,
)
from riskweave.schemas import ELEMENTS_ONLY_SCHEMA, SET_COMMAND_SCHEMA
from riskweave.sources.inputs import read_snapshot
from riskweave.storage.tables import MergedTable
from riskweave.streaming.job import TableJob

CHANGE_SCHEMA = """
    email string, is_removal boolean, customerName string, phone string, birthDay string,
    record_ts timestamp, record_offset long, partition_id long
"""

_ENTRIES_AND_MEMBERS_SCHEMA = StructType(
    [*ELEMENTS_ONLY_SCHEMA, SET_COMMAND_SCHEMA["members"]]
)
_SNAPSHOT_BATCH = -1


@dataclass
class CustomerTableJob(TableJob):
    """Merges customer writes and deletes into a table, starting from `snapshot` if given.

    The table stores the latest write per email and the latest tombstone per document. A customer is
    deleted only if a later tombstone exactly matches its current document. Retaining tombstones
    makes the result independent of arrival order.
    """

    snapshot: DataFrame | None = None

    def __post_init__(self) -> None:
        self.customers = MergedTable(
            self.spark, self.path("customers"), CHANGE_SCHEMA, _get_latest_changes
        )

    def rows(self) -> DataFrame:
        parsed_df = parse_envelopes(
            self.topics.changes.stream(self.spark), _ENTRIES_AND_MEMBERS_SCHEMA
        )
        write_and_deletes = F.array_prepend(
            F.coalesce("members", F.array()), first_element()
        )
        elements_df = parsed_df.select(
            *RECORD_ORDER, F.posexplode(write_and_deletes).alias("index", "element")
        )
        return (
            with_customer(elements_df.dropna(subset="element"), F.col("element"))
            .filter(is_profile())
            .withColumn("is_removal", F.col("index") > 0)
            .select(*self.customers.schema.names)
        )

    def prepare(self) -> None:
        if self.snapshot is not None:
            self.customers.upsert(_snapshot_to_writes(self.snapshot), _SNAPSHOT_BATCH)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.customers.upsert(batch_df, batch_id)

    def result(self) -> DataFrame:
        changes_df = self.customers.read().select(
            "*",
            F.struct(*PROFILE_FIELDS).alias("document"),
            record_position().alias("position"),
        )
        writes_df = changes_df.filter("NOT is_removal").alias("write")
        tombstones_df = changes_df.filter("is_removal").alias("removal")
        is_deleted = F.expr(
            "removal.email = write.email AND removal.document = write.document"
            " AND removal.position > write.position"
        )
        return writes_df.join(tombstones_df, is_deleted, "left_anti").select(
            "email", *PROFILE_FIELDS, F.col("record_ts").alias("updated_ts")
        )


def _snapshot_to_writes(snapshot_df: DataFrame) -> DataFrame:
    """Convert the snapshot to writes with null timestamps, which sort before all change events."""
    return snapshot_profiles(snapshot_df).withColumns(
        {
            "is_removal": F.lit(False),
            "record_ts": F.lit(None).cast("timestamp"),
            "record_offset": F.col("entry_no"),
            "partition_id": F.lit(None).cast("long"),
        }
    )


def _get_latest_changes(changes: DataFrame) -> DataFrame:
    removed_document = F.when(F.col("is_removal"), F.struct(*PROFILE_FIELDS))
    return (
        changes.groupBy(
            "email", "is_removal", removed_document.alias("removed_document")
        )
        .agg(F.max(F.struct(*RECORD_ORDER, *PROFILE_FIELDS)).alias("newest"))
        .select("email", "is_removal", "newest.*")
    )


def stream_customer_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshot, merge the change stream into it, and return the current customers."""
    snapshot_df = read_snapshot(spark, data_dir)
    return CustomerTableJob.on_tables(spark, data_dir, snapshot=snapshot_df).catch_up()
