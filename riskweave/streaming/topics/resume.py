"""Resume the risk stream from another consumer's committed offsets, even if records have expired."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ID
from riskweave.operators.positions import (
    PARTITION_KEYS,
    expired_record_count,
    latest_committed_offsets,
    partition_offset_ranges,
)
from riskweave.operators.risk import risk_values
from riskweave.sources.inputs import Topics, read_commits
from riskweave.storage.scratch import scratch_folder
from riskweave.storage.tables import VersionedTable
from riskweave.streaming.job import SinkJob

log = logging.getLogger(__name__)

POSITION_SCHEMA = "partition_id long, next_offset long, first_offset long, expired long"


@dataclass(kw_only=True)
class ResumedScores(SinkJob):
    """Appends the customer and score of each risk record that `reader` has not yet consumed.

    The `positions` table stores each partition's starting offset and the number of records that had
    already expired. The topic's `tolerate_loss` setting controls whether the job continues after
    such data loss.
    """

    commits: DataFrame
    reader: str = "enricher"

    def __post_init__(self) -> None:
        super().__post_init__()
        self.positions = VersionedTable(
            self.spark, self.path("positions"), POSITION_SCHEMA
        )

    def prepare(self) -> None:
        # Only the first run writes this version; restarts resume from the job's own checkpoint.
        self.positions.replace(self._find_positions(), version=0)
        self._report_expired()

    def rows(self) -> DataFrame:
        records = self.topics.risk.stream(self.spark, self.positions.read())
        return risk_values(records).select(*RECORD_ID, "customer", "score")

    def _find_positions(self) -> DataFrame:
        topic = self.topics.risk
        reader_commits = self.commits.filter(
            (F.col("reader") == self.reader) & (F.col("topic") == topic.name)
        )
        offset_ranges = partition_offset_ranges(topic.history(self.spark))
        positions = offset_ranges.join(
            latest_committed_offsets(reader_commits), PARTITION_KEYS, "full"
        )
        return positions.withColumn("expired", expired_record_count())

    def _report_expired(self) -> None:
        expired_df = self.positions.read().filter("expired > 0")
        partition_count, expired_count = expired_df.agg(
            F.count("*"), F.sum("expired")
        ).first()
        if partition_count:
            log.warning(
                "%s offsets in %s partitions expired before %s read them; see %s",
                expired_count,
                partition_count,
                self.reader,
                self.positions.path,
            )


def stream_resume_past_lost_offsets(
    spark: SparkSession, data_dir: str, tolerate_loss: bool = True
) -> DataFrame:
    """Stream the risk records the enricher has not consumed, skipping expired offsets by default."""
    topics = Topics.in_folder(data_dir, tolerate_loss=tolerate_loss)
    job_dir = scratch_folder(spark, "ResumedScores")
    return ResumedScores(
        spark, topics, job_dir, commits=read_commits(spark, data_dir)
    ).catch_up()
