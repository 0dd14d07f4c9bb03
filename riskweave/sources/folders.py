"""Parquet-backed topics: exports, broker substitutes and the raw archive."""

import re
from dataclasses import KW_ONLY, dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DateType, StructField, StructType

from riskweave.schemas import RECORD_SCHEMA
from riskweave.sources.topic import LostRecordsError, Topic
from riskweave.storage.files import Location

ARCHIVE_PARTITION_COLUMNS = ("topic", "record_day")
ARCHIVED_RECORD_SCHEMA = StructType(
    [*RECORD_SCHEMA, StructField("record_day", DateType())]
)


@dataclass(frozen=True)
class FolderTopic(Topic):
    """A topic backed by a directory that receives new Parquet files, or by a single file.

    If `tolerate_loss` is false, opening a stream fails when offsets are missing from its backlog.
    `files_per_batch` limits the number of files per micro-batch, oldest files first.
    """

    path: str
    name: str
    _: KW_ONLY
    tolerate_loss: bool = True
    files_per_batch: int | None = None

    def create(self, spark: SparkSession) -> None:
        """Create the topic directory if it does not exist."""
        Location(spark, self.path).make_folder()

    def history(self, spark: SparkSession) -> DataFrame:
        return self._records(spark.read, self.path)

    def stream(
        self, spark: SparkSession, starting_offsets: DataFrame | None = None
    ) -> DataFrame:
        if not self.tolerate_loss:
            self._require_every_offset(
                _filter_from_offsets(self.history(spark), starting_offsets)
            )
        reader = spark.readStream
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        path = self.path
        if Location(spark, path).is_file():
            # File streams accept only directories and globs, so express a single file as a glob.
            path = re.sub(r"[^/]+$", r"{\g<0>}", path)
        return _filter_from_offsets(
            self._records(reader, path), starting_offsets
        ).select(*RECORD_SCHEMA.names)

    def publish(self, records: DataFrame) -> None:
        output_df = records.withColumn("topic", F.lit(self.name))
        output_df.select(*RECORD_SCHEMA.names).write.parquet(self.path, mode="append")

    def _records(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        return (
            reader.schema(RECORD_SCHEMA)
            .parquet(path)
            .withColumn("topic", F.lit(self.name))
        )

    def _require_every_offset(self, backlog: DataFrame) -> None:
        start_offset = F.coalesce(F.min("next_offset"), F.min("record_offset"))
        lost_count = F.max("record_offset") - start_offset + 1 - F.count("*")
        losses_df = (
            backlog.groupBy("partition_id")
            .agg(lost_count.alias("lost"))
            .filter("lost > 0")
        )
        max_loss = losses_df.orderBy(F.desc("lost"), "partition_id").first()
        if max_loss:
            raise LostRecordsError(
                f"{max_loss.lost} records are gone from partition {max_loss.partition_id} of {self.name}"
            )


class ArchivedTopic(FolderTopic):
    """A topic in the raw archive written by `riskweave.streaming.topics.archive`."""

    def sent_on(self, spark: SparkSession, day: date) -> DataFrame:
        day_df = self._archived(spark.read, self.path).filter(
            F.col("record_day") == day
        )
        return day_df.select(*RECORD_SCHEMA.names)

    def publish(self, records: DataFrame) -> None:
        raise NotImplementedError("Only the archiving job adds to the archive")

    def _records(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        return self._archived(reader, path).select(*RECORD_SCHEMA.names)

    def _archived(
        self, reader: DataFrameReader | DataStreamReader, path: str
    ) -> DataFrame:
        return (
            reader.schema(ARCHIVED_RECORD_SCHEMA)
            .parquet(path)
            .filter(F.col("topic") == self.name)
        )


def _filter_from_offsets(
    records: DataFrame, starting_offsets: DataFrame | None
) -> DataFrame:
    if starting_offsets is None:
        return records.withColumn("next_offset", F.lit(None).cast("long"))
    joined_df = records.join(
        starting_offsets.select("partition_id", "next_offset"), "partition_id", "left"
    )
    return joined_df.filter("next_offset IS NULL OR record_offset >= next_offset")
