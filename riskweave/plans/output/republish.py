"""Backfill the output topic by republishing only its missing records."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import utf8_text
from riskweave.operators.deliveries import reconcile_deliveries, with_content
from riskweave.operators.pairs import PAIR_COLUMNS, published_records
from riskweave.sources.folders import FolderTopic
from riskweave.sources.inputs import PUBLISHED, Topics, table_path
from riskweave.sources.topic import Topic
from riskweave.storage.scratch import materialize, scratch_folder

# Folder-backed topics store republished records in a dedicated partition.
BACKFILL_PARTITION = -1
_COPIES_PER_ROW = 10_000


def republish(
    spark: SparkSession,
    topics: Topics,
    output: Topic,
    previous_outputs: Sequence[Topic] = (),
) -> None:
    """Append to `output` the pairs that are missing from both it and `previous_outputs`.

    Run this only after the main job has caught up, or its pending pairs will be published twice.
    """
    histories = [topic.history(spark) for topic in (output, *previous_outputs)]
    reconciled = reconcile_deliveries(
        spark, topics, with_content(reduce(DataFrame.union, histories))
    )
    missing = materialize(
        reconciled.selectExpr("*", "expected - published AS n").filter("n > 0")
    )
    if missing.isEmpty():
        return
    # Split pairs with many missing copies into chunks to distribute them across tasks.
    chunk_starts = F.explode(F.sequence(F.lit(1), "n", F.lit(_COPIES_PER_ROW)))
    copy_indices = F.sequence(
        "first", F.least("n", F.col("first") + _COPIES_PER_ROW - 1)
    )
    chunks = missing.withColumn("first", chunk_starts).repartition(
        *PAIR_COLUMNS, "first"
    )
    last_offset = (
        histories[0].agg(F.coalesce(F.max("record_offset"), F.lit(-1))).scalar()
    )
    output.publish(
        published_records(chunks.select("*", F.explode(copy_indices))).select(
            (last_offset + 1 + F.monotonically_increasing_id()).alias("record_offset"),
            F.lit(BACKFILL_PARTITION).cast("long").alias("partition_id"),
            F.current_timestamp().alias("record_ts"),
            F.lit(0).alias("ts_type"),
            F.col("key").cast("binary").alias("record_key"),
            F.col("value").cast("binary").alias("record_value"),
        )
    )


def republish_lost_records(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pairs missing from the output to a backfill folder, and return them.

    The job runs twice. The second run verifies the first by reconciling against what it wrote.
    """
    existing_topic = FolderTopic(table_path(data_dir, PUBLISHED), PUBLISHED)
    backfill_topic = FolderTopic(folder or scratch_folder(spark, "mended"), PUBLISHED)
    backfill_topic.create(spark)
    for _ in range(2):
        republish(spark, Topics.in_folder(data_dir), backfill_topic, [existing_topic])
    key = utf8_text(F.col("record_key")).alias("key")
    return with_content(backfill_topic.history(spark)).select(key, *PAIR_COLUMNS)
