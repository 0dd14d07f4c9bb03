"""Consumer offset rewinds within a partition, which explain duplicate deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.positions import PARTITION_KEYS
from riskweave.operators.timelines import Timeline
from riskweave.sources.inputs import read_commits

_READER_PARTITION_KEY = ["reader", *PARTITION_KEYS]


def find_offset_rewinds(commits: DataFrame) -> DataFrame:
    """Return one row per commit whose offset is lower than the previous commit's.

    Commits with the same timestamp are deduplicated to the highest offset.
    """
    offset = F.col("next_offset")
    prev_offset = F.col("previous")
    offsets_df = commits.groupBy(*_READER_PARTITION_KEY, "committed_at").agg(
        F.max(offset).alias("next_offset")
    )
    timeline = Timeline.measured(commits, _READER_PARTITION_KEY, ["committed_at"])
    return timeline.steps(offsets_df, "next_offset", keep=offset < prev_offset).select(
        *_READER_PARTITION_KEY,
        "committed_at",
        prev_offset.alias("from_offset"),
        offset.alias("to_offset"),
        (prev_offset - offset).alias("offsets_back"),
    )


def reader_rewinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every consumer offset rewind and the number of offsets rewound."""
    return find_offset_rewinds(read_commits(spark, data_dir))
