"""Risk score history that extends past topic retention by merging archived files with the topic."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ORDER
from riskweave.functions.times import utc_day
from riskweave.operators.lookups import with_shuffle_hint
from riskweave.operators.risk import (
    is_valid_reading,
    parse_risk,
    readings,
    with_risk_ts,
)
from riskweave.sources.inputs import read_risk_events
from riskweave.sources.json_lines import read_json_lines
from riskweave.storage.scratch import materialize, scratch_folder
from riskweave.storage.tables import MergedTable

SCORE_SCHEMA = """
    risk_day date, customer string, risk_ts timestamp,
    winner struct<
        record_ts: timestamp, record_offset: long, partition_id: long,
        file_name: string, score: float
    >
"""
_MERGE_KEY = ["risk_day", "customer", "risk_ts"]


class RiskHistory:
    """A table of one score per customer and event time, retained after the source data expires.

    On conflict, the latest topic record takes precedence. Archived lines have no record timestamp,
    so they rank below any topic record; ties between them go to the file name that sorts last,
    then the highest score. Merges are therefore idempotent and order-independent. Each merge reads
    only the `risk_day` partitions in its input and writes only new or higher-precedence scores.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.table = MergedTable(
            spark, folder, SCORE_SCHEMA, _deduplicate_scores, "risk_day"
        )

    def load_archive(self, folder: str) -> None:
        """Upsert the valid readings from a directory of JSON Lines files."""
        valid_df = with_risk_ts(parse_risk(read_json_lines(self.spark, folder))).filter(
            is_valid_reading()
        )
        self._merge(valid_df.withColumns(dict.fromkeys(RECORD_ORDER, F.lit(None))))

    def merge_topic(self, records: DataFrame) -> None:
        """Upsert the readings parsed from topic records."""
        self._merge(readings(records).withColumn("file_name", F.lit(None)))

    def read(self) -> DataFrame:
        """Return the scores with a `source` column of `archive` or `topic`."""
        source = F.when(F.isnull("winner.record_ts"), "archive").otherwise("topic")
        return self.table.read().select(
            *_MERGE_KEY[1:], "winner.score", source.alias("source")
        )

    def _merge(self, scores: DataFrame) -> None:
        winner_type = self.table.schema["winner"].dataType
        candidates_df = scores.withColumns(
            {
                "risk_day": utc_day(F.col("risk_ts")),
                "winner": F.struct(*winner_type.names).cast(winner_type),
            }
        )
        incoming_df = materialize(_deduplicate_scores(candidates_df))
        existing_df = self.table.read(keys=incoming_df).withColumnRenamed(
            "winner", "stored"
        )
        joined_df = incoming_df.join(with_shuffle_hint(existing_df), _MERGE_KEY, "left")
        updates_df = materialize(
            joined_df.filter("stored IS NULL OR winner > stored").drop("stored")
        )
        if not updates_df.isEmpty():
            self.table.upsert(updates_df, self.table.next_batch())


def _deduplicate_scores(scores: DataFrame) -> DataFrame:
    return scores.groupBy(_MERGE_KEY).agg(F.max("winner").alias("winner"))


def build_risk_history(
    spark: SparkSession, data_dir: str, archive_dir: str, folder: str | None = None
) -> DataFrame:
    """Merge the JSON Lines files in `archive_dir` and the topic into a table, and return it."""
    history = RiskHistory(spark, folder or scratch_folder(spark, "RiskHistory"))
    history.load_archive(archive_dir)
    history.merge_topic(read_risk_events(spark, data_dir))
    return history.read()
