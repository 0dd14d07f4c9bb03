"""Stateless score enrichment from a lookup table of latest profiles, with one row per score."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.functions.ordering import RECORD_ID
from riskweave.operators.changes import latest_birth_years
from riskweave.operators.lookups import broadcast_if_small
from riskweave.operators.risk import scores_with_customer
from riskweave.storage.tables import VersionedTable
from riskweave.streaming.job import SinkJob

BIRTH_YEAR_SCHEMA = "customer string, birthYear string"


class ScoreEnrichmentJob(SinkJob):
    """Appends each score with its customer's latest birth year, or null for an unknown customer.

    The lookup table is built from the full change log at startup and refreshed on restart. The
    query is stateless, so adaptive query execution handles skewed join keys.
    """

    def __post_init__(self) -> None:
        super().__post_init__()
        self.years = VersionedTable(self.spark, self.path("years"), BIRTH_YEAR_SCHEMA)

    def prepare(self) -> None:
        self.years.replace(latest_birth_years(self.topics.changes.history(self.spark)))

    def rows(self) -> DataFrame:
        scores_df = scores_with_customer(self.topics.risk.stream(self.spark))
        enriched_df = scores_df.join(
            broadcast_if_small(self.years.read()), "customer", "left"
        )
        return enriched_df.select(*RECORD_ID, "customer", "score", "birthYear")


def stream_risk_latest_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the risk events and enrich each with its customer's latest birth year."""
    return ScoreEnrichmentJob.on_tables(spark, data_dir).catch_up()
