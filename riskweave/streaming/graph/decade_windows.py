"""Risk statistics per birth decade over seven-day windows that slide by one day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import utc_day, utc_midnight
from riskweave.operators.changes import numeric_birth_years
from riskweave.operators.lookups import broadcast_if_small
from riskweave.operators.risk import readings
from riskweave.operators.score_totals import (
    TOTALS_SCHEMA,
    totals_aggregates,
    mean_score,
    single_row_totals,
)
from riskweave.storage.tables import MergedTable, VersionedTable
from riskweave.streaming.job import TableJob

DECADE_SCHEMA = "customer string, birth_decade int"
DECADE_DAY_SCHEMA = f"record_day date, birth_decade int, {TOTALS_SCHEMA}"


class DecadeWindowJob(TableJob):
    """Maintains daily score totals per birth decade and rolls them up into sliding windows.

    Each reading is therefore aggregated once instead of seven times, and late data is never
    dropped. The birth decade lookup is built from the change log as of job startup.
    """

    def __post_init__(self) -> None:
        self.decades = VersionedTable(self.spark, self.path("decades"), DECADE_SCHEMA)
        self.days = MergedTable(
            self.spark, self.path("days"), DECADE_DAY_SCHEMA, _merge_daily_totals
        )

    def rows(self) -> DataFrame:
        return readings(self.topics.risk.stream(self.spark)).select(
            "customer",
            utc_day(F.col("record_ts")).alias("record_day"),
            *single_row_totals(),
        )

    def prepare(self) -> None:
        birth_years_df = numeric_birth_years(self.topics.changes.history(self.spark))
        decade = F.expr("birth_year - birth_year % 10")
        self.decades.replace(birth_years_df.withColumn("birth_decade", decade))
        self._lookup = broadcast_if_small(self.decades.read())

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.days.upsert(batch_df.join(self._lookup, "customer"), batch_id)

    def result(self) -> DataFrame:
        sliding_window = F.window(utc_midnight(F.col("record_day")), "7 days", "1 day")
        return (
            self.days.read()
            .groupBy(sliding_window, "birth_decade")
            .agg(*totals_aggregates())
            .select(
                F.col("window.start").alias("window_start"),
                "birth_decade",
                "readings",
                mean_score(),
                "max_score",
            )
        )


def _merge_daily_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("record_day", "birth_decade").agg(*totals_aggregates())


def stream_decade_sliding_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream readings and return score count, mean and max per birth decade and sliding window."""
    return DecadeWindowJob.on_tables(spark, data_dir).catch_up()
