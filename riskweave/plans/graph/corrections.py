"""Find published points to retract from the graph because their birth year was later corrected."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import record_position
from riskweave.operators.changes import profiles
from riskweave.operators.lookups import with_shuffle_hint, prepare_for_skew_join
from riskweave.operators.risk import scores_with_customer
from riskweave.sources.inputs import read_changes, read_risk_events
from riskweave.storage.scratch import materialize


def count_stale_year_records(profile_writes: DataFrame, scores: DataFrame) -> DataFrame:
    """Count the records published with each stale birth year, per email that has scores."""
    year_stats = materialize(
        profile_writes.groupBy("email", "birthYear").agg(
            F.count("*").alias("profiles"), F.max(record_position()).alias("last_write")
        )
    )
    corrected = (
        year_stats.groupBy("email")
        .agg(
            F.max_by("birthYear", "last_write").alias("current_year"),
            F.count("*").alias("years"),
        )
        .filter("years > 1")
    )
    score_counts = scores.groupBy(F.col("customer").alias("email")).agg(
        F.count("*").alias("records")
    )
    return (
        year_stats.join(
            prepare_for_skew_join(
                corrected.join(with_shuffle_hint(score_counts), "email"), "email"
            ),
            "email",
        )
        .filter("birthYear != current_year")
        .select(
            "email",
            F.col("birthYear").alias("stale_year"),
            "current_year",
            (F.col("profiles") * F.col("records")).alias("stale_rows"),
            F.col("last_write.record_ts").alias("last_written_ts"),
        )
    )


def birth_year_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published birth years that no longer match the customer's current birth year."""
    scores = scores_with_customer(read_risk_events(spark, data_dir))
    return count_stale_year_records(profiles(read_changes(spark, data_dir)), scores)
