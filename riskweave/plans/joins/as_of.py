"""As-of join of each risk record to the profile in effect when it was sent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ID, RECORD_ORDER
from riskweave.operators.changes import profiles
from riskweave.operators.risk import scores_with_customer
from riskweave.operators.timelines import Timeline
from riskweave.sources.inputs import read_changes, read_risk_events
from riskweave.storage.scratch import materialize


def join_profiles_as_of(scores: DataFrame, profile_writes: DataFrame) -> DataFrame:
    """Add the birth year and timestamp of the latest profile at or before each score, if any.

    Profiles and scores are unioned into one timeline per customer, and the latest profile is
    forward-filled. This avoids comparing each score with every version of its customer's profile.
    """
    versions = profile_writes.select(
        F.col("email").alias("customer"),
        *RECORD_ORDER,
        F.lit(False).alias("is_score"),
        F.struct(*RECORD_ORDER, "birthYear").alias("profile"),
    )
    events = materialize(
        versions.unionByName(
            scores.withColumn("is_score", F.lit(True)), allowMissingColumns=True
        )
    )
    return (
        Timeline.measured(events, ["customer"], ["record_ts", "is_score", *RECORD_ID])
        .running(events, F.max, in_force="profile")
        .filter("is_score")
        .select(
            *RECORD_ID,
            "customer",
            "score",
            "in_force.birthYear",
            F.col("in_force.record_ts").alias("profile_ts"),
        )
    )


def risk_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every risk record with its customer's birth year as of the record's timestamp."""
    scores = scores_with_customer(read_risk_events(spark, data_dir))
    return join_profiles_as_of(scores, profiles(read_changes(spark, data_dir)))
