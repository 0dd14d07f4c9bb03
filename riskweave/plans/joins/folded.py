"""Join on normalized emails to recover matches lost to case or surrounding whitespace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.documents import evaluate_once
from riskweave.functions.ordering import RECORD_ID, RECORD_ORDER, newest
from riskweave.functions.text import normalize_email
from riskweave.operators.changes import profiles
from riskweave.operators.lookups import join_lookup
from riskweave.operators.risk import scores_with_customer
from riskweave.sources.inputs import read_changes, read_risk_events
from riskweave.storage.scratch import materialize


def join_on_normalized_email(scores: DataFrame, profile_writes: DataFrame) -> DataFrame:
    """Join each score to the latest profile with the same normalized email.

    A row is flagged as `recovered` if no profile matches the score's original email exactly.
    """
    versions = materialize(profile_writes.select("email", "birthYear", *RECORD_ORDER))
    latest_profiles = (
        versions.groupBy(normalize_email(F.col("email")).alias("folded"))
        .agg(newest("email", "birthYear").alias("profile"))
        .filter("folded != ''")
        .select("folded", "profile.*")
    )
    exact_emails = versions.select(
        F.col("email").alias("customer"), F.lit(True).alias("exact")
    )
    keyed_scores = scores.withColumn(
        "folded", evaluate_once(normalize_email(F.col("customer")))
    )
    matched = join_lookup(keyed_scores, latest_profiles, "folded", unique=True)
    return join_lookup(
        matched, exact_emails.distinct(), "customer", "left", unique=True
    ).select(
        *RECORD_ID,
        "customer",
        "email",
        "birthYear",
        "score",
        F.isnull("exact").alias("recovered")
    )


def join_on_folded_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk records that match a profile, ignoring email case and surrounding whitespace."""
    scores = scores_with_customer(read_risk_events(spark, data_dir))
    return join_on_normalized_email(scores, profiles(read_changes(spark, data_dir)))
