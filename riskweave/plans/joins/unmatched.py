"""Find customers whose scores are dropped by the join, and classify the likely cause."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import normalize_email
from riskweave.operators.changes import parse_envelopes, is_profile, with_customer
from riskweave.operators.lookups import prepare_for_skew_join
from riskweave.operators.risk import scores_with_customer
from riskweave.schemas import ELEMENTS_ONLY_SCHEMA
from riskweave.sources.inputs import read_changes, read_risk_events, read_snapshot
from riskweave.storage.scratch import materialize


def classify_unmatched_customers(
    scores: DataFrame, changes: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Label each scored customer that has no profile with the first applicable cause.

    - `spelling`: a profile's email differs only in case or surrounding whitespace.
    - `later_entry`: the customer appears in a change envelope, but never as its first entry.
    - `snapshot_only`: the customer's profile appears only in the snapshot.
    - `unknown`: none of the above.
    """
    emails = materialize(_aggregate_email_occurrences(scores, changes, snapshot))
    emails = emails.withColumn("folded", normalize_email(F.col("customer")))
    profile_emails = emails.filter("first_index = 0").select(
        "folded", F.lit(True).alias("misspelt")
    )
    unmatched = emails.filter("records > 0 AND first_index IS DISTINCT FROM 0")
    cause = (
        F.when(F.col("misspelt"), "spelling")
        .when(F.col("first_index").isNotNull(), "later_entry")
        .when(F.col("exported"), "snapshot_only")
        .otherwise("unknown")
    )
    return unmatched.join(
        prepare_for_skew_join(profile_emails.distinct(), "folded"), "folded", "left"
    ).select("customer", "records", "last_ts", cause.alias("cause"))


def _aggregate_email_occurrences(
    scores: DataFrame, changes: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Aggregate each email's occurrences across the three inputs in a single shuffle."""
    email = F.col("email").alias("customer")
    entries = parse_envelopes(changes, ELEMENTS_ONLY_SCHEMA).select(
        F.posexplode("zSetEntries.element").alias("index", "element")
    )
    change_emails = (
        with_customer(entries, F.col("element"))
        .filter(is_profile())
        .select(email, "index")
    )
    snapshot_emails = snapshot.filter(is_profile()).select(
        email, F.lit(True).alias("exported")
    )
    return (
        scores.select("customer", "record_ts")
        .unionByName(change_emails, allowMissingColumns=True)
        .unionByName(snapshot_emails, allowMissingColumns=True)
        .groupBy("customer")
        .agg(
            F.count("record_ts").alias("records"),
            F.max("record_ts").alias("last_ts"),
            F.min("index").alias("first_index"),
            F.bool_or("exported").alias("exported"),
        )
    )


def unmatched_risk_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers whose risk records match no profile, along with the likely cause."""
    return classify_unmatched_customers(
        scores_with_customer(read_risk_events(spark, data_dir)),
        read_changes(spark, data_dir),
        read_snapshot(spark, data_dir),
    )
