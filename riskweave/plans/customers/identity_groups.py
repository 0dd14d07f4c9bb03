"""Group the accounts of one person or household by linking emails that share a phone number."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import phone_digits
from riskweave.operators.changes import profiles
from riskweave.operators.components import connected_components
from riskweave.operators.lookups import prepare_for_skew_join
from riskweave.sources.inputs import read_changes, read_snapshot
from riskweave.storage.scratch import materialize


def build_identity_groups(contacts: DataFrame) -> DataFrame:
    """Given `email` and `phone` rows, return each email with its group's minimum email and size.

    Each email is linked only to the minimum email of each of its phone numbers, so a number
    shared by n accounts produces n edges rather than one per pair.
    """
    email_phones = contacts.select("email", phone_digits(F.col("phone")).alias("phone"))
    email_phones = materialize(email_phones.dropna(subset="email").distinct())
    min_emails = email_phones.groupBy("phone").agg(F.min("email").alias("first_owner"))
    components = connected_components(
        email_phones.join(prepare_for_skew_join(min_emails, "phone"), "phone").drop(
            "phone"
        )
    )
    sizes = components.groupBy("least").agg((F.count("*") + 1).alias("size"))
    roots = sizes.withColumn("node", F.col("least"))
    members = components.join(
        prepare_for_skew_join(sizes, "least"), "least"
    ).unionByName(roots)
    return (
        email_phones.select("email")
        .distinct()
        .join(members, F.expr("email = node"), "left")
        .select(
            "email",
            F.coalesce("least", "email").alias("group_email"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group log and snapshot emails that ever shared a phone number, directly or transitively."""
    log_contacts = profiles(read_changes(spark, data_dir)).select("email", "phone")
    snapshot_contacts = read_snapshot(spark, data_dir).select("email", "phone")
    return build_identity_groups(log_contacts.unionByName(snapshot_contacts))
