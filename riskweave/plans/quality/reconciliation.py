"""Reconcile daily risk record counts from the raw topic through to the main job's output."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.scores import is_finite
from riskweave.functions.times import utc_day
from riskweave.operators.changes import profiles
from riskweave.operators.lookups import with_shuffle_hint
from riskweave.operators.risk import risk_values
from riskweave.sources.inputs import read_changes, read_risk_events


def reconcile(profiles_df: DataFrame, risk_records: DataFrame) -> DataFrame:
    """Count daily records and pairs, multiplying counts to avoid materializing the pairs."""
    daily_counts = risk_records.groupBy(
        utc_day(F.col("record_ts")).alias("record_day"), "customer"
    ).agg(
        F.count("*").alias("records"),
        F.count_if(is_finite(F.col("score"))).alias("plottable"),
    )
    profile_counts = profiles_df.groupBy(F.col("email").alias("customer")).agg(
        F.count("*").alias("versions")
    )
    record_count = F.col("records")
    version_count = F.col("versions")
    has_customer = F.col("customer").isNotNull()
    metrics = {
        "records": record_count,
        "no_customer": F.when(~has_customer, record_count),
        "matched": F.when(version_count.isNotNull(), record_count),
        "unmatched": F.when(has_customer & version_count.isNull(), record_count),
        "published": record_count * version_count,
        "unplottable": (record_count - F.col("plottable")) * version_count,
    }
    return (
        daily_counts.join(with_shuffle_hint(profile_counts), "customer", "left")
        .groupBy("record_day")
        .agg(
            *(
                F.zeroifnull(F.sum(metric)).alias(name)
                for name, metric in metrics.items()
            )
        )
    )


def daily_record_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of risk records that match a profile and the output records they yield."""
    return reconcile(
        profiles(read_changes(spark, data_dir)),
        risk_values(read_risk_events(spark, data_dir)),
    )
