"""Find the customers with the highest mean risk per birth year, alongside their cohort's mean."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.operators.changes import latest_birth_years
from riskweave.operators.lookups import with_shuffle_hint
from riskweave.operators.risk import readings
from riskweave.sources.inputs import read_changes, read_risk_events
from riskweave.storage.scratch import materialize


def get_top_customers(
    risk_readings: DataFrame, birth_years: DataFrame, top_n: int
) -> DataFrame:
    """Return the `top_n` customers per birth year by mean score, breaking ties by email.

    Spark applies the limit in every task before the shuffle, so no task sorts a whole year.
    """
    customer_means = risk_readings.groupBy("customer").agg(
        F.count("*").alias("readings"), F.avg("score").alias("mean_score")
    )
    customers = materialize(
        customer_means.join(with_shuffle_hint(birth_years), "customer")
    )
    year_means = customers.groupBy("birthYear").agg(
        F.avg("mean_score").alias("year_mean")
    )
    rank_window = Window.partitionBy("birthYear").orderBy(
        F.desc("mean_score"), "customer"
    )
    return (
        customers.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top_n)
        .join(year_means, "birthYear")
        .select("birthYear", "place", "customer", "readings", "mean_score", "year_mean")
    )


def top_risk_per_birth_year(
    spark: SparkSession, data_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the `top_n` customers with the highest mean score in each birth year."""
    risk_readings = readings(read_risk_events(spark, data_dir))
    return get_top_customers(
        risk_readings, latest_birth_years(read_changes(spark, data_dir)), top_n
    )
