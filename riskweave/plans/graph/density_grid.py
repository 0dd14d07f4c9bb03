"""Bin risk against birth year into a grid of counts when there are too many points to plot."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.scores import score_bin
from riskweave.operators.changes import numeric_birth_years
from riskweave.operators.lookups import with_shuffle_hint
from riskweave.operators.risk import readings
from riskweave.sources.inputs import read_changes, read_risk_events


def build_density_grid(risk_readings: DataFrame, birth_years: DataFrame) -> DataFrame:
    """Count readings and customers per birth year and score bin, aggregating before the join."""
    year_total = F.sum("readings").over(Window.partitionBy("birth_year"))
    return (
        risk_readings.groupBy("customer", score_bin(F.col("score")).alias("score_bin"))
        .count()
        .join(with_shuffle_hint(birth_years), "customer")
        .groupBy("birth_year", "score_bin")
        .agg(F.sum("count").alias("readings"), F.count("*").alias("customers"))
        .withColumn("year_share", F.col("readings") / year_total)
    )


def risk_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reading and customer counts for each birth year and integer score bin."""
    risk_readings = readings(read_risk_events(spark, data_dir))
    return build_density_grid(
        risk_readings, numeric_birth_years(read_changes(spark, data_dir))
    )
