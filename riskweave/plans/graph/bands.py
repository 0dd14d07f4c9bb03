"""Approximate score percentiles per birth year, plotted as bands behind the graph's points."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.changes import latest_birth_years
from riskweave.operators.lookups import join_lookup
from riskweave.operators.risk import readings
from riskweave.sources.inputs import read_changes, read_risk_events

QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}


def compute_score_quantiles(
    risk_readings: DataFrame, birth_years: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate the score `QUANTILES` per birth year, with relative rank error 1 / `accuracy`."""
    estimates = F.percentile_approx("score", list(QUANTILES.values()), accuracy)
    return (
        join_lookup(risk_readings, birth_years, "customer", unique=True)
        .groupBy("birthYear")
        .agg(
            F.count("*").alias("readings"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def approx_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate 10th, 50th, 90th and 99th score percentiles per birth year."""
    risk_readings = readings(read_risk_events(spark, data_dir))
    return compute_score_quantiles(
        risk_readings, latest_birth_years(read_changes(spark, data_dir))
    )
