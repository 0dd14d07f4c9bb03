"""Batch version of the main job's join, run over the full topic history."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.changes import profiles
from riskweave.operators.pairs import (
    PAIR_COLUMNS,
    pairs,
    prepare_profiles_for_join,
    published_records,
)
from riskweave.operators.risk import scores_with_customer
from riskweave.sources.inputs import read_changes, read_risk_events


def customer_risk_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each risk score to every profile version of its customer to add the birth year."""
    customer_profiles = prepare_profiles_for_join(
        profiles(read_changes(spark, data_dir))
    )
    scores = scores_with_customer(read_risk_events(spark, data_dir))
    return pairs(customer_profiles, scores).select(*PAIR_COLUMNS)


def sink_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the main job's keyed JSON output records without publishing them."""
    return published_records(customer_risk_join(spark, data_dir))
