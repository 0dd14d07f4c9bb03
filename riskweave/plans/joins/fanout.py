"""Measure the main job's join fan-out per email: rows held in state and rows published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.changes import profiles
from riskweave.operators.pairs import count_join_sides
from riskweave.operators.risk import scores_with_customer
from riskweave.sources.inputs import read_changes, read_risk_events


def compute_join_fanout(profile_writes: DataFrame, scores: DataFrame) -> DataFrame:
    """Return input row counts, joined row count and output share for each email on either side."""
    joined_rows = F.col("profiles") * F.col("risk_records")
    input_counts = count_join_sides(profile_writes, scores)
    share = F.try_divide(joined_rows, input_counts.agg(F.sum(joined_rows)).scalar())
    return input_counts.withColumns(
        {"joined_rows": joined_rows, "output_share": F.zeroifnull(share)}
    )


def join_fanout_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles, risk records and joined rows for each email."""
    scores = scores_with_customer(read_risk_events(spark, data_dir))
    return compute_join_fanout(profiles(read_changes(spark, data_dir)), scores)
