"""The main job: join customers and scores on email, and publish each pair for the graph.

Both sides stay in the state store indefinitely, so records match regardless of arrival order or
delay. See `riskweave.streaming.joins` for joins that retain less state.
"""

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.pairs import (
    PAIR_COLUMNS,
    salted_join_condition,
    published_records,
)
from riskweave.streaming.joining import AdaptiveJoinJob


class JoinedPairs(AdaptiveJoinJob):
    """Appends `email`, `birthYear`, `customer` and `score` for each profile-score pair."""

    def rows(self) -> DataFrame:
        profiles_df, scores_df = self.sides()
        return profiles_df.join(scores_df, salted_join_condition()).select(
            *PAIR_COLUMNS
        )


class Publisher(JoinedPairs):
    """Publishes each profile-score pair as a JSON record keyed by customer."""

    def rows(self) -> DataFrame:
        return published_records(super().rows())


def stream_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two streams on email and return the joined rows."""
    return JoinedPairs.on_tables(spark, data_dir).catch_up()


def stream_publish_customer_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the two streams on email, publish the pairs, and return the published records."""
    return Publisher.on_tables(spark, data_dir).catch_up()
