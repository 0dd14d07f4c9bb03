"""Measure pair latency from the input topics to the output topic to track the graph's freshness."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ID
from riskweave.functions.times import utc_day
from riskweave.operators.changes import profiles
from riskweave.operators.deliveries import with_content
from riskweave.operators.lanes import Lanes
from riskweave.operators.lookups import with_shuffle_hint
from riskweave.operators.pairs import count_join_sides, salted_join_condition
from riskweave.operators.percentiles import exact_percentiles
from riskweave.operators.risk import scores_with_customer
from riskweave.operators.shares import repartition_by_row_count, get_task_count
from riskweave.operators.timelines import Timeline
from riskweave.sources.inputs import read_changes, read_published, read_risk_events
from riskweave.storage.scratch import materialize

PERCENTILES = {"p50_ms": 50, "p99_ms": 99, "max_ms": 100}

_CONTENT_COLUMNS = ("email", "birthYear", "score")


def compute_daily_latency(
    profiles_df: DataFrame, scores: DataFrame, published: DataFrame
) -> DataFrame:
    """Compute total pairs, undelivered pairs and latency percentiles for each due day.

    A pair is due at the later of its two record timestamps. It is delivered by the first output
    record with the same content published at or after that time. To find that record, pairs and
    output records are partitioned by content and sorted by descending time, and a running minimum
    carries the next delivery timestamp.
    """
    delivered = with_content(published).filter("email = customer")
    delivered = delivered.select(
        *_CONTENT_COLUMNS,
        F.unix_micros("record_ts").alias("at"),
        F.lit(0).alias("pairs"),
        "record_offset"
    )
    events = _count_due_pairs(profiles_df, scores).unionByName(
        delivered, allowMissingColumns=True
    )
    events = materialize(
        events.withColumn("score", _score_key(F.col("score")))
    ).withColumns(
        {"backwards": -F.col("at"), "delivery": F.expr("if(pairs = 0, at, NULL)")}
    )
    # On timestamp ties, output records sort before pairs. Offsets break the remaining ties so a
    # burst of records can be split across partitions.
    timeline = Timeline.measured(
        events, _CONTENT_COLUMNS, ["backwards", "pairs", "record_offset"]
    )
    with_next_delivery = timeline.running(events, F.min, next_delivery="delivery")
    due_day = utc_day(F.timestamp_micros("at")).alias("due_day")
    latency_ms = F.expr("(next_delivery - at) DIV 1000 AS wait")
    latency_counts = materialize(
        with_next_delivery.filter("pairs > 0")
        .groupBy(due_day, latency_ms)
        .agg(F.sum("pairs").alias("count"))
    )
    daily_counts = latency_counts.groupBy("due_day").agg(
        F.sum("count").alias("pairs"),
        F.expr("sum(if(wait IS NULL, count, 0)) AS undelivered"),
    )
    latency_percentiles = exact_percentiles(
        latency_counts.dropna(subset="wait"), "due_day", "wait", PERCENTILES
    )
    return daily_counts.join(latency_percentiles, "due_day", "left")


def publish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily publish latency of pairs, in milliseconds."""
    return compute_daily_latency(
        profiles(read_changes(spark, data_dir)),
        scores_with_customer(read_risk_events(spark, data_dir)),
        read_published(spark, data_dir),
    )


def _count_due_pairs(profiles_df: DataFrame, scores: DataFrame) -> DataFrame:
    """Count `pairs` by content, salt bucket and due time (`at`, in epoch microseconds).

    Hot keys are salted so the aggregation and join are distributed evenly across tasks.
    """
    versions = profiles_df.groupBy(
        "email", "birthYear", F.col("record_ts").alias("profile_ts")
    )
    record_id_aggs = (F.min(name).alias(name) for name in RECORD_ID)
    versions = materialize(
        versions.agg(F.count("*").alias("versions"), *record_id_aggs)
    )
    scores = materialize(scores)
    row_count = versions.count() + scores.count()
    salt_buckets = Lanes.measure(
        count_join_sides(versions, scores),
        get_task_count(scores.sparkSession, row_count),
    )
    score_counts = (
        repartition_by_row_count(
            salt_buckets.spread_risk(scores), row_count, "customer", "lane"
        )
        .groupBy("customer", "lane", "score", "record_ts")
        .count()
    )
    return (
        repartition_by_row_count(
            salt_buckets.spread_profiles(versions), row_count, "email", "profile_lane"
        )
        .join(with_shuffle_hint(score_counts), salted_join_condition())
        .withColumn("at", F.unix_micros(F.greatest("profile_ts", "record_ts")))
        .groupBy(*_CONTENT_COLUMNS, "profile_lane", "at")
        .agg(F.expr("sum(versions * count) AS pairs"))
        .drop("profile_lane")
    )


def _score_key(score: Column) -> Column:
    """Convert a score to a canonical string key. Adding zero normalizes -0.0 to 0.0."""
    return (score + F.lit(0).cast("float")).cast("string")
