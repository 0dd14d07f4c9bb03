"""Estimate distinct scored customers per day and trailing week from daily HyperLogLog sketches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import WEEK, utc_day
from riskweave.operators.lookups import broadcast_if_small
from riskweave.operators.risk import scores_with_customer
from riskweave.sources.inputs import read_risk_events
from riskweave.storage.scratch import materialize, scratch_folder
from riskweave.storage.tables import VersionedTable

# Each row is either a daily aggregate or a partition's last processed offset. Storing both in one
# table commits them atomically.
SUMMARY_SCHEMA = "record_day date, records long, sketch binary, partition_id long, counted_until long"
# A sketch of 2 ** 14 registers takes at most 16 KiB and has a standard error of 0.8%.
REGISTER_BITS = 14


def build_daily_sketches(scores: DataFrame) -> DataFrame:
    """Return the record count and a customer sketch for each record day."""
    return scores.groupBy(_record_day()).agg(*_sketch_aggregates())


def update_summary(summary: DataFrame, scores: DataFrame) -> DataFrame:
    """Merge scores past each partition's last processed offset into a `SUMMARY_SCHEMA` DataFrame."""
    processed_offsets = summary.select("partition_id", "counted_until").dropna()
    with_offsets = scores.join(
        broadcast_if_small(processed_offsets), "partition_id", "left"
    )
    increment = materialize(
        with_offsets.filter("counted_until IS NULL OR record_offset > counted_until")
        .groupBy(_record_day(), "partition_id")
        .agg(*_sketch_aggregates(), F.max("record_offset").alias("counted_until"))
    )
    combined = summary.unionByName(increment)
    by_day = combined.dropna(subset="record_day").groupBy("record_day")
    by_partition = combined.dropna(subset="partition_id").groupBy("partition_id")
    return by_day.agg(
        F.sum("records").alias("records"), F.hll_union_agg("sketch").alias("sketch")
    ).unionByName(
        by_partition.agg(F.max("counted_until").alias("counted_until")),
        allowMissingColumns=True,
    )


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Estimate daily and trailing-week distinct customers for each day that has a sketch."""
    is_last_day = F.col("days_ago") == 0
    return (
        sketches.withColumn("days_ago", F.explode(F.lit(list(range(WEEK.days)))))
        .groupBy(F.date_add("record_day", "days_ago").alias("record_day"))
        .agg(
            F.max(F.when(is_last_day, F.col("records"))).alias("records"),
            F.max(F.when(is_last_day, F.hll_sketch_estimate("sketch"))).alias(
                "day_customers"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("week_customers"),
        )
        .filter("records IS NOT NULL")
    )


def _record_day() -> Column:
    return utc_day(F.col("record_ts")).alias("record_day")


def _sketch_aggregates() -> list[Column]:
    # Hash first: the sketch ignores empty strings, which are valid customer values.
    sketch = F.hll_sketch_agg(F.xxhash64("customer"), REGISTER_BITS)
    return [F.count("*").alias("records"), sketch.alias("sketch")]


def approx_active_customers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Store a sketch per day, and estimate daily and weekly customers from the sketches alone.

    Existing sketches in `folder` are updated incrementally, so they outlast the topic's retention.
    """
    table = VersionedTable(
        spark, folder or scratch_folder(spark, "sketches"), SUMMARY_SCHEMA
    )
    scores = scores_with_customer(read_risk_events(spark, data_dir))
    table.replace(update_summary(table.read(), scores))
    return estimate_active_customers(table.read().dropna(subset="record_day"))
