"""Sessionize customer activity into time spans that can be merged as new events arrive."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskweave.functions.times import shift_timestamp, time_bucket

SPAN_SCHEMA = "customer string, first_ts timestamp, last_ts timestamp"


def point_span(ts_col: str) -> list[Column]:
    """Return the columns of a zero-length span at `ts_col` for a row's `customer`."""
    return [
        F.col("customer"),
        F.col(ts_col).alias("first_ts"),
        F.col(ts_col).alias("last_ts"),
    ]


def merge_spans(spans: DataFrame, gap: timedelta, *extra_aggs: Column) -> DataFrame:
    """Merge each customer's spans that overlap or are at most `gap` apart, applying `extra_aggs`.

    Spans that start in the same time bucket of width `gap` always merge. Pre-aggregating them
    leaves one row per bucket, which keeps the window partition small even for hot keys.
    """
    aggs = [
        F.min("first_ts").alias("first_ts"),
        F.max("last_ts").alias("last_ts"),
        *extra_aggs,
    ]
    customer_window = Window.partitionBy("customer").orderBy("slot")
    max_previous_end = F.max("last_ts").over(
        customer_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.groupBy("customer", time_bucket(F.col("first_ts"), gap).alias("slot"))
        .agg(*aggs)
        .withColumn(
            "after_pause", F.col("first_ts") > shift_timestamp(max_previous_end, gap)
        )
        .withColumn("span", F.count_if("after_pause").over(customer_window))
        .groupBy("customer", "span")
        .agg(*aggs)
        .drop("span")
    )
