"""Bounded-memory detection of heavy hitters: emails in the risk stream that would skew a join.

Uses the Misra-Gries summary (1982), merged per batch as in Agarwal et al.,
"Mergeable Summaries" (2012): add the batch's counts to the stored counters, then decrement them
all by the smallest amount that keeps the number of positive counters within the limit.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.operators.risk import scores_with_customer
from riskweave.storage.tables import VersionedTable
from riskweave.streaming.job import TableJob

# Single-row table. A customer's true count is between `surplus` and `surplus` + `discount`.
SUMMARY_SCHEMA = """
    total_records long, discount long, counters array<struct<surplus: long, customer: string>>
"""


@dataclass
class HotCustomerJob(TableJob):
    """Reports every customer with at least `min_share` of the records, and none below half of that.

    Keeps up to 2 / `min_share` counters between batches, regardless of customer cardinality.
    Estimates never undercount, and overcount by at most `min_share` / 2 of the total record count.
    """

    min_share: float = 0.001

    def __post_init__(self) -> None:
        self.summary = VersionedTable(self.spark, self.path("summary"), SUMMARY_SCHEMA)

    def rows(self) -> DataFrame:
        return scores_with_customer(self.topics.risk.stream(self.spark)).select(
            "customer"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        previous_df = self.summary.read(before=batch_id)
        counts_df = (
            batch_df.select(F.lit(1).cast("long").alias("surplus"), "customer")
            .unionByName(previous_df.select(F.inline("counters")))
            .groupBy("customer")
            .agg(F.sum("surplus").alias("surplus"))
        )
        histogram_df = counts_df.groupBy("surplus").agg(F.count("*").alias("customers"))
        decrement = _compute_decrement(histogram_df, math.ceil(2 / self.min_share))
        pruned_df = counts_df.withColumn(
            "surplus", F.col("surplus") - decrement
        ).filter("surplus > 0")
        counters = F.collect_list(F.struct("surplus", "customer")).alias("counters")
        tracked_count = _total(histogram_df, "surplus * customers")
        untracked_expr = (
            "total_records - aggregate(counters.surplus, 0L, (a, b) -> a + b)"
        )
        summary_df = pruned_df.agg(counters).withColumns(
            {
                "total_records": tracked_count + _total(previous_df, untracked_expr),
                "discount": decrement + _total(previous_df, "discount"),
            }
        )
        self.summary.replace(summary_df, batch_id)

    def result(self) -> DataFrame:
        estimate = (F.col("surplus") + F.col("discount")).alias("estimated_records")
        return (
            self.summary.read()
            .select("*", F.inline("counters"))
            .select("customer", estimate, "total_records")
            .filter(
                F.col("estimated_records") / F.col("total_records") >= self.min_share
            )
        )


def _compute_decrement(histogram_df: DataFrame, max_counters: int) -> Column:
    """Return the smallest decrement that leaves at most `max_counters` counts above zero."""
    # Each row represents at least one customer, so the window only needs these top rows.
    top_df = histogram_df.orderBy(F.desc("surplus")).limit(max_counters + 1)
    running_count = F.sum("customers").over(Window.orderBy(F.desc("surplus")))
    overflow_df = top_df.withColumn("reaching", running_count).filter(
        F.col("reaching") > max_counters
    )
    return F.zeroifnull(overflow_df.agg(F.max("surplus")).scalar())


def _total(df: DataFrame, sql_expr: str) -> Column:
    return F.zeroifnull(df.agg(F.sum(F.expr(sql_expr))).scalar())


def approx_hot_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the risk events and estimate which customers account for at least 0.1% of them."""
    return HotCustomerJob.on_tables(spark, data_dir).catch_up()
