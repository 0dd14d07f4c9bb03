"""Exact percentiles of groups that are too large to sort in one task."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def exact_percentiles(
    value_counts: DataFrame,
    group_col: str,
    value_col: str,
    percentiles: Mapping[str, int],
    bucket_bits: int = 16,
) -> DataFrame:
    """Return a column per percentile p: the value at rank ceil(p * n / 100) in each n-row group.

    `value_counts` has one row per group and integer value, with its `count`. A histogram with
    bucket width 2 ** `bucket_bits` locates the bucket containing each rank, so only those buckets
    need to be sorted.
    """
    bucketed = value_counts.withColumn("bucket", F.shiftright(value_col, bucket_bits))
    group_window = Window.partitionBy(group_col)
    target_buckets = (
        bucketed.groupBy(group_col, "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumns(
            {
                "below": F.sum("size").over(group_window.orderBy("bucket"))
                - F.col("size"),
                "total": F.sum("size").over(group_window),
            }
        )
        .withColumn("percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn("position", F.expr("(percent * total + 99) DIV 100 - below"))
        .filter("position BETWEEN 1 AND size")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(group_col, "percent").orderBy(value_col)
    )
    return (
        bucketed.join(target_buckets, [group_col, "bucket"])
        .withColumn("reached", cumulative_count)
        .filter("reached >= position")
        .groupBy(group_col)
        .agg(
            *(
                F.min(F.when(F.col("percent") == percentile, F.col(value_col))).alias(
                    name
                )
                for name, percentile in percentiles.items()
            )
        )
    )
