"""Scale the number of shuffle partitions with the row count to bound memory use per task.

Spark uses a fixed number of shuffle partitions and coalesces them by compressed size. Narrow rows
compress so well that a single task can end up grouping or sorting millions of them.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession

from riskweave.session import get_shuffle_partitions

ROWS_PER_TASK = 500_000


def get_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks for `row_count` rows, at least the shuffle partition count."""
    return max(get_shuffle_partitions(spark), ceil(row_count / ROWS_PER_TASK))


def repartition_by_row_count(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition by `keys`, which must not be skewed, for a step that processes `row_count` rows.

    Aggregations, windows and joins on these keys need no further shuffle. If all rows fit in one
    task, the DataFrame is returned unchanged.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    return df.repartition(get_task_count(df.sparkSession, row_count), *keys)
