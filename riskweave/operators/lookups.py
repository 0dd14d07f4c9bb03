"""Join strategy selection for joins that may have a small side or a skewed key.

Spark estimates the size of decoded records from their compressed files, which is tens of times too
low and would make it broadcast millions of rows. Joins on decoded records therefore use explicit
hints: a side is broadcast only after its size is measured, and is shuffled otherwise. In a shuffle
join, adaptive query execution (AQE) splits a hot key's partition across many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from riskweave.functions.documents import evaluate_once
from riskweave.session import get_broadcast_threshold, get_shuffle_partitions
from riskweave.storage.scratch import materialize

_FIELD_BYTES = 8
# Maximum build-side size per task in a hash join. Unlike a sort, a hash table cannot spill to disk.
_HASHED_BYTES = 128 * 2**20


def join_lookup(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner", unique: bool = False
) -> DataFrame:
    """Materialize `lookup` and join it to `df`, using `broadcast_if_small` to pick the strategy."""
    return df.join(broadcast_if_small(materialize(lookup), unique), key, how)


def broadcast_if_small(df: DataFrame, unique: bool = False) -> DataFrame:
    """Broadcast a materialized DataFrame if it fits the threshold; otherwise hint a shuffle join.

    With `unique` join keys it partitions evenly, so each task can build a hash table. The probe
    side is then streamed without sorting and needs no extra memory, however skewed it is.
    """
    row_bytes = sum(
        _estimate_bytes(df[field.name], field.dataType) for field in df.schema
    )
    total_bytes = df.agg(F.zeroifnull(F.sum(row_bytes))).first()[0]
    # Spark eliminates a join with an empty side but keeps its shuffle, without handling skew.
    if total_bytes <= max(get_broadcast_threshold(df.sparkSession), 0):
        return F.broadcast(df)
    if unique and total_bytes <= _HASHED_BYTES * get_shuffle_partitions(
        df.sparkSession
    ):
        return df.hint("shuffle_hash")
    return with_shuffle_hint(df)


def with_shuffle_hint(df: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that neither side is broadcast."""
    return df.hint("merge")


def prepare_for_skew_join(aggregated: DataFrame, key: str) -> DataFrame:
    """Prepare a DataFrame aggregated by `key` for a join with data that may be skewed on that key.

    AQE splits skewed partitions only if both sides come directly from a shuffle. Rebuilding the
    key as a new column stops Spark from reusing the aggregate's partitioning.
    """
    return aggregated.withColumn(key, evaluate_once(F.col(key)))


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StructType):
        data_bytes = sum(
            _estimate_bytes(value[field.name], field.dataType) for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        zero = F.lit(0).cast("long")
        data_bytes = F.aggregate(
            value, zero, lambda acc, x: acc + _estimate_bytes(x, data_type.elementType)
        )
    else:
        data_bytes = (
            F.octet_length(value)
            if isinstance(data_type, StringType | BinaryType)
            else F.lit(0)
        )
    return F.zeroifnull(data_bytes).cast("long") + _FIELD_BYTES
