"""Record identifiers and sort keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F

RECORD_ID = ("partition_id", "record_offset")
RECORD_ORDER = ("record_ts", "record_offset", "partition_id")


def record_position() -> Column:
    """Return a sort key that orders a topic's records from oldest to newest, without ties."""
    return F.struct(*RECORD_ORDER)


def newest(*columns: str | Column) -> Column:
    """Aggregate to a struct of `columns` from the latest record in each group."""
    return F.max_by(F.struct(*columns), record_position())


def deterministic_random(seed: int, *key_columns: str) -> Column:
    """Return a pseudorandom number in [0, 1) that depends only on the seed and key columns."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_columns), 11) / 2.0**53
