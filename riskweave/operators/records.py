"""Batch and streaming transformations for raw records from either topic."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ID
from riskweave.functions.text import utf8_text
from riskweave.functions.times import micros


def decode_records(records: DataFrame) -> DataFrame:
    """Decode each record's full `key` and `value` as UTF-8 without parsing them."""
    return records.select(
        "topic",
        *RECORD_ID,
        utf8_text(F.col("record_key")).alias("key"),
        utf8_text(F.col("record_value")).alias("value"),
    )


def with_value_text(records: DataFrame) -> DataFrame:
    """Add `value_text`, the UTF-8 decoded record value that the JSON parsers read."""
    return records.withColumn("value_text", utf8_text(F.col("record_value")))


def with_watermark(
    df: DataFrame, delay: timedelta, event_time_col: str = "record_ts"
) -> DataFrame:
    """Set a stream's watermark on `event_time_col`, allowing records up to `delay` late."""
    return df.withWatermark(event_time_col, f"{micros(delay)} microseconds")
