"""Decode the keys and values of both topics as text to inspect raw producer payloads."""

from pyspark.sql import DataFrame, SparkSession

from riskweave.operators.records import decode_records
from riskweave.streaming.job import SinkJob


class RawRecordJob(SinkJob):
    """Appends every record of both topics with its key and value as unparsed text."""

    def rows(self) -> DataFrame:
        return decode_records(self.topics.stream_both(self.spark))


def stream_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics and return one row per record, with its key and value as text."""
    return RawRecordJob.on_tables(spark, data_dir).catch_up()
