"""Helpers for keying documents and materializing intermediate results to survive executor loss."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.session import default_settings
from riskweave.storage.scratch import materialize

KEY_TYPE = "struct<unnamed: boolean, doc_id: long, text_hash: long>"

# Shuffle files only waste disk space once a step's output is materialized.
_STORAGE_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the cluster's shared storage and read it back."""
    with default_settings(df.sparkSession, _STORAGE_CONFIG):
        return materialize(df)


def coerce_text(column: str = "text") -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def coerce_id(column: str = "doc_id") -> Column:
    """Cast an integer ID column of any width to long."""
    return F.col(column).cast("long").alias(column)


def document_key() -> Column:
    """Build a non-null `key` that sorts by ID and distinguishes documents sharing an ID."""
    is_null_id = F.isnull("doc_id").alias("unnamed")
    return F.struct(
        is_null_id, coerce_id(), F.xxhash64(coerce_text()).alias("text_hash")
    ).alias("key")


def keyed_texts(documents: DataFrame) -> DataFrame:
    """Select the `key` and `text` of each row."""
    return documents.select(document_key(), coerce_text())


def keyed_rows(documents: DataFrame) -> DataFrame:
    """Select `key` and nest the original columns in a `row` struct to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))
