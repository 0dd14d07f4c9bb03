"""Check that record keys match the entity ID in the payload and map to a single partition.

A broker orders records only within a partition and compacts by key. Consumers can rely on ordering
and compaction only if the key matches the entity ID and always maps to the same partition.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import base64_text, normalize_email, utf8_text
from riskweave.operators.changes import parse_envelopes
from riskweave.operators.risk import risk_values
from riskweave.schemas import TEXT, struct_of
from riskweave.sources.inputs import read_changes, read_risk_events


def audit_record_keys(changes: DataFrame, risk_events: DataFrame) -> DataFrame:
    """Count records, distinct keys and keys spanning multiple partitions by topic and `verdict`.

    The verdict compares the key with the entity ID in the payload (`subject`):

    - `missing`: the key is null.
    - `unchecked`: the payload has no entity ID.
    - `same`: they match exactly.
    - `respelling`: they differ only in case or surrounding whitespace.
    - `different`: any other mismatch.
    """
    keyed_records = _with_subject(
        parse_envelopes(changes, struct_of(key=TEXT)), base64_text(F.col("key"))
    ).unionByName(_with_subject(risk_values(risk_events), F.col("customer")))
    key, subject = F.col("key"), F.col("subject")
    key_status = (
        F.when(key.isNull(), "missing")
        .when(subject.isNull(), "unchecked")
        .when(key == subject, "same")
        .when(normalize_email(key) == normalize_email(subject), "respelling")
        .otherwise("different")
    )
    spans_partitions = F.min("partition_id") != F.max("partition_id")
    return (
        keyed_records.groupBy("topic", key_status.alias("verdict"), key)
        .agg(F.count("*").alias("records"), spans_partitions.alias("is_split"))
        .groupBy("topic", "verdict")
        .agg(
            F.sum("records").alias("records"),
            F.count(key).alias("keys"),
            F.count_if(key.isNotNull() & F.col("is_split")).alias("split_keys"),
        )
    )


def _with_subject(decoded: DataFrame, subject: Column) -> DataFrame:
    key = utf8_text(F.col("record_key"))
    return decoded.select(
        "topic", "partition_id", key.alias("key"), subject.alias("subject")
    )


def record_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each topic's record keys are missing, mismatched or span partitions."""
    return audit_record_keys(
        read_changes(spark, data_dir), read_risk_events(spark, data_dir)
    )
