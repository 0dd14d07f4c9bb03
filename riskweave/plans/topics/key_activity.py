"""Change log activity across all store keys, including non-customer keys."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskweave.functions.documents import is_json_object
from riskweave.functions.text import base64_text
from riskweave.functions.times import utc_day
from riskweave.operators.changes import parse_envelopes
from riskweave.operators.sorted_sets import key_family
from riskweave.schemas import TEXT, struct_of
from riskweave.sources.inputs import read_changes

# The fields that identify the change kind. A string array accepts JSON elements of any type.
_CHANGE_KIND_SCHEMA = struct_of(
    key=TEXT, zSetEntries=ArrayType(TEXT), members=ArrayType(TEXT), value=TEXT
)


def summarize_key_activity(changes: DataFrame) -> DataFrame:
    """Count records, distinct store keys and value bytes per day, key family and change kind."""
    kind = (
        F.when(F.col("zSetEntries").isNotNull(), "add")
        .when(F.col("members").isNotNull(), "remove")
        .when(F.col("value").isNotNull(), "set")
        .when(is_json_object(F.col("value_text")), "other")
        .otherwise("broken")
    )
    classified_df = parse_envelopes(changes, _CHANGE_KIND_SCHEMA).select(
        utc_day(F.col("record_ts")).alias("record_day"),
        base64_text(F.col("key")).alias("store_key"),
        kind.alias("kind"),
        F.coalesce(F.octet_length("record_value"), F.lit(0)).alias("value_bytes"),
    )
    family = F.coalesce(key_family(F.col("store_key")), F.lit("")).alias("key_family")
    return classified_df.groupBy("record_day", family, "kind").agg(
        F.count("*").alias("records"),
        F.count_distinct("store_key").alias("store_keys"),
        F.sum("value_bytes").alias("value_bytes"),
    )


def store_key_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the full change log by day, key family and change kind."""
    return summarize_key_activity(read_changes(spark, data_dir))
