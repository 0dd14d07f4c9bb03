"""Route the entries of each sorted-set write to an output partition by key family."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ID
from riskweave.functions.text import base64_text
from riskweave.operators.sorted_sets import entry_score, key_family, parse_set_commands
from riskweave.streaming.job import SinkJob


class EntryRouter(SinkJob):
    """Appends each decoded entry to the partition directory `route=<family>`.

    Store keys are arbitrary text, so a family that is not a safe directory name is routed by its
    hash instead. The `family` column always holds the original name.
    """

    partition_by = ("route",)

    def rows(self) -> DataFrame:
        family = F.nullif(key_family(F.col("set_name")), F.lit(""))
        entry = F.col("entry")
        return (
            parse_set_commands(self.topics.changes.stream(self.spark))
            .select(
                *RECORD_ID,
                "set_name",
                F.posexplode("entries").alias("entry_index", "entry"),
            )
            .select(
                *RECORD_ID,
                "entry_index",
                F.coalesce(family, F.lit("unknown")).alias("family"),
                "set_name",
                base64_text(entry["element"]).alias("member"),
                entry_score(entry).alias("score"),
            )
            .withColumn("route", _folder_name(F.col("family")))
        )


def _folder_name(family: Column) -> Column:
    is_path_safe = family.rlike(r"\A[A-Za-z0-9][\w.-]{0,99}\z")
    return F.when(is_path_safe, family).otherwise(
        F.concat(F.lit("_"), F.sha2(family, 256))
    )


def stream_route_store_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all sorted-set entries partitioned by key family and return the written rows."""
    return EntryRouter.on_tables(spark, data_dir).catch_up().drop("route")
