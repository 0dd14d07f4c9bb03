"""Build an SCD Type 2 history table of customer profile versions and their validity periods."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ORDER
from riskweave.operators.changes import PROFILE_FIELDS, profiles
from riskweave.operators.timelines import Timeline
from riskweave.sources.inputs import read_changes
from riskweave.storage.scratch import materialize, scratch_folder
from riskweave.storage.tables import VersionedTable

VERSION_SCHEMA = """
    email string, version int, customerName string, phone string, birthDay string,
    valid_from timestamp, valid_to timestamp, writes long
"""


def build_profile_versions(profile_writes: DataFrame) -> DataFrame:
    """Return one version per run of consecutive identical profiles, numbered from 1 per email.

    Runs are detected within slices so that no task sorts all writes for a hot key. Only one row
    per slice is needed to number versions across slices and merge runs split by a slice boundary.
    """
    writes = materialize(profile_writes.select("email", *RECORD_ORDER, *PROFILE_FIELDS))
    sliced = writes.withColumn("slice", Timeline.measured(writes, ["email"]).slice_of)
    runs = materialize(_find_runs_within_slices(sliced))
    validity = F.struct(
        "valid_from", F.coalesce("next_run_from", "next_slice_from").alias("valid_to")
    )
    return (
        runs.join(_compute_slice_offsets(runs), ["email", "slice"])
        .withColumn("version", (F.col("versions_before") + F.col("run")).cast("int"))
        .groupBy("email", "version", "document")
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.max(validity)["valid_to"].alias("valid_to"),
            F.sum("writes").alias("writes"),
        )
        .select("email", "version", "document.*", "valid_from", "valid_to", "writes")
    )


def _find_runs_within_slices(sliced: DataFrame) -> DataFrame:
    slice_window = Window.partitionBy("email", "slice")
    ordered_window = slice_window.orderBy(*RECORD_ORDER)
    document = F.struct(*PROFILE_FIELDS)
    run_starts = sliced.withColumns(
        {
            "place": F.row_number().over(ordered_window),
            "end_place": F.count("*").over(slice_window) + 1,
            "repeats": document.eqNullSafe(F.lag(document).over(ordered_window)),
        }
    ).filter("NOT repeats")
    return run_starts.select(
        "email",
        "slice",
        F.row_number().over(ordered_window).alias("run"),
        document.alias("document"),
        F.col("record_ts").alias("valid_from"),
        F.lead("record_ts").over(ordered_window).alias("next_run_from"),
        (
            F.coalesce(F.lead("place").over(ordered_window), "end_place")
            - F.col("place")
        ).alias("writes"),
    )


def _compute_slice_offsets(runs: DataFrame) -> DataFrame:
    """Per slice, count the versions ending before its first run and find the next slice's start."""
    slices = runs.groupBy("email", "slice").agg(
        F.max("run").alias("runs"),
        F.min("valid_from").alias("slice_from"),
        F.min_by("document", "run").alias("opening"),
        F.max_by("document", "run").alias("closing"),
    )
    email_window = Window.partitionBy("email").orderBy("slice")
    continues_run = F.col("opening").eqNullSafe(F.lag("closing").over(email_window))
    return slices.withColumn(
        "new_versions", F.col("runs") - continues_run.cast("int")
    ).select(
        "email",
        "slice",
        (F.sum("new_versions").over(email_window) - F.col("runs")).alias(
            "versions_before"
        ),
        F.lead("slice_from").over(email_window).alias("next_slice_from"),
    )


def customer_profile_history(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Overwrite the customer profile history table and return its contents."""
    table = VersionedTable(
        spark, folder or scratch_folder(spark, "history"), VERSION_SCHEMA
    )
    table.replace(build_profile_versions(profiles(read_changes(spark, data_dir))))
    return table.read()
