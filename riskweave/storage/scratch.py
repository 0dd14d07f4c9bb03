"""Scratch space in the cluster's shared checkpoint directory, so data survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from riskweave.session import FILE_SETTINGS, default_settings, is_local_mode
from riskweave.storage.files import Location


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local_mode(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="riskweave-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty scratch directory that is deleted when the application exits."""
    return Location(spark, get_checkpoint_dir(spark)).new_temporary_folder(
        f"riskweave-{label}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to scratch space and read it back.

    This truncates the lineage of a reused DataFrame and gives Spark accurate size statistics
    for deciding whether to broadcast it in a join.
    """
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'rows')}/rows"
    with default_settings(spark, FILE_SETTINGS):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
