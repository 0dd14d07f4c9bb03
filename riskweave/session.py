"""Spark session creation and configuration."""

import re
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Also applied during writes when the library runs in an externally created session.
FILE_SETTINGS = {
    # Decoding a megabyte of compressed JSON takes far longer than opening a file.
    "spark.sql.files.openCostInBytes": "512k",
    # Spark's default type (INT96) has no statistics, which prevents data skipping on timestamps.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

SESSION_SETTINGS = {
    **FILE_SETTINGS,
    "spark.sql.session.timeZone": "UTC",
    # Batch joins rely on these two settings to split partitions skewed by a hot account.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # With isolation on, each stream gets its own class loader and recompiles all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

# Roughly the in-memory equivalent of Spark's default threshold, which assumes compressed files.
BROADCAST_BYTES = 64 * 2**20


def build_session(
    app_name: str = "riskweave",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
    log_level: str = "WARN",
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name)
    builder = builder.config(map={**SESSION_SETTINGS, **(settings or {})})
    if master:
        builder = builder.master(master)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel(log_level)
    return spark


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not already set on the session."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode rather than on a cluster."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum measured size to broadcast, in bytes, preferring the session's setting."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold", None) is None:
        return BROADCAST_BYTES
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
