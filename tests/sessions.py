"""Spark sessions for the tests."""

import multiprocessing
from collections.abc import Callable
from concurrent.futures import ProcessPoolExecutor
from typing import Any

from pyspark.sql import SparkSession

from riskweave.session import build_session

SETTINGS = {
    # A time zone with daylight saving and a half-hour offset exposes logic that does not use UTC.
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "4g",
    # The tests open hundreds of tiny state stores, none of which needs preallocated disk space.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # The tests run many short queries, so favour fast compilation over optimised code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.driver.extraJavaOptions": (
        "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
    ),
}

EVENT_LOG = {
    "spark.eventLog.enabled": "true",
    "spark.eventLog.compress": "false",
    "spark.eventLog.rolling.enabled": "false",
    "spark.scheduler.listenerbus.eventqueue.capacity": "200000",
}


def start_session(master: str, settings: dict[str, str] | None = None) -> SparkSession:
    return build_session(
        "riskweave tests", master, SETTINGS | (settings or {}), log_level="ERROR"
    )


def run_in_new_process(func: Callable, *args: Any) -> Any:
    """Run `func` in a subprocess so it can start a differently configured Spark session.

    A process can have only one active SparkContext.
    """
    with ProcessPoolExecutor(1, multiprocessing.get_context("spawn")) as pool:
        return pool.submit(func, *args).result()
