"""Draw an unbiased, reproducible sample of readings for plotting, stratified by birth year."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ID, deterministic_random
from riskweave.operators.changes import latest_birth_years
from riskweave.operators.lookups import join_lookup
from riskweave.operators.risk import readings
from riskweave.session import get_shuffle_partitions
from riskweave.sources.inputs import read_changes, read_risk_events

_SAMPLE_COLUMNS = (*RECORD_ID, "birthYear", "customer", "score")


def sample_per_year(
    risk_readings: DataFrame, birth_years: DataFrame, size: int, seed: int
) -> DataFrame:
    """Sample up to `size` readings per birth year; `weight` is how many readings each represents.

    Keeps the readings with the lowest random keys. Each year is hash-partitioned across all tasks
    and only each partition's bottom-k rows are merged, so no task sorts a whole year.
    """
    keyed_readings = join_lookup(
        risk_readings, birth_years, "customer", unique=True
    ).select(
        *_SAMPLE_COLUMNS,
        deterministic_random(seed, *RECORD_ID).alias("number"),
        F.pmod(
            F.hash(*RECORD_ID), get_shuffle_partitions(risk_readings.sparkSession)
        ).alias("part"),
        F.lit(1).alias("readings"),
    )
    candidates = _select_bottom_k(keyed_readings, ["birthYear", "part"], size)
    # Keep each partition's reading count only on its first row so that it is summed once.
    with_counts = candidates.withColumn(
        "readings", F.when(F.col("place") == 1, F.col("total"))
    )
    weight = F.col("total") / F.least("total", F.lit(size))
    return _select_bottom_k(with_counts, ["birthYear"], size).select(
        *_SAMPLE_COLUMNS, weight.alias("weight")
    )


def _select_bottom_k(df: DataFrame, group_cols: list[str], size: int) -> DataFrame:
    """Keep each group's `size` lowest keys, adding rank (`place`) and reading count (`total`)."""
    window = Window.partitionBy(*group_cols)
    rank = F.row_number().over(window.orderBy("number", *RECORD_ID))
    ranked = df.withColumns({"place": rank, "total": F.sum("readings").over(window)})
    return ranked.filter(F.col("place") <= size)


def graph_sample_by_birth_year(
    spark: SparkSession, data_dir: str, size: int = 200, seed: int = 0
) -> DataFrame:
    """Sample up to `size` readings per birth year, deterministically for a given input and `seed`."""
    risk_readings = readings(read_risk_events(spark, data_dir))
    return sample_per_year(
        risk_readings, latest_birth_years(read_changes(spark, data_dir)), size, seed
    )
