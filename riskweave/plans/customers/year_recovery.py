"""Recover birth years from fallback sources for customers who cannot be plotted on the graph."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import newest, record_position
from riskweave.functions.text import birth_year, parse_year
from riskweave.operators.changes import profiles, snapshot_profiles
from riskweave.sources.inputs import read_changes, read_snapshot


def recover_birth_years(profile_writes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return the best available year for each email whose latest birthday does not start with one.

    `source` is the first fallback with a year: that `birthday` itself, the latest `earlier_profile`
    with a year, or the `snapshot`. If all fail, `source` is `none` and the year is null.
    """
    year = _extract_unambiguous_year(F.col("birthDay"))
    missing_years = (
        profile_writes.groupBy("email")
        .agg(
            newest("birthDay")["birthDay"].alias("birthDay"),
            F.max_by(year, F.when(year.isNotNull(), record_position())).alias(
                "logged_year"
            ),
        )
        .filter(parse_year(birth_year(F.col("birthDay"))).isNull())
    )
    snapshot_years = snapshot_profiles(snapshot).select(
        "email", year.alias("exported_year")
    )
    source = (
        F.when(year.isNotNull(), "birthday")
        .when(F.col("logged_year").isNotNull(), "earlier_profile")
        .when(F.col("exported_year").isNotNull(), "snapshot")
        .otherwise("none")
    )
    return missing_years.join(snapshot_years, "email", "left").select(
        "email",
        "birthDay",
        F.coalesce("logged_year", "exported_year").alias("birth_year"),
        source.alias("source"),
    )


def _extract_unambiguous_year(birth_day: Column) -> Column:
    """Extract the only four-digit number, as in `01/03/2001` or ` 2001-03-01`, or return null."""
    years = F.regexp_extract_all(birth_day, F.lit("(?<![0-9])([0-9]{4})(?![0-9])"))
    return F.when(F.size(years) == 1, F.get(years, 0).cast("int"))


def birth_year_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers without a usable birth year, with a recovered year where available."""
    return recover_birth_years(
        profiles(read_changes(spark, data_dir)), read_snapshot(spark, data_dir)
    )
