"""Audit birth date formats and how often splitting on the first dash yields no valid year."""

from string import ascii_letters, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import parse_year
from riskweave.functions.times import parse_strict_date
from riskweave.operators.changes import profiles
from riskweave.sources.inputs import read_changes


def summarize_birth_day_formats(profiles_df: DataFrame) -> DataFrame:
    """Summarize profiles by birth date pattern, with digits masked as 9 and letters as A."""
    birth_day = F.col("birthDay")
    mask_chars = "9" * len(digits) + "A" * len(ascii_letters)
    pattern = F.translate(birth_day, digits + ascii_letters, mask_chars).alias("shape")
    return profiles_df.groupBy(pattern).agg(
        F.count("*").alias("profiles"),
        F.count_distinct("email").alias("emails"),
        F.count(parse_year(F.col("birthYear"))).alias("usable_years"),
        F.count(parse_strict_date(birth_day)).alias("real_dates"),
        F.min(birth_day).alias("example"),
    )


def birth_day_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the birth date formats of all profiles, with counts of valid years and dates."""
    return summarize_birth_day_formats(profiles(read_changes(spark, data_dir)))
