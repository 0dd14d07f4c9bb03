"""Running statistics per birth year for the data points that the main job publishes.

The joined rows are never materialized. An email with m profiles for one birth year contributes its
score totals m times, so the job stores only counts and totals per email and multiplies them.
Variance is tracked as the sum of squared deviations from the mean, because a raw sum of squares
would suffer catastrophic cancellation for large scores.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskweave.functions.scores import is_finite
from riskweave.operators.changes import profiles
from riskweave.operators.lookups import with_shuffle_hint, prepare_for_skew_join
from riskweave.operators.risk import scores_with_customer
from riskweave.operators.score_totals import (
    TOTALS_SCHEMA,
    totals_aggregates,
    mean_score,
    single_row_totals,
)
from riskweave.storage.tables import MergedTable
from riskweave.streaming.job import TableJob

_MOMENTS_SCHEMA = f"{TOTALS_SCHEMA}, deviations double"
YEAR_SUMMARY_SCHEMA = f"birthYear string, {_MOMENTS_SCHEMA}"
# Rows with a birth year hold an email's profile counts; the null-year row holds its score totals.
JOIN_SIDE_SCHEMA = f"email string, birthYear string, profiles long, {_MOMENTS_SCHEMA}"
_JOIN_SIDE_KEY = ("email", "birthYear")


class YearSummary(TableJob):
    """Incrementally updates a summary per birth year with each batch's new data points."""

    def __post_init__(self) -> None:
        self.sides = MergedTable(
            self.spark,
            self.path("sides"),
            JOIN_SIDE_SCHEMA,
            _merge_side_totals,
            "email",
        )
        self.years = MergedTable(
            self.spark, self.path("years"), YEAR_SUMMARY_SCHEMA, _merge_year_totals
        )

    def rows(self) -> DataFrame:
        profiles_df = profiles(self.topics.changes.stream(self.spark)).select(
            "email", "birthYear", F.lit(1).cast("long").alias("profiles")
        )
        scores_df = scores_with_customer(self.topics.risk.stream(self.spark))
        totals_df = scores_df.filter(is_finite(F.col("score"))).select(
            F.col("customer").alias("email"), *single_row_totals()
        )
        return profiles_df.unionByName(totals_df, allowMissingColumns=True)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        deviations = (F.var_pop("score_sum") * F.sum("readings")).alias("deviations")
        totals_df = batch_df.groupBy(*_JOIN_SIDE_KEY).agg(
            *totals_aggregates(), deviations, _sum_profiles()
        )
        self.sides.upsert(totals_df, batch_id)
        new_df = self.sides.changes(batch_id)
        state_df = self.sides.read(before=batch_id, keys=new_df)
        delta_df = _compute_joined_totals(
            new_df, state_df.unionByName(new_df)
        ).unionByName(_compute_joined_totals(state_df, new_df))
        self.years.upsert(delta_df, batch_id)

    def result(self) -> DataFrame:
        deviations = F.when(F.expr("min_score < max_score"), F.col("deviations"))
        variance = F.try_divide(deviations.otherwise(0.0), F.col("readings") - 1)
        return self.years.read().select(
            "birthYear",
            F.col("readings").alias("points"),
            mean_score(),
            F.sqrt(variance).alias("stddev_score"),
            "min_score",
            "max_score",
        )


def _merge_side_totals(sides: DataFrame) -> DataFrame:
    """Merge totals by key. Each batch adds one row per key, so window partitions stay small."""
    window = Window.partitionBy(*_JOIN_SIDE_KEY)
    with_mean_df = sides.withColumn(
        "mean", F.sum("score_sum").over(window) / F.sum("readings").over(window)
    )
    return with_mean_df.groupBy(*_JOIN_SIDE_KEY).agg(
        *totals_aggregates(), _pooled_deviations(), _sum_profiles()
    )


def _merge_year_totals(years: DataFrame) -> DataFrame:
    means_df = years.groupBy("birthYear").agg(
        (F.sum("score_sum") / F.sum("readings")).alias("mean")
    )
    with_mean_df = years.join(
        with_shuffle_hint(prepare_for_skew_join(means_df, "birthYear")), "birthYear"
    )
    by_year = prepare_for_skew_join(with_mean_df, "birthYear").groupBy("birthYear")
    return by_year.agg(*totals_aggregates(), _pooled_deviations())


def _pooled_deviations() -> Column:
    """Return an aggregate for the sum of squared score deviations from the pooled `mean`."""
    between_group = F.col("readings") * (mean_score() - F.col("mean")) ** 2
    return F.sum(F.col("deviations") + between_group).alias("deviations")


def _sum_profiles() -> Column:
    return F.sum("profiles").alias("profiles")


def _compute_joined_totals(profiles_df: DataFrame, scores_df: DataFrame) -> DataFrame:
    """Compute totals for the profile-score join by weighting score totals by profile counts."""
    counts_df = profiles_df.filter("birthYear IS NOT NULL").select(
        "email", "birthYear", "profiles"
    )
    totals_df = scores_df.filter("birthYear IS NULL").drop("birthYear", "profiles")
    return counts_df.join(totals_df, "email").withColumns(
        {
            name: F.col(name) * F.col("profiles")
            for name in ("readings", "score_sum", "deviations")
        }
    )


def stream_risk_by_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both topics and return the score count, mean, stddev, min and max per birth year."""
    return YearSummary.on_tables(spark, data_dir).catch_up()
