"""Predict each customer's score from shrinkage estimates of their mean and trend.

Customer means are shrunk toward their birth decade's mean, more strongly with fewer readings.
Decade means are shrunk toward the mean of all customers, more strongly with fewer customers.
Customer shrinkage is estimated from within- and between-customer variance, as in Bühlmann's
credibility theory. Trends are extrapolated only to the end of the training data.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import DAY, micros
from riskweave.operators.lookups import broadcast_if_small
from riskweave.storage.scratch import materialize
from riskweave.storage.tables import VersionedTable

# The row with a null customer holds the default prediction for unseen customers.
LEVEL_SCHEMA = "customer string, predicted double, baseline double"

# Pseudo-count of average customers added to each decade to smooth its mean.
_DECADE_PRIOR_WEIGHT = 5


class ScoreLevels:
    """Score prediction model, saved in `folder` as a table with one row per known customer.

    Each prediction is stored with a `baseline` for comparison: the customer's raw mean, or the
    mean of all readings if the customer has none.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = VersionedTable(spark, folder, LEVEL_SCHEMA)

    def train(self, readings_df: DataFrame, birth_years: DataFrame) -> None:
        """Fit and save the model from readings and each customer's `birth_year`."""
        epoch_day = F.unix_micros("record_ts") / micros(DAY)
        customer_stats = readings_df.groupBy("customer").agg(
            F.count("*").alias("readings"),
            F.avg("score").alias("mean"),
            F.var_pop("score").alias("variance"),
            F.avg(epoch_day).alias("mean_day"),
            F.max(epoch_day).alias("last_day"),
            F.var_pop(epoch_day).alias("day_variance"),
            F.regr_slope("score", epoch_day).alias("slope"),
        )
        decades = birth_years.select(
            "customer", F.expr("birth_year DIV 10").alias("decade")
        )
        customers = materialize(customer_stats.join(decades, "customer", "full"))
        mean_of_means, overall_mean, within_variance, last_day = customers.agg(
            F.zeroifnull(F.avg("mean")),
            F.zeroifnull(F.expr("sum(mean * readings) / sum(readings)")),
            F.zeroifnull(
                F.expr("try_divide(sum(variance * readings), sum(readings - 1))")
            ),
            F.zeroifnull(F.max("last_day")),
        ).first()

        with_priors = _with_decade_prior(customers, mean_of_means)
        mean_error_variance = within_variance / F.col("readings")
        offset = _shrink_estimate(
            with_priors, F.expr("mean - prior"), mean_error_variance, weight=F.lit(1.0)
        )
        slope_error_variance = F.try_divide(mean_error_variance, "day_variance")
        slope = _shrink_estimate(
            with_priors,
            F.col("slope"),
            slope_error_variance,
            weight=F.col("day_variance"),
        )
        predictions = with_priors.select(
            "customer",
            (F.col("prior") + offset + slope * (last_day - F.col("mean_day"))).alias(
                "predicted"
            ),
            F.coalesce("mean", F.lit(overall_mean)).alias("baseline"),
        )
        defaults = readings_df.sparkSession.range(1, numPartitions=1).select(
            F.lit(mean_of_means).alias("predicted"),
            F.lit(overall_mean).alias("baseline"),
        )
        self.table.replace(predictions.unionByName(defaults, allowMissingColumns=True))

    def predict(self, df: DataFrame) -> DataFrame:
        """Add `predicted` and `baseline` for each `customer` in a batch or streaming DataFrame."""
        predictions = self.table.read()
        defaults = predictions.filter("customer IS NULL").drop("customer").first()
        joined = df.join(broadcast_if_small(predictions), "customer", "left")
        return joined.fillna(defaults.asDict())


def _with_decade_prior(customers: DataFrame, mean_of_means: float) -> DataFrame:
    total = F.zeroifnull(F.sum("mean")) + _DECADE_PRIOR_WEIGHT * mean_of_means
    prior = total / (F.count("mean") + _DECADE_PRIOR_WEIGHT)
    # Safe to broadcast: four-digit years yield at most 1,000 decades.
    priors = F.broadcast(customers.groupBy("decade").agg(prior.alias("prior")))
    return customers.join(priors, "decade", "left").fillna({"prior": mean_of_means})


def _shrink_estimate(
    customers: DataFrame, estimate: Column, error_variance: Column, weight: Column
) -> Column:
    """Shrink `estimate` toward 0 based on its error variance relative to between-customer variance."""
    excess_variance = F.try_divide(
        F.sum(weight * (estimate * estimate - error_variance)), F.sum(weight)
    )
    between_variance = (
        customers.filter(estimate.isNotNull())
        .agg(F.greatest(excess_variance, F.lit(0.0)))
        .scalar()
    )
    return F.zeroifnull(
        estimate * F.try_divide(between_variance, between_variance + error_variance)
    )
