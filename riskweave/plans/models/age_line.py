"""Predict risk from birth year using least-squares regression on per-customer mean scores."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.changes import numeric_birth_years
from riskweave.operators.lookups import with_shuffle_hint
from riskweave.operators.risk import readings
from riskweave.sources.inputs import read_changes, read_risk_events
from riskweave.storage.scratch import materialize, scratch_folder
from riskweave.storage.tables import VersionedTable

MODEL_SCHEMA = "centre_year double, centre_score double, slope double"


class AgeLine:
    """Linear regression model, saved in `folder` as its mean birth year, mean score and slope."""

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder, MODEL_SCHEMA)

    def train(self, customers: DataFrame) -> None:
        """Regress `mean_score` on `birth_year`. The slope is zero if all years are equal."""
        self.table.replace(
            customers.agg(
                F.avg("birth_year").alias("centre_year"),
                F.avg("mean_score").alias("centre_score"),
                F.zeroifnull(F.regr_slope("mean_score", "birth_year")).alias("slope"),
            )
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Add the `expected_score` for each row's `birth_year`, and the saved model's `slope`."""
        mean_year, mean_score, slope = (
            F.lit(value).cast("double") for value in self.table.read().first()
        )
        expected = mean_score + slope * (F.col("birth_year") - mean_year)
        return df.withColumns({"expected_score": expected, "slope": slope})


def risk_age_regression(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Train and save the model, then return each customer's mean and expected score."""
    readings_df = readings(read_risk_events(spark, data_dir))
    mean_scores = readings_df.groupBy("customer").agg(
        F.avg("score").alias("mean_score")
    )
    birth_years = numeric_birth_years(read_changes(spark, data_dir))
    customers = materialize(
        birth_years.join(with_shuffle_hint(mean_scores), "customer")
    )
    model = AgeLine(spark, folder or scratch_folder(spark, "AgeLine"))
    model.train(customers)
    return model.predict(customers)
