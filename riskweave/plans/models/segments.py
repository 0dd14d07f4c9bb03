"""Cluster customers into risk segments by the mean and standard deviation of their scores."""

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.clustering import k_means, nearest_centre
from riskweave.operators.risk import readings
from riskweave.sources.inputs import read_risk_events
from riskweave.storage.scratch import materialize, scratch_folder
from riskweave.storage.tables import VersionedTable

MIN_READINGS = 5
FEATURES = ("mean_score", "stddev_score")
MODEL_SCHEMA = (
    "offsets array<double>, scales array<double>, centres array<array<double>>"
)


class Segments:
    """K-means segmentation model, saved in `folder`.

    Stores the feature means (`offsets`), standard deviations (`scales`) and centroids (`centres`).
    Features are scaled but not centered. Subtracting the means would not change any distance, and
    with an extreme outlier it would lose floating-point precision for all other customers.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.table = VersionedTable(spark, folder, MODEL_SCHEMA)

    def train(self, customers: DataFrame, num_segments: int = 4) -> None:
        """Fit and save the segments, numbered by ascending mean score."""
        count, means, stddevs = customers.agg(
            F.count("*"),
            F.array(*(F.zeroifnull(F.avg(_round_feature(name))) for name in FEATURES)),
            F.array(
                *(F.stddev_pop(_round_feature(name)).cast("float") for name in FEATURES)
            ),
        ).first()
        scales = [stddev or 1.0 for stddev in stddevs]
        centroids = np.array([means]) / scales
        if count:
            points = customers.select(
                "customer", _build_feature_vector(scales).alias("point")
            )
            clusters = k_means(points, "customer", num_segments)
            centroids = clusters.centres[np.lexsort(clusters.means.T[::-1])]
        model = {"offsets": means, "scales": scales, "centres": centroids.tolist()}
        single_row = customers.sparkSession.range(1, numPartitions=1)
        self.table.replace(
            single_row.withColumns(
                {name: F.lit(value) for name, value in model.items()}
            )
        )

    def predict(self, customers: DataFrame) -> DataFrame:
        """Add the `segment` of the nearest saved centroid."""
        model = self.table.read().first()
        nearest = nearest_centre(
            _build_feature_vector(model.scales), np.array(model.centres)
        )
        return customers.withColumn("segment", nearest["index"])


def build_customer_features(readings_df: DataFrame) -> DataFrame:
    """Compute the mean and population standard deviation of each customer's scores.

    Customers with fewer than `MIN_READINGS` readings are excluded.
    """
    return (
        readings_df.groupBy("customer")
        .agg(
            F.count("*").alias("readings"),
            F.avg("score").alias("mean_score"),
            F.stddev_pop("score").alias("stddev_score"),
        )
        .filter(F.col("readings") >= MIN_READINGS)
        .drop("readings")
    )


def _round_feature(name: str) -> Column:
    """Round a feature to the scores' float precision to remove noise from summation order."""
    return F.col(name).cast("float").cast("double")


def _build_feature_vector(scales: list[float]) -> Column:
    return F.array(
        *(_round_feature(name) / scale for name, scale in zip(FEATURES, scales))
    )


def customer_risk_segments(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Fit and save four risk segments, then assign one to each customer with enough readings."""
    customers = materialize(
        build_customer_features(readings(read_risk_events(spark, data_dir)))
    )
    model = Segments(spark, folder or scratch_folder(spark, "Segments"))
    model.train(customers)
    return model.predict(customers)
