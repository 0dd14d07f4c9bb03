"""Forecasting of each customer's next scores with a saved model, plus error metrics."""

import logging
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ID
from riskweave.operators.changes import numeric_birth_years
from riskweave.operators.risk import readings
from riskweave.plans.models.score_levels import ScoreLevels
from riskweave.sources.inputs import read_changes, read_risk_events
from riskweave.storage.scratch import scratch_folder
from riskweave.storage.tables import VersionedTable
from riskweave.streaming.job import SinkJob

log = logging.getLogger(__name__)

TRAINING_END = datetime(2024, 4, 15, tzinfo=UTC)
ERROR_METRICS_SCHEMA = "readings long, model_rmse double, baseline_rmse double"


@dataclass(kw_only=True)
class ForecastJob(SinkJob):
    """Appends each reading sent at or after `since`, with its predicted and baseline scores.

    `model_folder` is the path to a trained `ScoreLevels` model.
    """

    model_folder: str
    since: datetime

    def rows(self) -> DataFrame:
        records_df = self.topics.risk.stream(self.spark).filter(
            F.col("record_ts") >= self.since
        )
        predictions_df = ScoreLevels(self.spark, self.model_folder).predict(
            readings(records_df)
        )
        return predictions_df.select(
            *RECORD_ID, "customer", "score", "predicted", "baseline"
        )

    def report_errors(self) -> DataFrame:
        """Store, log and return the RMSE of the model and of the baseline."""
        metrics_table = VersionedTable(
            self.spark, self.path("errors"), ERROR_METRICS_SCHEMA
        )
        metrics_table.replace(
            self.result().agg(
                F.count("*").alias("readings"),
                F.expr("sqrt(avg(pow(score - predicted, 2)))").alias("model_rmse"),
                F.expr("sqrt(avg(pow(score - baseline, 2)))").alias("baseline_rmse"),
            )
        )
        metrics_df = metrics_table.read()
        log.info(
            "Over %s readings, the model errs by %s, the baseline by %s",
            *metrics_df.first()
        )
        return metrics_df


def next_score_forecast(
    spark: SparkSession, data_dir: str, training_end: datetime = TRAINING_END
) -> DataFrame:
    """Train on records sent before `training_end` and predict scores for the remaining readings."""
    in_training_period = F.col("record_ts") < training_end
    model = ScoreLevels(spark, scratch_folder(spark, "ScoreLevels"))
    model.train(
        readings(read_risk_events(spark, data_dir).filter(in_training_period)),
        numeric_birth_years(read_changes(spark, data_dir).filter(in_training_period)),
    )
    job = ForecastJob.on_tables(
        spark, data_dir, model_folder=model.folder, since=training_end
    )
    predictions_df = job.catch_up()
    job.report_errors()
    return predictions_df.drop("baseline")
