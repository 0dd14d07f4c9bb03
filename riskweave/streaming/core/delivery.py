"""A service that runs the three main jobs together."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.operators.lanes import Lanes
from riskweave.sources.inputs import CHANGES, RISK_EVENTS, Topics
from riskweave.storage.scratch import scratch_folder
from riskweave.storage.sinks import KafkaSink, Sink
from riskweave.streaming.core.birth_years import BirthYears
from riskweave.streaming.core.publish import Publisher
from riskweave.streaming.core.risk_scores import RiskScores
from riskweave.streaming.job import run_together

OUTPUT_TOPIC = "customer_risk"


@dataclass
class Delivery:
    """Runs the birth year, risk score and publishing jobs concurrently.

    Joined records go to `sink`; the other two jobs write to their own subdirectories of `folder`.
    If any job fails, all are stopped so that the process supervisor can restart them together.
    """

    spark: SparkSession
    topics: Topics
    folder: str
    sink: Sink | None = None
    lanes: Lanes | None = None

    def __post_init__(self) -> None:
        join_kwargs = {"sink": self.sink, "lanes": self.lanes}
        self.jobs = {
            "birth_years": BirthYears(
                self.spark, self.topics, f"{self.folder}/birth_years"
            ),
            "risk_scores": RiskScores(
                self.spark, self.topics, f"{self.folder}/risk_scores"
            ),
            "publish": Publisher(
                self.spark, self.topics, f"{self.folder}/publish", **join_kwargs
            ),
        }

    def run(self, until_done: bool = False, interval: str | None = None) -> None:
        """Start the jobs and block until all terminate or one fails."""
        run_together(self.jobs.values(), until_done, interval)

    def result(self) -> DataFrame:
        """Return the sink type and delivered row count for each job."""
        count_dfs = (
            job.result().select(
                F.lit(name).alias("job"),
                F.lit(type(job.sink).__name__).alias("sink"),
                F.count("*").alias("delivered"),
            )
            for name, job in self.jobs.items()
        )
        return reduce(DataFrame.unionByName, count_dfs)


def live_topic_delivery(
    spark: SparkSession,
    data_dir: str,
    brokers: str | None = None,
    folder: str | None = None,
    changes_topic: str = CHANGES,
    risk_topic: str = RISK_EVENTS,
    output_topic: str = OUTPUT_TOPIC,
    tolerate_loss: bool = False,
) -> DataFrame:
    """Run the three main jobs on both topics and count the rows each has delivered so far.

    With `brokers`, input is read from Kafka and joined records are published to it. Checkpoints are
    stored in `folder`, so the next call publishes only new records. Records that expire before they
    are consumed fail the jobs unless `tolerate_loss` is set. Without `brokers`, input comes from
    the tables in `data_dir` and output goes to a subdirectory.
    """
    topic_names = changes_topic, risk_topic
    if not brokers:
        topics = Topics.in_folder(data_dir, *topic_names)
        sink = None
    elif folder:
        topics = Topics.on_brokers(brokers, *topic_names, tolerate_loss=tolerate_loss)
        sink = KafkaSink(brokers, output_topic)
    else:
        raise ValueError(
            "Delivering to brokers needs a folder in which to save the progress"
        )
    delivery = Delivery(
        spark, topics, folder or scratch_folder(spark, "Delivery"), sink
    )
    delivery.run(until_done=True)
    return delivery.result()
