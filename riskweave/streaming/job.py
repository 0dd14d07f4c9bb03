"""Base classes for streaming jobs: working directory, session settings and query lifecycle."""

import logging
import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable
from contextlib import ExitStack
from dataclasses import dataclass
from functools import cached_property
from typing import Any, ClassVar, Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from riskweave.session import default_settings
from riskweave.sources.inputs import Topics
from riskweave.storage.files import Location
from riskweave.storage.scratch import scratch_folder
from riskweave.storage.sinks import FolderSink, Sink
from riskweave.storage.tables import AppendTable
from riskweave.streaming.settings import STREAM_SETTINGS

_LOG = logging.getLogger(__name__)
_POLL_INTERVAL_SECONDS = 1

# Starting a job temporarily changes session settings and views, and threads may share a session.
_START_LOCK = threading.Lock()


@dataclass
class StreamJob(ABC):
    """A streaming job that reads `topics` and stores its checkpoint and tables in `folder`.

    A job created with an earlier job's folder resumes from that checkpoint. On a cluster, the
    folder must be accessible to all executors.
    """

    spark: SparkSession
    topics: Topics
    folder: str

    @classmethod
    def on_tables(cls, spark: SparkSession, data_dir: str, **kwargs: Any) -> Self:
        """Create a job that processes the tables in `data_dir` as one batch in a scratch folder."""
        folder = scratch_folder(spark, cls.__name__)
        return cls(spark, Topics.in_folder(data_dir), folder, **kwargs)

    def prepare(self) -> None:
        """Run any batch setup needed before each start, such as loading a lookup table."""

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame to write."""

    @abstractmethod
    def writer(self) -> DataStreamWriter:
        """Return the stream writer for `rows`."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def path(self, name: str) -> str:
        """Return the path of `name` under the job's folder."""
        return f"{self.folder}/{name}"

    def start(
        self, until_done: bool = False, interval: str | None = None
    ) -> StreamingQuery:
        """Start the streaming query without waiting for it to terminate.

        The query runs until stopped, triggering a micro-batch every `interval` (e.g. "30 seconds")
        or as fast as possible. With `until_done`, it terminates after the current backlog.
        """
        self.prepare()
        if until_done:
            return self._launch(availableNow=True)
        return self._launch(processingTime=interval or "0 seconds")

    def run(self, until_done: bool = False, interval: str | None = None) -> None:
        """Start the job, pass each batch's progress to `review`, and block until it terminates."""
        run_together([self], until_done, interval)

    def review(self, progress: StreamingQueryProgress) -> None:
        """Handle the progress metrics of a completed micro-batch."""
        dropped_count = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        self.report_too_late(dropped_count, progress.batchId)

    def needs_adjusting(self) -> bool:
        """Return whether the job should be stopped, reconfigured by `adjust` and restarted."""
        return False

    def adjust(self) -> None:
        """Apply changes that can only be made between micro-batches."""

    @cached_property
    def too_late(self) -> AppendTable:
        """Table of late record counts per batch, omitting batches with no late records."""
        return AppendTable(
            self.spark, self.path("too_late"), "batch_id long, records long"
        )

    def report_too_late(self, late_count: int, batch_id: int) -> None:
        """Warn about records too late to be fully processed and append the count to `too_late`."""
        if late_count:
            _LOG.warning(
                "%s: %d records of batch %d came too late",
                self.folder,
                late_count,
                batch_id,
            )
            batch_id_df = self.spark.range(
                batch_id, batch_id + 1, numPartitions=1
            ).toDF("batch_id")
            self.too_late.append(
                batch_id_df.withColumn("records", F.lit(late_count).cast("long")),
                batch_id,
            )

    def finish_batch(self) -> None:
        """Complete the micro-batch left uncommitted when the job was stopped, if any."""
        if not self.ended_between_batches():
            query = self._launch(once=True)
            query.awaitTermination()
            self.review(query.lastProgress)

    def ended_between_batches(self) -> bool:
        """Return whether the job has run and committed the last micro-batch it started."""
        checkpoint = Location(self.spark, self.path("progress"))
        batch_ids = [
            int(path.name)
            for path in checkpoint.glob("offsets/*")
            if path.name.isdigit()
        ]
        return bool(batch_ids) and checkpoint.holds(f"commits/{max(batch_ids)}")

    def catch_up(self) -> DataFrame:
        """Process the backlog, stop, and return the output written so far."""
        self.run(until_done=True)
        return self.result()

    def _launch(self, **trigger_options: Any) -> StreamingQuery:
        with _START_LOCK, default_settings(self.spark, STREAM_SETTINGS):
            writer = self.writer().option("checkpointLocation", self.path("progress"))
            return writer.trigger(**trigger_options).start()


def run_together(
    jobs: Iterable[StreamJob], until_done: bool, interval: str | None
) -> None:
    """Run jobs concurrently until all terminate. If one fails, stop the others."""
    with ExitStack() as stack:
        runs = []
        for job in jobs:
            runs.append(_JobRun(job, until_done, interval))
            stack.callback(runs[-1].stop)
        while runs:
            runs = [run for run in runs if run.goes_on()]


class _JobRun:
    def __init__(self, job: StreamJob, until_done: bool, interval: str | None):
        self._job = job
        self._pace = (until_done, interval)
        self._query = job.start(*self._pace)
        self._reviewed_until = ""

    def goes_on(self) -> bool:
        """Poll for new progress, adjust the job if needed, and return whether it is still active."""
        terminated = self._query.awaitTermination(_POLL_INTERVAL_SECONDS)
        self._review()
        if self._job.needs_adjusting():
            self.stop()
            self._job.finish_batch()
            self._job.adjust()
            if not terminated:
                self._query = self._job.start(*self._pace)
        return not terminated

    def stop(self) -> None:
        self._query.stop()
        self._review()

    def _review(self) -> None:
        last_progress = self._query.lastProgress
        if last_progress and last_progress.timestamp > self._reviewed_until:
            for progress in self._query.recentProgress:
                if progress.timestamp > self._reviewed_until:
                    self._job.review(progress)
                    self._reviewed_until = progress.timestamp


@dataclass
class SinkJob(StreamJob):
    """A job that appends its rows to `sink`, which defaults to the `output` subfolder."""

    sink: Sink | None = None

    partition_by: ClassVar[tuple[str, ...]] = ()

    def __post_init__(self) -> None:
        self.sink = self.sink or FolderSink(self.path("output"), self.partition_by)
        self._written_schema = None

    def writer(self) -> DataStreamWriter:
        stream_df = self.rows()
        self._written_schema = stream_df.schema
        return self.sink.writer(stream_df).outputMode("append")

    def result(self) -> DataFrame:
        return self.sink.read(self.spark, self._written_schema or self.rows().schema)


@dataclass
class TableJob(StreamJob):
    """A job that applies each micro-batch to tables in its folder.

    Table writes are idempotent per batch ID, and `process` reads the tables as they were before
    the batch, so a batch replayed after a failure takes effect exactly once.
    """

    reads_batch_twice: ClassVar[bool] = False

    @abstractmethod
    def __post_init__(self) -> None:
        """Declare the job's tables."""

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch of `rows`."""

    def writer(self) -> DataStreamWriter:
        return (
            self.rows()
            .writeStream.outputMode("update")
            .foreachBatch(self._process_batch)
        )

    def _process_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.reads_batch_twice:
            batch_df.persist()
        try:
            self.process(batch_df, batch_id)
        finally:
            batch_df.unpersist()


def advance_state(batch_df: DataFrame) -> None:
    """Evaluate a replayed batch whose output is already stored, so Spark updates its state store."""
    batch_df.write.format("noop").save(mode="append")
