"""Base classes for stateful stream-stream joins of profiles and scores."""

import itertools
import logging
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.streaming.listener import StreamingQueryProgress

from riskweave.operators.changes import profiles
from riskweave.operators.lanes import Lanes, Traffic
from riskweave.operators.pairs import count_join_sides
from riskweave.operators.risk import scores_with_customer
from riskweave.session import get_shuffle_partitions
from riskweave.sources.topic import Topic
from riskweave.storage.files import Location
from riskweave.storage.tables import AppendTable
from riskweave.streaming.job import SinkJob

_SALT_BUCKETS_FILE = "lanes_{}.json"
_LOG = logging.getLogger(__name__)


@dataclass
class SaltedJoinJob(SinkJob):
    """A salted join that spreads hot keys over the salt buckets in `lanes`.

    If `lanes` is not set, the buckets are estimated from `sample_fraction` of the backlog on first
    start; 0 skips that scan. The state is keyed by the buckets, so they are saved for restarts.
    """

    lanes: Lanes | None = None
    sample_fraction: float = 0.01

    def prepare(self) -> None:
        history = self.lanes_history()
        if not history:
            if Location(self.spark, self.folder).holds("progress"):
                raise FileNotFoundError(
                    f"{self.folder} has saved progress but no lanes"
                )
            self.save_lanes(self.lanes or self._measure_lanes())
        elif self.lanes not in (None, *history):
            self.change_lanes(history[-1])

    def change_lanes(self, saved_buckets: Lanes) -> None:
        """Migrate from the saved salt buckets to `lanes`, or raise if the job does not support it."""
        raise ValueError(
            f"The state in {self.folder} was saved with other lanes: {saved_buckets}"
        )

    def saved_lanes(self) -> Lanes:
        """Return the salt buckets that the state is currently keyed by."""
        return self.lanes_history()[-1]

    def lanes_history(self) -> list[Lanes]:
        """Return every saved version of the salt buckets, oldest first."""
        folder = Location(self.spark, self.folder)
        filenames = itertools.takewhile(
            folder.holds, map(_SALT_BUCKETS_FILE.format, itertools.count())
        )
        return [Lanes.from_json(folder.read_text(filename)) for filename in filenames]

    def save_lanes(self, buckets: Lanes) -> None:
        """Save the salt buckets as the next version in the history."""
        filename = _SALT_BUCKETS_FILE.format(len(self.lanes_history()))
        Location(self.spark, self.folder).write_text(filename, buckets.to_json())

    def _measure_lanes(self) -> Lanes:
        if not self.sample_fraction:
            return Lanes()
        side_counts = count_join_sides(
            profiles(self._sample(self.topics.changes)),
            scores_with_customer(self._sample(self.topics.risk)),
        )
        return Lanes.measure(side_counts, get_shuffle_partitions(self.spark))

    def _sample(self, topic: Topic) -> DataFrame:
        return topic.history(self.spark).sample(self.sample_fraction, seed=0)


class AdaptiveJoinJob(SaltedJoinJob):
    """A salted join that adds salt buckets at runtime when a key becomes hot on either side.

    The job restarts between micro-batches and replicates the key's rows on the other side from the
    state store into the new buckets. These hold no rows to match yet, so no pair is duplicated.
    """

    profile_state: ClassVar[str] = "email string, birthYear string, profile_lane long"
    score_state: ClassVar[str] = "customer string, score float, lane long"

    def __post_init__(self) -> None:
        super().__post_init__()
        self._copies = [
            AppendTable(self.spark, self.path(f"{name}_copies"), schema, fan_in=None)
            for name, schema in (
                ("profile", self.profile_state),
                ("score", self.score_state),
            )
        ]
        self._traffic = [
            Traffic(key, get_shuffle_partitions(self.spark))
            for key in ("email", "customer")
        ]

    def prepare(self) -> None:
        super().prepare()
        history = self.lanes_history()
        for version, (old_buckets, new_buckets) in enumerate(
            itertools.pairwise(history), start=1
        ):
            if not all(table.has_batch(version) for table in self._copies):
                profiles_df, scores_df = self.state()
                self._copies[0].append(
                    new_buckets.further_profiles(profiles_df, old_buckets), version
                )
                self._copies[1].append(
                    new_buckets.further_scores(scores_df, old_buckets), version
                )
        self._present = history[-1]

    def change_lanes(self, saved_buckets: Lanes) -> None:
        if not self.lanes.widens(saved_buckets):
            super().change_lanes(saved_buckets)
        elif not self.ended_between_batches():
            raise ValueError("Run the job until it is done before giving it more lanes")
        else:
            self.save_lanes(self.lanes)

    def arrivals(self) -> tuple[DataFrame, DataFrame]:
        """Return the profile and score input streams, with all state columns except the salt."""
        profiles_df = profiles(self.topics.changes.stream(self.spark))
        return profiles_df, scores_with_customer(self.topics.risk.stream(self.spark))

    def state(self) -> tuple[DataFrame, ...]:
        """Read the profiles and scores from the state store, ready to be replayed into the join."""
        checkpoint_path = self.path("progress")
        return tuple(
            self.spark.read.load(checkpoint_path, "statestore", joinSide=side).select(
                "value.*"
            )
            for side in ("left", "right")
        )

    def sides(self) -> tuple[DataFrame, ...]:
        """Return the salted `arrivals`, unioned with the rows replicated to buckets added later."""
        profiles_df, scores_df = map(Traffic.observed, self._traffic, self.arrivals())
        buckets = self.saved_lanes()
        salted_dfs = buckets.spread_profiles(profiles_df), buckets.spread_risk(
            scores_df
        )
        # Stored columns are read as nullable, but the state key schema must match across batches.
        return tuple(
            df.select(*table.schema.names).union(table.stream().fillna({salt_col: 0}))
            for df, table, salt_col in zip(
                salted_dfs, self._copies, ("profile_lane", "lane")
            )
        )

    def review(self, progress: StreamingQueryProgress) -> None:
        super().review(progress)
        for traffic in self._traffic:
            traffic.add(progress.observedMetrics)

    def needs_adjusting(self) -> bool:
        return self._present.fit_for(*self._traffic) != self._present

    def adjust(self) -> None:
        self._present = self._present.fit_for(*self._traffic)
        self.save_lanes(self._present)
        _LOG.info("%s goes on with %s", self.folder, self._present)
