"""Key salting for the streaming join, where adaptive query execution cannot handle skew.

Rows with a hot email are distributed across several salt buckets, and the matching rows on the
other side are replicated to each bucket, so every pair is still joined exactly once. Other emails
use a single bucket and are not replicated. An email that is hot on both sides gets a grid of
buckets, numbered so that either side can add buckets later without changing existing salts.
"""

import json
from collections import Counter
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from riskweave.functions.ordering import RECORD_ID

# Size each bucket at a fraction of an average task, so two buckets in one task do not cause skew.
SALTS_PER_TASK = 8
MIN_COUNT_PER_SALT = 10
MIN_HOT_ROWS = 100

_GRID_WIDTH = 2**32


@dataclass(frozen=True)
class Lanes:
    """Salt bucket counts per hot email on each join side, and the default for other risk rows."""

    profiles: Mapping[str, int] = field(default_factory=dict)
    risk: Mapping[str, int] = field(default_factory=dict)
    usual_risk: int = 1

    def __post_init__(self) -> None:
        if min([self.usual_risk, *self.profiles.values(), *self.risk.values()]) < 1:
            raise ValueError(f"Every e-mail needs at least one lane: {self}")

    @classmethod
    def measure(cls, sample_counts: DataFrame, tasks: int) -> Self:
        """Size the buckets for `tasks` join tasks, using `count_join_sides` of a topic sample.

        An email is hot if it needs more than one bucket. Each side's rows fill a total of
        `tasks * SALTS_PER_TASK` buckets, which bounds its hot emails regardless of topic size.
        """
        sides = ("profiles", "risk_records")
        totals = sample_counts.agg(
            F.struct(*(F.sum(side).alias(side) for side in sides))
        ).scalar()

        def bucket_count(side: str) -> Column:
            bucket_size = F.greatest(
                totals[side] / (tasks * SALTS_PER_TASK), F.lit(MIN_COUNT_PER_SALT)
            )
            return F.ceil(F.col(side) / bucket_size).alias(side)

        hot_keys = sample_counts.select("email", *map(bucket_count, sides)).filter(
            F.greatest(*sides) > 1
        )
        rows = hot_keys.collect()
        return cls(
            *({row.email: row[side] for row in rows if row[side] > 1} for side in sides)
        )

    @classmethod
    def from_json(cls, text: str) -> Self:
        return cls(**json.loads(text))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    def widens(self, previous: Self) -> bool:
        """Return whether every email has at least as many buckets as in `previous`."""
        return (
            all(
                self.profiles.get(email, 1) >= count
                for email, count in previous.profiles.items()
            )
            and self.usual_risk >= previous.usual_risk
            and all(
                self.risk.get(email, self.usual_risk)
                >= previous.risk.get(email, previous.usual_risk)
                for email in {*self.risk, *previous.risk}
            )
        )

    def fit_for(self, profile_traffic: "Traffic", risk_traffic: "Traffic") -> Self:
        """Return a copy with more buckets for each email whose current buckets are overloaded."""
        return type(self)(
            {**self.profiles, **profile_traffic.wanted_lanes(self.profiles, 1)},
            {**self.risk, **risk_traffic.wanted_lanes(self.risk, self.usual_risk)},
            self.usual_risk,
        )

    def of_profile(self) -> Column:
        """Return a change record's salts, one for each risk bucket of its `email`."""
        profile_buckets, risk_buckets = self._counts(F.col("email"))
        first_salt = _assign_salt(profile_buckets) * _GRID_WIDTH
        return F.sequence(first_salt, first_salt + risk_buckets - 1)

    def of_score(self) -> Column:
        """Return a risk record's salts, one for each profile bucket of its `customer`."""
        profile_buckets, risk_buckets = self._counts(F.col("customer"))
        return F.sequence(
            _assign_salt(risk_buckets),
            profile_buckets * _GRID_WIDTH - 1,
            F.lit(_GRID_WIDTH),
        )

    def spread_profiles(self, profiles: DataFrame) -> DataFrame:
        """Explode each profile into one row per salt, stored in `profile_lane`."""
        return profiles.withColumn("profile_lane", F.explode(self.of_profile()))

    def spread_risk(self, scores: DataFrame) -> DataFrame:
        """Explode each score into one row per salt, stored in `lane`."""
        return scores.withColumn("lane", F.explode(self.of_score()))

    def further_profiles(self, salted: DataFrame, previous: Self) -> DataFrame:
        """Return the additional replicas needed for profiles that were salted with `previous`."""
        old_count, new_count = (
            buckets._counts(F.col("email"))[1] for buckets in (previous, self)
        )
        salt = F.col("profile_lane")
        originals = salted.filter((salt % _GRID_WIDTH == 0) & (new_count > old_count))
        new_salts = F.sequence(salt + old_count, salt + new_count - 1)
        return originals.withColumn("profile_lane", F.explode(new_salts))

    def further_scores(self, salted: DataFrame, previous: Self) -> DataFrame:
        """Return the additional replicas needed for scores that were salted with `previous`."""
        old_count, new_count = (
            buckets._counts(F.col("customer"))[0] for buckets in (previous, self)
        )
        salt, width = F.col("lane"), F.lit(_GRID_WIDTH)
        originals = salted.filter((salt < width) & (new_count > old_count))
        new_salts = F.sequence(salt + old_count * width, new_count * width - 1, width)
        return originals.withColumn("lane", F.explode(new_salts))

    def _counts(self, email: Column) -> tuple[Column, Column]:
        return _salt_count(email, self.profiles, 1), _salt_count(
            email, self.risk, self.usual_risk
        )


class Traffic:
    """Track the row count and most frequent emails on one side of a join with `tasks` tasks.

    Each micro-batch is counted in flight with a top-k sketch, so no extra scan is needed.
    """

    def __init__(self, key: str, tasks: int):
        self._key, self._tasks = key, tasks
        self._name = f"traffic_by_{key}"
        self._total, self._busiest = 0, Counter()

    def observed(self, df: DataFrame) -> DataFrame:
        """Instrument the stream so that its query progress reports the metrics used by `add`."""
        max_tracked = F.lit(self._tasks * SALTS_PER_TASK)
        top_keys = F.call_function(
            "approx_top_k", F.col(self._key), F.lit(self._tasks), max_tracked
        )
        return df.observe(
            self._name, F.count("*").alias("rows"), F.to_json(top_keys).alias("top")
        )

    def add(self, metrics: Mapping[str, Row]) -> None:
        """Add a micro-batch's observed metrics to the running counts."""
        row_count, top_keys_json = metrics.get(self._name, (0, "[]"))
        self._total += row_count
        self._busiest.update(
            {entry["item"]: entry["count"] for entry in json.loads(top_keys_json)}
        )
        self._busiest = Counter(
            dict(self._busiest.most_common(self._tasks * SALTS_PER_TASK))
        )

    def wanted_lanes(
        self, bucket_counts: Mapping[str, int], default_count: int
    ) -> dict[str, int]:
        """Return new bucket counts for emails whose rows per bucket exceed one task's share."""
        skew_threshold = max(self._total / self._tasks, MIN_HOT_ROWS)
        return {
            email: ceil(row_count * SALTS_PER_TASK / skew_threshold)
            for email, row_count in self._busiest.items()
            if row_count > skew_threshold * bucket_counts.get(email, default_count)
        }


def _assign_salt(num_buckets: Column) -> Column:
    """Hash the record ID to a bucket. This is deterministic, so task retries get the same salt."""
    return F.pmod(F.hash(*RECORD_ID), num_buckets).cast("long")


def _salt_count(
    email: Column, bucket_counts: Mapping[str, int], default_count: int
) -> Column:
    if not bucket_counts:
        return F.lit(default_count)
    # Spark map lookups are linear, but `isin` uses a hash set, so it lets most rows skip the map.
    hot_emails = sorted(bucket_counts, key=bucket_counts.get, reverse=True)
    count_map = F.map_from_arrays(
        F.lit(hot_emails), F.lit([bucket_counts[key] for key in hot_emails])
    )
    return F.when(email.isin(hot_emails), count_map[email]).otherwise(default_count)
