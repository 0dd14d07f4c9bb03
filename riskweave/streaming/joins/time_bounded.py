"""Time-bounded stream-stream join that evicts old state so it can run indefinitely."""

from dataclasses import dataclass
from datetime import timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import micros, shift_timestamp
from riskweave.operators.pairs import (
    WATERMARK_DELAY,
    LOOKAHEAD,
    LOOKBACK,
    PAIR_COLUMNS,
    salted_join_condition,
)
from riskweave.operators.records import with_watermark
from riskweave.streaming.joining import AdaptiveJoinJob

# The watermark column of each side, which Spark uses to drop late rows and evict state.
_EVENT_TIME_COLUMNS = ("profile_clock", "score_clock")


@dataclass
class BoundedPairs(AdaptiveJoinJob):
    """Joins each score to the profiles sent at most `lookback` before or `lookahead` after it.

    Records are evicted from the state once the watermark shows that they can no longer match.
    `disorder` is the watermark delay: how far out of order records may arrive and still be joined.
    Later records are counted in `too_late`.
    """

    lookback: timedelta = LOOKBACK
    lookahead: timedelta = LOOKAHEAD
    disorder: timedelta = WATERMARK_DELAY

    profile_state = f"{AdaptiveJoinJob.profile_state}, profile_ts timestamp, profile_clock timestamp"
    score_state = (
        f"{AdaptiveJoinJob.score_state}, record_ts timestamp, score_clock timestamp"
    )

    def arrivals(self) -> tuple[DataFrame, DataFrame]:
        profiles_df, scores_df = super().arrivals()
        record_ts = F.col("record_ts")
        profiles_df = profiles_df.withColumns(
            {"profile_ts": record_ts, "profile_clock": record_ts}
        )
        return profiles_df, scores_df.withColumn("score_clock", record_ts)

    def state(self) -> tuple[DataFrame, ...]:
        """Read the state, moving old event times just past the watermark so no row counts as late."""
        sides = list(zip(super().state(), _EVENT_TIME_COLUMNS))
        max_times = [
            df.agg(F.max(F.unix_micros(ts_col))).first()[0] for df, ts_col in sides
        ]
        lagging_ts = F.timestamp_micros(
            F.lit(None if None in max_times else min(max_times) + 1).cast("long")
        )
        min_ts = shift_timestamp(lagging_ts, -self.disorder)
        return tuple(
            df.withColumn(ts_col, F.greatest(ts_col, min_ts)) for df, ts_col in sides
        )

    def rows(self) -> DataFrame:
        profiles_df, scores_df = (
            with_watermark(df, self.disorder, ts_col)
            for df, ts_col in zip(self.sides(), _EVENT_TIME_COLUMNS)
        )
        lookback = _exact_interval(self.lookback)
        lookahead = _exact_interval(self.lookahead)
        event_ts = F.col("score_clock")
        score_ts = F.col("record_ts")
        profile_ts = F.col("profile_ts")
        state_bound = F.col("profile_clock").between(
            event_ts - lookback, event_ts + lookahead
        )
        # Written as an equality because Spark treats every inequality as a state eviction bound.
        in_range = (
            F.least(F.greatest(profile_ts, score_ts - lookback), score_ts + lookahead)
            == profile_ts
        )
        joined_df = profiles_df.join(
            scores_df, salted_join_condition() & state_bound & in_range
        )
        return joined_df.select(*PAIR_COLUMNS, profile_ts, score_ts)


def _exact_interval(duration: timedelta) -> Column:
    """Build an interval for state eviction, in seconds so daylight saving time has no effect."""
    return F.make_interval(secs=F.lit(Decimal(micros(duration)).scaleb(-6)))


def stream_join_time_bounded(
    spark: SparkSession,
    data_dir: str,
    lookback: timedelta = LOOKBACK,
    lookahead: timedelta = LOOKAHEAD,
) -> DataFrame:
    """Join the profile and score streams on email, within the given time bounds."""
    job = BoundedPairs.on_tables(
        spark, data_dir, lookback=lookback, lookahead=lookahead
    )
    return job.catch_up()
