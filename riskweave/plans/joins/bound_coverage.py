"""Measure how much of the unbounded join each candidate time bound would retain."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.times import HOUR, shift_timestamp
from riskweave.operators.changes import profiles
from riskweave.operators.risk import scores_with_customer
from riskweave.operators.timelines import Timeline
from riskweave.sources.inputs import read_changes, read_risk_events
from riskweave.storage.scratch import materialize

LOOKBACK_HOURS = (1, 6, 24, 168, 720)

# Bounds are inclusive at both ends, so events with the same timestamp are ordered as interval
# starts, then scores, then interval ends.
_OPENS, _SCORE, _CLOSES = range(3)


def compute_bound_coverage(
    profile_writes: DataFrame,
    scores: DataFrame,
    lookback_hours: Sequence[int] = LOOKBACK_HOURS,
    lookahead: timedelta = HOUR,
) -> DataFrame:
    """Count the pairs and risk records that a time-bounded join would retain for each lookback.

    Uses a sweep line instead of materializing pairs. For each bound, a profile matches scores in a
    time interval, so a running count of open intervals per email gives each score's pair count.
    Profiles with the same email and timestamp share their intervals and are pre-aggregated.
    """
    counters = {hours: f"open_{hours}" for hours in lookback_hours}
    counter_cols = ["unbounded", *counters.values()]
    record_ts = F.col("record_ts")
    write_count = F.col("writes")

    def build_event(
        ts: Column, phase: int, delta: Column | None, target_cols: Sequence[str]
    ) -> Column:
        deltas = (
            F.lit(delta if name in target_cols else None).alias(name)
            for name in counter_cols
        )
        return F.struct(ts.alias("at"), F.lit(phase).alias("phase"), *deltas)

    interval_events = F.array(
        build_event(F.lit(None), _OPENS, write_count, ["unbounded"]),
        build_event(
            shift_timestamp(record_ts, -lookahead),
            _OPENS,
            write_count,
            list(counters.values()),
        ),
        *(
            build_event(
                shift_timestamp(record_ts, h * HOUR), _CLOSES, -write_count, [name]
            )
            for h, name in counters.items()
        ),
    )
    score_events = F.array(build_event(record_ts, _SCORE, None, []))
    writes_by_ts = profile_writes.groupBy("email", record_ts).agg(
        F.count("*").alias("writes"), F.min("record_offset").alias("record_offset")
    )
    events = materialize(
        writes_by_ts.select("email", "record_offset", F.inline(interval_events)).union(
            scores.select("customer", "record_offset", F.inline(score_events))
        )
    )
    timeline = Timeline.measured(events, ["email"], ["at", "phase", "record_offset"])
    running_counts = timeline.running(
        events, F.sum, **{name: name for name in counter_cols}
    )
    totals = running_counts.filter(F.col("phase") == _SCORE).agg(
        *map(_aggregate_coverage, counter_cols)
    )
    bounds = F.create_map(
        *(part for h, name in counters.items() for part in (F.lit(h), name))
    )
    return totals.select(
        "unbounded", F.explode(bounds).alias("lookback_hours", "kept")
    ).select(
        "lookback_hours",
        "kept.*",
        F.try_divide("kept.pairs", "unbounded.pairs").alias("pair_share"),
        F.try_divide("kept.risk_records", "unbounded.risk_records").alias(
            "record_share"
        ),
    )


def _aggregate_coverage(counter: str) -> Column:
    return F.struct(
        F.zeroifnull(F.sum(counter)).alias("pairs"),
        F.count_if(F.col(counter) > 0).alias("risk_records"),
    ).alias(counter)


def join_bound_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of the join retained by lookbacks from one hour to thirty days."""
    scores = scores_with_customer(read_risk_events(spark, data_dir))
    return compute_bound_coverage(profiles(read_changes(spark, data_dir)), scores)
