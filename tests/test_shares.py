"""Tests that task count, not task size, grows with the input, despite partition coalescing."""

import json

from riskweave.operators import shares
from riskweave.plans.output.latency import publish_latency
from tests.compare import to_sorted_rows
from tests.made_up import START, Tables, at, pair, profile, record, records, risk
from tests.sessions import EVENT_LOG, run_in_new_process, start_session

SCORES, SHARE = 30_000, 1000


def latency_in_small_shares(folder):
    shares.ROWS_PER_TASK = SHARE
    spark = start_session("local[4]", EVENT_LOG | {"spark.eventLog.dir": str(folder)})
    daily_latency = to_sorted_rows(publish_latency(spark, str(folder)))
    spark.stop()
    return daily_latency


def test_publish_latency_bounds_shuffle_records_per_task(tmp_path):
    """Use skewed input: one account has half the scores, and half the output repeats one record."""
    emails = [f"user{i % 1000}" if i % 2 else "hot" for i in range(SCORES)]
    tables = Tables(records(*map(profile, sorted(set(emails)))))
    for i, email in enumerate(emails):
        sent_ts = at(seconds=i)
        published_ts = at(seconds=i, milliseconds=i % 2 * 7)
        tables.risk_events.append(record(i, risk(email, -0.0), sent_ts))
        tables.published_records.append(record(i, pair(email, 0.0), published_ts))
        tables.published_records.append(
            record(i, pair("hot", 0.0), at(days=1), partition=1)
        )
    tables.write(tmp_path)

    assert run_in_new_process(latency_in_small_shares, tmp_path) == [
        (START.date(), SCORES, 0, 0, 7, 7)
    ]
    with next(tmp_path.glob("local-*")).open() as event_log:
        task_metrics = [
            event["Task Metrics"]
            for event in map(json.loads, event_log)
            if "Task Metrics" in event
        ]
    assert (
        max(
            metrics["Shuffle Read Metrics"]["Total Records Read"]
            for metrics in task_metrics
        )
        < 4 * SHARE
    )
