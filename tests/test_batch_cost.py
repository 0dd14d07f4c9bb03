"""Check that a small batch reads roughly the same number of rows regardless of a job's table sizes.

Per-task input row counts come from the Spark event log.
"""

import json
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from inspect import signature
from itertools import product

import pytest

from riskweave.catalog import streaming_jobs
from tests.feeds import Feed
from tests.made_up import Tables, at, profile, records, risk
from tests.sessions import EVENT_LOG, run_in_new_process, start_session

JOBS = [
    "score_jumps",
    "field_changes",
    "unmatched_timeouts",
    "year_summary",
    "silent_customers",
]
FEW, MANY = 3000, 30_000


def add_a_small_batch(folder):
    spark = start_session("local[8]", EVENT_LOG | {"spark.eventLog.dir": str(folder)})

    def run_job(name, num_customers):
        job_class = streaming_jobs()[name]
        feed = Feed(spark.newSession(), folder / f"{name}{num_customers}")
        job_kwargs = (
            {"disorder": timedelta(0)}
            if "disorder" in signature(job_class).parameters
            else {}
        )
        emails = [f"user{number}" for number in range(num_customers)]
        Tables(records(*map(profile, emails)), records(*map(risk, emails))).write(
            feed.folder
        )
        spark.sparkContext.setLocalProperty("batch", "large")
        feed.job(job_class, **job_kwargs).run(until_done=True)

        feed.change(profile("user7", phone="2"), at(hours=1))
        feed.score("user7", at(hours=1), score=50)
        spark.sparkContext.setLocalProperty("batch", f"{name} {num_customers}")
        feed.job(job_class, **job_kwargs).run(until_done=True)

    with ThreadPoolExecutor(5) as pool:
        list(pool.map(run_job, *zip(*product(JOBS, (FEW, MANY)))))
    spark.stop()


@pytest.fixture(scope="module")
def rows_read(tmp_path_factory):
    folder = tmp_path_factory.mktemp("batches")
    run_in_new_process(add_a_small_batch, folder)
    batch_by_stage, row_counts = {}, Counter()
    with next(folder.glob("local-*")).open() as log:
        for event in map(json.loads, log):
            if event["Event"] == "SparkListenerStageSubmitted":
                batch_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"][
                    "batch"
                ]
            elif "Task Metrics" in event:
                records_read = event["Task Metrics"]["Input Metrics"]["Records Read"]
                row_counts[batch_by_stage[event["Stage ID"]]] += records_read
    return row_counts


@pytest.mark.parametrize("name", JOBS)
def test_small_batch_reads_do_not_scale_with_state_size(rows_read, name):
    assert 0 < rows_read[f"{name} {MANY}"] <= 1.5 * rows_read[f"{name} {FEW}"]
