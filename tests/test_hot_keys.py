"""Check that no query shuffles all rows of a hot key to one task, even without auto-broadcast.

A third of each synthetic topic consists of duplicates of one record with the same timestamp.
Queries run with the Spark event log enabled to capture shuffle records read per task. Jobs with
state keyed by email are also started on empty topics and receive the hot keys in later batches.
"""

import json
import random
from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskweave.catalog import queries_without_required_args, streaming_jobs
from tests.feeds import Feed
from tests.made_up import START, Tables, at, profile, record, risk
from tests.sessions import EVENT_LOG, run_in_new_process, start_session

HOT_ROWS = 8000
TASKS = 24
MEAN_TASK_ROWS = 3 * HOT_ROWS // TASKS
# One task merges the top 200 rows from each upstream task, regardless of group size.
TASK_BOUNDED_ROW_LIMITS = {"graph_sample_by_birth_year": 200 * TASKS}
LIVE_JOBS = [
    "joined_pairs",
    "bounded_pairs",
    "score_jumps",
    "field_changes",
    "unmatched_timeouts",
    "year_summary",
    "silent_customers",
]

# AQE thresholds for splitting skewed partitions, scaled down to the test data size.
SPARK_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": str(TASKS),
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "0",
    **EVENT_LOG,
}


def build_skewed_tables() -> Tables:
    """Build topics that are one-third duplicates; another third of profiles share a phone and birth year."""
    rng, tables = random.Random(0), Tables()
    for n in range(3 * HOT_ROWS):
        email = f"user{n // 4}@x.test"
        sent_at = at(minutes=rng.randrange(80_000))
        change = profile(email, f"{1900 + n % 97}-01-02", phone=str(n))
        score = risk(email, rng.randrange(-150, 300) / 10, sent_at)
        if n % 3 == 0:
            change = profile("edited@x.test")
            score = risk("user1@x.test")
            sent_at = START
        elif n % 3 == 1:
            change = profile(email, "1950-01-02", phone="1")
        tables.store_changes.append(record(n * 100, change, sent_at))
        tables.risk_events.append(record(n * 100, score, sent_at))
        tables.reader_commits.append(("enricher", "risk_events", n % 3, n, sent_at))
    return tables


def run_all_queries(data_dir, log_dir):
    spark = start_session("local[8]", SPARK_CONF | {"spark.eventLog.dir": log_dir})

    def run_query(name, query):
        spark.sparkContext.setLocalProperty("query", name)
        query(spark.newSession(), data_dir).write.format("noop").save(mode="append")

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_query, *zip(*queries_without_required_args().items())))
    spark.stop()


def run_live_jobs(folder):
    spark = start_session("local[8]", SPARK_CONF | {"spark.eventLog.dir": str(folder)})
    first_batch, *later_batches = build_skewed_tables().deliveries(TASKS, in_order=True)
    remaining = Tables(
        [row for batch in later_batches for row in batch.store_changes],
        [row for batch in later_batches for row in batch.risk_events],
    )

    def run_job(name):
        feed = Feed(spark.newSession(), folder / name)
        phases = {
            "empty": [],
            "turning hot": [first_batch],
            name: remaining.deliveries(8, in_order=False),
        }
        for label, batches in phases.items():
            for batch in batches:
                batch.write(feed.folder)
            spark.sparkContext.setLocalProperty("query", label)
            feed.job(streaming_jobs()[name]).run(until_done=True)

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(run_job, LIVE_JOBS))
    spark.stop()


@pytest.fixture(scope="module")
def live_runs(tmp_path_factory):
    folder = tmp_path_factory.mktemp("live")
    run_in_new_process(run_live_jobs, folder)
    return parse_event_log(folder)


@pytest.fixture(scope="module")
def runs(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("skewed")
    log_dir = tmp_path_factory.mktemp("log")
    tables = build_skewed_tables()
    Tables(reader_commits=tables.reader_commits).write(data_dir)
    for batch in tables.deliveries(8, in_order=False):
        batch.write(data_dir)
    run_in_new_process(run_all_queries, str(data_dir), str(log_dir))
    return parse_event_log(log_dir)


def parse_event_log(log_dir):
    """Map each query to the most shuffle rows a task read above an even split, and its physical plans."""
    query_by_stage = {}
    plan_by_execution = {}
    shuffle_reads = defaultdict(list)
    plans = defaultdict(set)
    with next(log_dir.glob("local-*")).open() as log:
        for event in map(json.loads, log):
            if "physicalPlanDescription" in event:
                plan_by_execution[str(event["executionId"])] = event[
                    "physicalPlanDescription"
                ]
            elif event["Event"] == "SparkListenerStageSubmitted":
                properties = event["Properties"]
                name = query_by_stage[event["Stage Info"]["Stage ID"]] = properties[
                    "query"
                ]
                plans[name].add(
                    plan_by_execution.get(properties.get("spark.sql.execution.id"), "")
                )
            elif "Task Metrics" in event:
                read_metrics = event["Task Metrics"]["Shuffle Read Metrics"]
                shuffle_reads[event["Stage ID"]].append(
                    read_metrics["Total Records Read"]
                )
    excess_rows = Counter()
    for stage, counts in shuffle_reads.items():
        excess_rows[query_by_stage[stage]] = max(
            excess_rows[query_by_stage[stage]], max(counts) - sum(counts) / TASKS
        )
    return {name: (count, "".join(plans[name])) for name, count in excess_rows.items()}


@pytest.mark.parametrize("name", queries_without_required_args())
def test_hot_key_is_not_shuffled_to_single_task(runs, name):
    excess_rows, _ = runs[name]
    assert excess_rows < TASK_BOUNDED_ROW_LIMITS.get(name, 3 * MEAN_TASK_ROWS)


@pytest.mark.parametrize("name", LIVE_JOBS)
def test_hot_key_appearing_mid_stream_is_not_shuffled_to_single_task(live_runs, name):
    excess_rows, _ = live_runs[name]
    assert 0 < excess_rows < 3 * MEAN_TASK_ROWS


@pytest.mark.parametrize("step", ["CartesianProduct", "NestedLoopJoin", "EvalPython"])
def test_plans_have_no_cross_joins_or_python_udfs(runs, step):
    assert [name for name, (_, plans) in runs.items() if step in plans] == []
