"""Check that erasure shuffles only rows that may reference an erased customer and misses none."""

import json

from pyspark.sql import functions as F

from riskweave.operators import membership
from riskweave.plans.customers.erasure import erase_removed_customers
from tests.compare import to_sorted_rows
from tests.made_up import Tables, customer, profile, records, removal, risk
from tests.sessions import EVENT_LOG, run_in_new_process, start_session

UNRELATED_RECORD_COUNT = 20_000
# Synthetic payloads that reference an erased customer, followed by near misses that do not.
MATCHING_VALUES = [
    *['{"customer":"gone"}'] * 3,
    '{"customer"\n:\t"gone"}',
    '{"customer":"g\\u006fne"}',
    '{"cust\\u006fmer":"gone"}',
    '{"customer":"other","customer":"gone"}',
    '{"customer":"gone","inner":{"customer":"other"}}',
    '{"customer":"gone","role":"customer"}',
    '{"email":"gone","customer":7,"note":"other"}',
    "gone",
]
NEAR_MISSES = [
    '{"customer":"gone","customer":"other"}',
    '{"inner":{"customer":"gone"}}',
    '[{"customer":"gone"}]',
    '{"customer":"gone"',
    '{"Customer":"gone"}',
]


def erase_without_broadcasts(folder):
    conf = {
        "spark.eventLog.dir": str(folder),
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    spark = start_session("local[4]", EVENT_LOG | conf)
    receipts = to_sorted_rows(
        erase_removed_customers(spark, str(folder), f"{folder}/clean")
    )
    retained_rows = to_sorted_rows(
        spark.read.parquet(f"{folder}/clean/risk_events.parquet")
    )
    spark.stop()
    return receipts, retained_rows


def test_erasure_shuffles_only_candidate_rows(tmp_path):
    removal_json = json.dumps(removal(customer("gone"), customer("7")))
    changes = records(
        profile("gone"), profile("7"), removal_json.replace("members", "m\\u0065mbers")
    )
    scores = records(
        *MATCHING_VALUES,
        *NEAR_MISSES,
        *(risk(f"user{n}") for n in range(UNRELATED_RECORD_COUNT)),
    )
    Tables(changes, scores).write(tmp_path)

    receipts, retained_rows = run_in_new_process(erase_without_broadcasts, tmp_path)
    assert receipts == [
        ("7", 2, 1, 0, 0, 0),
        ("gone", 2, len(MATCHING_VALUES), 0, 0, 0),
    ]
    assert retained_rows == scores[len(MATCHING_VALUES) :]
    with next(tmp_path.glob("local-*")).open() as log:
        tasks = [
            event["Task Metrics"]
            for event in map(json.loads, log)
            if "Task Metrics" in event
        ]
    shuffled_count = sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )
    assert shuffled_count < UNRELATED_RECORD_COUNT / 10


def test_undersized_bloom_prefilter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(membership, "MAX_SCREEN_WORDS", 50)
    prefilter = membership.BloomPrefilter(spark.range(1000), "id")
    flagged_rows = to_sorted_rows(prefilter.marked(spark.range(2000), F.col("id")))
    assert flagged_rows[:1000] == [(key, True) for key in range(1000)]
    assert len(flagged_rows) == 2000 and not all(passes for _, passes in flagged_rows)
