"""Tests for auditing and repairing the output topic, and erasing customers from all stored data."""

import json

from riskweave.plans.customers.erasure import erase_removed_customers
from riskweave.plans.output.latency import publish_latency
from riskweave.plans.output.republish import republish_lost_records
from riskweave.streaming.core.audit import stream_delivery_audit
from riskweave.streaming.core.publish import Publisher
from tests.compare import to_sorted_rows
from tests.made_up import (
    START,
    TICK,
    Tables,
    at,
    customer,
    encoded,
    envelope,
    pair,
    profile,
    record,
    records,
    removal,
    risk,
)


def build_corrupted_output():
    """Build tables for scores 1, 1, 1, 2, null; the output lacks two 1s and null, and repeats 2."""
    return Tables(
        records(profile("a")),
        records(*(risk("a", score) for score in (1, 1, 1, 2, None))),
        published_records=records(
            pair("a", "1.0"), pair("a", 2), pair("a", 2), {"email": "a"}
        ),
    )


def test_audit_detects_missing_and_duplicate_records_in_given_output(spark, tmp_path):
    data_dir = build_corrupted_output().write(tmp_path)
    assert to_sorted_rows(stream_delivery_audit(spark, data_dir)) == [
        ("1950", 5, 3, 3, 1)
    ]
    job = Publisher.on_tables(spark, data_dir)
    job.run(until_done=True)
    assert to_sorted_rows(stream_delivery_audit(spark, data_dir, job.sink.path)) == [
        ("1950", 5, 5, 0, 0)
    ]


def test_republish_writes_only_missing_records_and_is_idempotent(spark, tmp_path):
    data_dir = build_corrupted_output().write(tmp_path)
    output_dir = str(tmp_path / "mended")
    for _ in range(2):
        republished = to_sorted_rows(
            republish_lost_records(spark, data_dir, output_dir)
        )
        assert republished == [
            ("a", "a", "1950", "a", score) for score in (None, 1.0, 1.0)
        ]


def test_latency_uses_first_record_published_at_or_after_due_time(spark, tmp_path):
    due_ts = at(hours=1)
    published = [
        (1, due_ts - TICK),
        (1, due_ts + 2999 * TICK),
        (1, at(days=9)),
        (None, due_ts),
        (3, START),
    ]
    data_dir = Tables(
        [record(0, profile("a"), due_ts)],
        records(*(risk("a", score) for score in (1, None, 3))),
        published_records=[
            record(0, pair("a", score), record_ts) for score, record_ts in published
        ],
    ).write(tmp_path)
    assert to_sorted_rows(publish_latency(spark, data_dir)) == [
        (START.date(), 3, 1, 0, 2, 2)
    ]


def test_erasure_nulls_encoded_values_drops_other_matches_and_keeps_unrelated_data(
    spark, tmp_path
):
    def to_indented_json(document):
        return (
            json.dumps(document, indent=1).encode().replace(b"NONE", b"not UTF-8: \xff")
        )

    removed_customer = encoded(customer("gone"))
    other_customer = encoded(customer("other"))
    changes = [
        to_indented_json(envelope(removed_customer, other_customer)),
        removal(
            customer("gone"),
            customer("other", phone="another version"),
            customer("back"),
        ),
        profile("back"),
        {"value": encoded("gone")},
        {"email": "gone"},
    ]
    scores = records(risk("gone"), risk("Gone"), risk("other"))
    scores[2] = scores[2]._replace(record_key=b"gone")
    data_dir = Tables(
        records(*changes),
        scores,
        [(1, "N", "gone", "1", None), (2, "N", "other", "1", None)],
        [("file", json.dumps(risk("gone")))] * 2 + [("file", "all gone")],
        published_records=records(pair("gone", 1), None),
    ).write(tmp_path)

    receipts_df = erase_removed_customers(spark, data_dir, str(tmp_path / "clean"))
    assert to_sorted_rows(receipts_df) == [("gone", 4, 2, 1, 1, 2)]

    def read_retained_values(table, column):
        df = spark.read.parquet(f"{tmp_path}/clean/{table}.parquet")
        return [row[-1] for row in to_sorted_rows(df.select(df.columns[0], column))]

    first, *rest = read_retained_values("store_changes", "record_value")
    assert first == to_indented_json(envelope(None, other_customer))
    changes[1]["members"][0] = None
    assert list(map(json.loads, rest)) == [changes[1], changes[2], {"value": None}]
    assert read_retained_values("risk_events", "record_value") == [
        scores[1].record_value
    ]
    assert read_retained_values("published_records", "record_value") == [None]
    assert read_retained_values("customer_snapshot", "email") == ["other"]
    assert read_retained_values("risk_archive", "line_text") == ["all gone"]
