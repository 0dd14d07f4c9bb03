"""Tests for the runtime behavior of streaming jobs, beyond their final output."""

import logging
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from riskweave.operators.lanes import Lanes
from riskweave.operators.risk import parse_risk, with_risk_ts
from riskweave.plans.customers.snapshot import to_change_records
from riskweave.schemas import RECORD_SCHEMA
from riskweave.sources.inputs import Topics, read_commits, read_snapshot
from riskweave.sources.topic import LostRecordsError
from riskweave.storage.sinks import FolderSink
from riskweave.streaming.core.audit import audit_delivery
from riskweave.streaming.core.birth_years import BirthYears
from riskweave.streaming.core.delivery import Delivery
from riskweave.streaming.core.publish import JoinedPairs, Publisher
from riskweave.streaming.core.views import ChangeSql
from riskweave.streaming.customers.field_changes import FieldChanges
from riskweave.streaming.graph.points import GraphPointJob
from riskweave.streaming.graph.year_summary import YearSummary
from riskweave.streaming.joins.time_bounded import BoundedPairs
from riskweave.streaming.joins.timeouts import UnmatchedTimeouts
from riskweave.streaming.quality.dedup import DeduplicationJob, stream_risk_dedup
from riskweave.streaming.quality.repair import RiskRepairs
from riskweave.streaming.scores.hourly import HourlyScores
from riskweave.streaming.scores.jumps import ScoreJumps
from riskweave.streaming.scores.sessions import Sessions
from riskweave.streaming.scores.silences import SilentCustomers
from riskweave.streaming.topics.resume import ResumedScores
from riskweave.streaming.topics.route_entries import EntryRouter
from tests.compare import to_sorted_rows, select
from tests.made_up import (
    START,
    TICK,
    Tables,
    at,
    envelope,
    profile,
    record,
    records,
    risk,
)


def test_stream_stream_join_matches_regardless_of_arrival_order(feed):
    job = feed.job(JoinedPairs)
    query = job.start()
    try:
        feed.score("a", score=1)
        feed.change(profile("b"))
        query.processAllAvailable()
        assert job.result().count() == 0
        feed.change(profile("a"), at(days=4000))
        feed.score("b", at(days=4000), score=2)
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert to_sorted_rows(job.result()) == [
        ("a", "1950", "a", 1.0),
        ("b", "1950", "b", 2.0),
    ]


@pytest.mark.parametrize(
    "kind", [JoinedPairs, BoundedPairs, GraphPointJob, YearSummary]
)
def test_handles_micro_batch_with_data_from_only_one_topic(feed, kind):
    feed.score("a")
    assert feed.job(kind).catch_up().count() == 0
    feed.change(profile("a"))
    feed.change(profile("b", "1960"))
    assert feed.job(kind).catch_up().count() == 1
    feed.score("b")
    assert feed.job(kind).catch_up().count() == 2


def test_join_reuses_saved_salt_buckets_and_rejects_different_ones(feed):
    Tables(records(profile("hot")), records(*[risk("hot")] * 300)).write(feed.folder)
    initial_job = feed.job(JoinedPairs, sample_fraction=0.5)
    assert initial_job.catch_up().count() == 300
    assert initial_job.saved_lanes().risk["hot"] > 8

    feed.change(profile("hot", "1960"))
    assert feed.job(JoinedPairs, sample_fraction=0.0).catch_up().count() == 600
    with pytest.raises(ValueError, match="other lanes"):
        feed.job(JoinedPairs, lanes=Lanes()).start()


def test_bounded_join_has_inclusive_bounds_and_evicts_old_state(feed, configure):
    configure({"spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "true"})
    job = feed.job(
        BoundedPairs, lookback=timedelta(days=5), lookahead=timedelta(minutes=1)
    )
    feed.change(profile("a"))
    feed.score("a", at(minutes=-1) - TICK)
    feed.score("a", at(minutes=-1))
    job.run(until_done=True)
    for record_ts in (at(days=5), at(days=5) + TICK, at(days=30)):
        feed.score("a", record_ts)
    feed.change(profile("b"), at(days=30))
    query = job.start(until_done=True)
    query.awaitTermination()

    assert to_sorted_rows(job.result().select("record_ts")) == [
        (at(minutes=-1),),
        (at(days=5),),
    ]
    assert query.lastProgress.stateOperators[0].numRowsTotal == 2


def test_job_failure_stops_all_delivery_queries(feed):
    class FailingSink(FolderSink):
        def writer(self, df):
            return super().writer(df.filter(F.raise_error("made to fail").isNull()))

    feed.change(profile("a"))
    feed.score("a")
    with pytest.raises(StreamingQueryException, match="made to fail"):
        feed.job(Delivery, sink=FailingSink(str(feed.folder / "output"))).run()
    assert feed.spark.streams.active == []


def test_envelope_view_exposes_all_entries_to_sql(feed):
    feed.change(envelope("YQ==", "Yg=="))
    job = feed.job(
        ChangeSql, statement="SELECT explode(zSetEntries.element) FROM change_envelopes"
    )
    assert to_sorted_rows(job.catch_up()) == [("YQ==",), ("Yg==",)]
    assert feed.spark.table("change_envelopes").isStreaming


def test_streaming_job_consumes_exported_snapshot_records(spark, feed):
    Tables(customer_snapshot=[(1, None, "a", None, "1950-01-02")]).write(feed.folder)
    feed.topics.changes.publish(
        to_change_records(read_snapshot(spark, str(feed.folder)))
    )
    assert to_sorted_rows(feed.job(BirthYears).catch_up()) == [("a", "1950")]


def test_routing_partitions_output_by_set_family(feed):
    for key in ("usage:1", "usage:2", ":3", "../é"):
        feed.change(envelope("YQ==", key=key))
    job = feed.job(EntryRouter)
    families = to_sorted_rows(job.catch_up().select("family").distinct())

    assert families == [("../é",), ("unknown",), ("usage",)]
    hashed_dir, *unhashed_dirs = sorted(
        path.name for path in feed.folder.glob("EntryRouter/output/route=*")
    )
    assert hashed_dir.startswith("route=_") and unhashed_dirs == [
        "route=unknown",
        "route=usage",
    ]


@pytest.mark.parametrize(
    ("position", "lost"), [(2, True), (5, True), (6, True), (8, False)]
)
def test_job_fails_on_data_loss_unless_tolerated(spark, feed, caplog, position, lost):
    scores = [record(offset, risk("a")) for offset in (5, 8, 9)]
    commits = [("enricher", "risk_events", 0, position, START)]
    data_dir = Tables(risk_events=scores, reader_commits=commits).write(feed.folder)
    job_kwargs = {"commits": read_commits(spark, data_dir)}

    feed.topics = Topics.in_folder(data_dir, tolerate_loss=False)
    if lost:
        with pytest.raises(LostRecordsError):
            feed.job(ResumedScores, **job_kwargs).start()
        feed.topics = Topics.in_folder(data_dir, tolerate_loss=True)
    job = feed.job(ResumedScores, **job_kwargs)
    with caplog.at_level(logging.WARNING):
        offsets = to_sorted_rows(job.catch_up().select("record_offset"))

    assert offsets == [(offset,) for offset in (5, 8, 9) if offset >= position]
    assert to_sorted_rows(job.positions.read()) == [
        (0, position, 5, max(5 - position, 0))
    ]
    assert ("3 offsets in 1 partitions expired" in caplog.text) == (position == 2)


def test_late_and_future_readings_are_quarantined(feed):
    for record_ts in (START - TICK, START, at(days=1), at(days=1) + TICK):
        feed.score("a", record_ts, taken=START)
    job = feed.job(HourlyScores)

    assert to_sorted_rows(job.catch_up().select("hour_start", "readings")) == [
        (START, 2)
    ]
    quarantined = to_sorted_rows(job.set_aside.read().select("record_ts", "reason"))
    assert quarantined == [(START - TICK, "future"), (at(days=1) + TICK, "late")]


def test_late_reading_merges_two_sessions(feed):
    feed.score("a", START)
    feed.score("a", at(minutes=60))
    assert feed.job(Sessions).catch_up().count() == 2
    feed.score("a", at(days=400), taken=at(minutes=30))
    assert to_sorted_rows(feed.job(Sessions).catch_up()) == [
        ("a", START, at(minutes=60), 3, 1.0, 1.0)
    ]


def test_inactivity_alert_opens_on_timeout_then_closes_then_is_retracted(feed):
    def send_score_and_get_alerts(email, record_ts):
        feed.score(email, record_ts)
        return to_sorted_rows(feed.job(SilentCustomers).catch_up())

    feed.score("a", START)
    assert send_score_and_get_alerts(None, at(days=7)) == []
    assert send_score_and_get_alerts(None, at(days=7) + TICK) == [("a", START, None)]
    assert send_score_and_get_alerts("a", at(days=8)) == [("a", START, at(days=8))]
    assert send_score_and_get_alerts("a", at(days=6)) == []


def test_unmatched_score_times_out_only_after_both_topics_pass_deadline(feed):
    job = feed.job(UnmatchedTimeouts, disorder=timedelta(0))
    for email, record_ts in (("a", START), ("b", START), ("c", at(days=9))):
        feed.score(email, record_ts)
    assert job.catch_up().count() == 0
    feed.change(profile("a"), at(hours=1))
    assert job.catch_up().count() == 0
    feed.change(profile("b"), at(hours=1) + TICK)
    timeouts_df = job.catch_up()
    assert to_sorted_rows(timeouts_df.select("customer", "deadline")) == [
        ("b", at(hours=1))
    ]


def test_score_jump_threshold_is_configurable(feed):
    for minute, score in enumerate([0, 2, 3.5]):
        feed.score("a", at(minutes=minute), score)
    alerts_df = feed.job(ScoreJumps, threshold=2, disorder=timedelta(0)).catch_up()
    assert to_sorted_rows(alerts_df) == [("a", at(minutes=1), 2.0, START, 0.0)]


def test_out_of_order_profile_emits_no_field_changes(feed):
    for day, phone in ((2, "old"), (1, "overtaken"), (3, "new")):
        feed.change(profile("a", phone=phone), at(days=day))
        changes_df = feed.job(FieldChanges, disorder=timedelta(0)).catch_up()
    assert to_sorted_rows(changes_df.select("field", "old_value", "new_value")) == [
        ("phone", "old", "new")
    ]


def test_repaired_records_are_parseable_by_downstream_jobs(feed):
    # Synthetic formatting errors. The last three cannot be repaired without guessing.
    payloads = [
        risk("sound"),
        risk("quoted", "-2.5"),
        risk("millis", taken=int(START.timestamp()) * 1000),
        {"Customer": "capitals", "Score": 3, "RiskDate": "03/07/2024 00:00"},
        risk("no score", None),
        risk("no number", "1f"),
        risk("no such day", taken="04/31/2024 00:00"),
    ]
    Tables(risk_events=records(*payloads)).write(feed.folder)
    repaired_df = feed.job(RiskRepairs).catch_up()

    assert to_sorted_rows(
        repaired_df.select("customer", "score", "risk_ts", "repaired")
    ) == [
        ("capitals", 3.0, START, "customer,score,risk_ts"),
        ("millis", 1.0, START, "risk_ts"),
        ("quoted", -2.5, START, "score"),
    ]
    reparsed_df = with_risk_ts(
        parse_risk(repaired_df.selectExpr("value AS value_text"))
    )
    columns = ["customer", "score", "risk_ts"]
    assert to_sorted_rows(reparsed_df.select(columns)) == to_sorted_rows(
        repaired_df.select(columns)
    )


def test_audit_detects_missing_and_duplicate_records_when_totals_match(feed):
    feed.change(profile("a"))
    for score in (1, 2, None, "NaN"):
        feed.score("a", score=score)
    published_df = feed.job(Publisher).catch_up()
    assert to_sorted_rows(audit_delivery(published_df, feed.topics)) == [
        ("1950", 4, 4, 0, 0)
    ]

    corrupted_df = published_df.withColumn(
        "value", F.replace("value", F.lit("2.0"), F.lit("1.0"))
    )
    assert to_sorted_rows(audit_delivery(corrupted_df, feed.topics)) == [
        ("1950", 4, 4, 1, 1)
    ]


@pytest.mark.parametrize(
    "kind", [DeduplicationJob, GraphPointJob, Publisher, BoundedPairs]
)
def test_uses_rocksdb_state_store_even_for_small_inputs(spark, feed, kind):
    feed.score("a")
    query = kind.on_tables(spark, str(feed.folder)).start(until_done=True)
    query.awaitTermination()
    assert any(
        "rocksdb" in name for name in query.lastProgress.stateOperators[0].customMetrics
    )


def test_single_topic_job_runs_without_other_topic(spark, tmp_path):
    Topics.in_folder(str(tmp_path)).risk.publish(
        spark.createDataFrame(records(risk("a")), RECORD_SCHEMA)
    )
    assert to_sorted_rows(stream_risk_dedup(spark, str(tmp_path))) == [
        ("a", START, 1.0)
    ]
