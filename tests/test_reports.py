"""Tests for batch queries, using small synthetic inputs and hand-computed expected results."""

from datetime import date

import pytest

from riskweave.plans.customers.history import customer_profile_history
from riskweave.plans.customers.identity_groups import customer_identity_groups
from riskweave.plans.customers.set_replay import sorted_set_replay
from riskweave.plans.customers.year_recovery import birth_year_recovery
from riskweave.plans.graph.corrections import birth_year_corrections
from riskweave.plans.joins.as_of import risk_profile_as_of
from riskweave.plans.joins.bound_coverage import join_bound_coverage
from riskweave.plans.joins.state_growth import join_state_growth
from riskweave.plans.joins.unmatched import unmatched_risk_customers
from riskweave.plans.quality.record_keys import record_key_audit
from riskweave.plans.quality.resends import risk_resend_audit
from riskweave.plans.scores.drift import weekly_score_drift
from riskweave.plans.topics.disorder import topic_disorder
from riskweave.plans.topics.offset_gaps import topic_offset_gaps
from riskweave.plans.topics.reader_lag import reader_lag
from riskweave.plans.topics.rewinds import reader_rewinds
from tests.compare import to_sorted_rows
from tests.made_up import (
    START,
    TICK,
    Tables,
    at,
    customer,
    encoded,
    envelope,
    profile,
    record,
    records,
    removal,
    risk,
)


@pytest.fixture
def report(spark, tmp_path):
    """Run a query on the given tables and return sorted rows of the named columns (default all)."""

    def run_query(query, *columns, **tables):
        result_df = query(spark, Tables(**tables).write(tmp_path))
        return to_sorted_rows(result_df.select(*columns or ["*"]))

    return run_query


def build_timestamped_records(*values_and_timestamps):
    return [record(offset, *pair) for offset, pair in enumerate(values_and_timestamps)]


def test_reverting_to_earlier_values_creates_new_profile_version(report):
    changes = build_timestamped_records(
        *((profile("a", phone=phone), at(days=n)) for n, phone in enumerate("1121"))
    )
    columns = ("version", "phone", "valid_from", "valid_to", "writes")
    assert report(customer_profile_history, *columns, store_changes=changes) == [
        (1, "1", START, at(days=2), 2),
        (2, "2", at(days=2), at(days=3), 1),
        (3, "1", at(days=3), None, 1),
    ]


def test_identity_groups_link_transitively_by_phone_and_ignore_missing_phones(report):
    phones = [
        ("d", "1-2"),
        ("c", "12"),
        ("c", "3"),
        ("b", "(3)"),
        ("a", "none"),
        ("e", "none"),
    ]
    changes = records(*(profile(email, phone=phone) for email, phone in phones))
    groups = report(customer_identity_groups, store_changes=changes)
    assert groups == [
        ("a", "a", 1),
        ("b", "b", 3),
        ("c", "b", 3),
        ("d", "b", 3),
        ("e", "e", 1),
    ]


def test_sorted_set_replay_respects_command_order_and_flags(report):
    def zadd(member, score, **flags):
        entry = {"element": encoded(member), "score": score}
        return {"key": encoded("s"), "zSetEntries": [entry], **flags}

    commands = records(
        *(zadd("a", 1), zadd("a", 9, existType="NX"), zadd("a", 2, incr=True)),
        *(zadd("b", 1), removal("b", key="s"), zadd("b", 9, existType="XX")),
        *(zadd("c", 7), removal("c", key="s"), zadd("c", 4, Incr=True)),
    )
    assert report(sorted_set_replay, store_changes=commands) == [
        ("s", "a", 3.0),
        ("s", "c", 4.0),
    ]


def test_birth_year_recovery_uses_first_available_source(report):
    changes = records(
        *(
            profile("fine"),
            profile("slashes", "1940"),
            profile("slashes", "01/03/1961"),
        ),
        *(
            profile("emptied", "1970"),
            profile("emptied", "1971-01-01"),
            profile("emptied", ""),
        ),
        *(profile("exported", "-5"), profile("two years", "1950/1951")),
    )
    snapshot = [
        (1, None, "exported", None, "1980-01-01"),
        (2, None, "emptied", None, "1900"),
    ]
    columns = ("email", "birth_year", "source")
    recovered = report(
        birth_year_recovery, *columns, store_changes=changes, customer_snapshot=snapshot
    )
    assert recovered == [
        ("emptied", 1971, "earlier_profile"),
        ("exported", 1980, "snapshot"),
        ("slashes", 1961, "birthday"),
        ("two years", None, "none"),
    ]


def test_birth_year_corrections_count_all_pairs_with_stale_year(report):
    changes = records(
        profile("a", "1950-01"), profile("a", "1950-02"), profile("a", "1960")
    )
    scores = records(*[risk("a")] * 3)
    corrections = report(
        birth_year_corrections, store_changes=changes, risk_events=scores
    )
    assert corrections == [("a", "1950", "1960", 6, START)]


def test_as_of_join_is_inclusive_of_profile_timestamp(report):
    changes = build_timestamped_records(
        (profile("a", "1950"), START), (profile("a", "1960"), at(days=1))
    )
    timestamps = (START - TICK, START, at(days=1) - TICK, at(days=1))
    scores = build_timestamped_records(
        *((risk("a"), record_ts) for record_ts in timestamps)
    )
    columns = ("record_offset", "birthYear")
    joined_rows = report(
        risk_profile_as_of, *columns, store_changes=changes, risk_events=scores
    )
    assert joined_rows == [(0, None), (1, "1950"), (2, "1950"), (3, "1960")]


def test_join_time_bounds_are_inclusive(report):
    timestamps = (at(hours=-1) - TICK, at(hours=-1), at(hours=1), at(hours=1) + TICK)
    scores = build_timestamped_records(
        *((risk("a"), record_ts) for record_ts in timestamps)
    )
    changes = records(profile("a"), profile("a"))
    coverage = report(join_bound_coverage, store_changes=changes, risk_events=scores)
    assert coverage[:2] == [(1, 4, 2, 0.5, 0.5), (6, 6, 3, 0.75, 0.75)]


def test_only_bounded_join_evicts_old_scores_from_state(report):
    scores = build_timestamped_records(
        *((risk("a"), at(days=day)) for day in (0, 0, 2, 3))
    )
    columns = ("record_day", "added", "held", "held_if_bounded")
    assert report(join_state_growth, *columns, risk_events=scores) == [
        (date(2024, 3, 7), 2, 2, 2),
        (date(2024, 3, 9), 1, 3, 3),
        (date(2024, 3, 10), 1, 4, 2),
    ]


def test_unmatched_customers_get_first_applicable_cause(report):
    causes = report(
        unmatched_risk_customers,
        "customer",
        "cause",
        store_changes=records(
            envelope(*(encoded(customer(email)) for email in ("a", "b", "A ")))
        ),
        risk_events=records(*map(risk, ["a", "A ", "b", "c", "d"])),
        customer_snapshot=[(1, None, "b", None, "1950"), (2, None, "c", None, "1950")],
    )
    assert dict(causes) == {
        "A ": "spelling",
        "b": "later_entry",
        "c": "snapshot_only",
        "d": "unknown",
    }


def test_record_keys_are_validated_against_payload_customer(report):
    keys_and_emails = [
        (b"a", "a"),
        (b"a", "a"),
        (b" A", "a"),
        (b"b", "a"),
        (None, "a"),
        (b"a", None),
    ]
    scores = [
        record(0, risk(email), partition=partition)._replace(record_key=key)
        for partition, (key, email) in enumerate(keys_and_emails)
    ]
    assert report(
        record_key_audit, "verdict", "records", "split_keys", risk_events=scores
    ) == [
        ("different", 1, 0),
        ("missing", 1, 0),
        ("respelling", 1, 0),
        ("same", 2, 1),
        ("unchecked", 1, 0),
    ]


def test_duplicates_are_counted_on_day_first_sent(report):
    scores = build_timestamped_records(
        *((risk("a"), at(days=day)) for day in range(3)), (risk("a", 2), START)
    )
    resends = report(risk_resend_audit, risk_events=scores)
    assert resends == [(date(2024, 3, 7), 2, 1, 2, 2 * 86_400_000)]


def test_drift_compares_only_consecutive_weeks(report):
    scores_by_week = {0: [1, 2], 1: [2, 3], 2: [9], 4: [9]}
    scores = [
        (risk("a", score), at(weeks=week))
        for week, values in scores_by_week.items()
        for score in values
    ]
    assert report(
        weekly_score_drift, risk_events=build_timestamped_records(*scores)
    ) == [
        (date(2024, 3, 4), 2, 1.5, None, None),
        (date(2024, 3, 11), 2, 2.5, 1.0, 0.5),
        (date(2024, 3, 18), 1, 9.0, 6.5, 1.0),
        (date(2024, 4, 1), 1, 9.0, None, None),
    ]


def test_lags_and_gaps_are_detected_across_offset_blocks(spark, tmp_path):
    hour_by_offset = {65_534: 30, 65_535: 29, 65_536: 31, 300_000: 6}
    scores = [
        record(offset, None, at(hours=hour)) for offset, hour in hour_by_offset.items()
    ]
    data_dir = Tables(risk_events=scores).write(tmp_path)

    expected_lags = ("risk_events", 0, 4, 2, 1, 1, 25 * 3_600_000)
    assert to_sorted_rows(topic_disorder(spark, data_dir)) == [expected_lags]
    expected_gap = (
        "risk_events",
        0,
        65_537,
        299_999,
        234_463,
        at(hours=31),
        at(hours=6),
    )
    assert to_sorted_rows(topic_offset_gaps(spark, data_dir)) == [expected_gap]


def test_reader_lag_distinguishes_all_statuses(report):
    committed_offsets = {"a": 3, "b": 6, "c": 70_001, "d": 70_002}
    commits = [
        (reader, "risk_events", 0, offset, START)
        for reader, offset in committed_offsets.items()
    ]
    commits.append(("e", "risk_events", 1, 0, START))
    scores = [record(offset, None) for offset in (5, 6, 70_000)]
    columns = ("reader", "unread", "expired", "status")
    assert report(reader_lag, *columns, risk_events=scores, reader_commits=commits) == [
        ("a", 3, 2, "lost"),
        ("b", 2, 0, "behind"),
        ("c", 0, 0, "current"),
        ("d", 0, 0, "beyond_end"),
        ("e", 3, 0, "never_read"),
    ]


def test_commits_with_equal_timestamps_are_not_rewinds(report):
    days_and_offsets = [(0, 10), (1, 5), (1, 20), (2, 12), (2, 12), (3, 12)]
    commits = [
        ("a", "risk_events", 0, offset, at(days=day))
        for day, offset in days_and_offsets
    ]
    rewinds = report(reader_rewinds, reader_commits=commits)
    assert rewinds == [("a", "risk_events", 0, at(days=2), 20, 12, 8)]
