"""Test queries against manually calculated expected rows, covering boundary conditions."""

from datetime import timedelta

import pytest

from riskweave.catalog import queries
from tests.compare import assert_same_rows, to_sorted_rows
from tests.made_up import (
    START,
    TICK,
    Tables,
    at,
    customer,
    encoded,
    profile,
    record,
    records,
    removal,
    risk,
)

HOUR_MS = 3_600_000


def day(day_offset):
    return at(days=day_offset).date()


def sent_on(*days_and_values):
    return [
        record(n, value, at(days=days))
        for n, (days, value) in enumerate(days_and_values)
    ]


def customer_rolling_risk():
    """Day 0 is in the current 7-day window on day 6 and in the previous window on day 7."""
    scores = [
        risk("a", score, at(days=days))
        for days, score in [(0, 1), (0, 3), (6, 8), (7, 4)]
    ]
    return Tables(risk_events=records(*scores)), [
        ("a", day(0), 2, 2.0, 2, 2.0, None),
        ("a", day(6), 1, 8.0, 3, 4.0, None),
        ("a", day(7), 1, 4.0, 2, 6.0, 2.0),
    ]


def customer_risk_trends():
    """Trends use the publish date, and a customer with three readings on two days is excluded."""
    rising = [(days, risk("a", 1 + 2 * days)) for days in (0, 1, 1, 4)]
    sparse = [(days, risk("b")) for days in (0, 1, 1)]
    return Tables(risk_events=sent_on(*rising, *sparse)), [
        ("a", 4, day(0), day(4), 2.0, 9.0)
    ]


def top_risk_per_birth_year():
    """Ties are broken by code point, and the year's mean includes customers outside the top 10."""
    emails = "Zabcdefghi"
    profiles = records(profile("Z", "1940"), *map(profile, emails + "j"))
    scores = records(
        *(risk(email, 11) for email in emails), risk("j", -1), risk("j", 1)
    )
    expected = [
        ("1950", rank, email, 1, 11.0, 10.0)
        for rank, email in enumerate(emails, start=1)
    ]
    return Tables(profiles, scores), expected


def risk_density_grid():
    """Scores are floored and clamped to the outermost bins, and birth years need four digits."""
    profiles = records(profile("a"), profile("b"), profile("c", "50-01-02"))
    scores = records(
        risk("a", -0.5), risk("a", 50), risk("a", 50), risk("b", 1e9), risk("c")
    )
    return Tables(profiles, scores), [(1950, -1, 1, 1, 0.25), (1950, 50, 3, 2, 0.75)]


def join_on_folded_email():
    """The latest email variant is used, but an exact match on any variant is not a recovery."""
    profiles = records(profile("é"), profile("É\t", "1960"), profile(" "))
    scores = records(risk("é"), risk(" É"), risk("e"), risk(""))
    return Tables(profiles, scores), [
        (0, 0, "é", "É\t", "1960", 1.0, False),
        (0, 1, " É", "É\t", "1960", 1.0, True),
    ]


def join_fanout_by_email():
    """An empty email is a valid join key, and records with a null score are counted."""
    profiles = records(*map(profile, ["", "a", "a", "a", "b"]))
    scores = records(risk(""), risk("a", None), risk("c"), risk(None))
    return Tables(profiles, scores), [
        ("", 1, 1, 1, 0.25),
        ("a", 3, 1, 3, 0.75),
        ("b", 1, 0, 0, 0.0),
        ("c", 0, 1, 0, 0.0),
    ]


def daily_record_reconciliation():
    """Later profiles also match, and unplottable records still fan out per profile version."""
    scores = sent_on(
        (0, risk("a")), (0, risk("a", "NaN")), (0, risk("A")), (0, "{"), (1, None)
    )
    profiles = sent_on((0, profile("a")), (9, profile("a")))
    return Tables(profiles, scores), [
        (day(0), 4, 1, 2, 1, 4, 2),
        (day(1), 1, 1, 0, 0, 0, 0),
    ]


def birth_day_audit():
    """Year 0 and 29 February 1900 have parseable years, but are not valid dates."""
    birth_days = ["2000-02-29", "1900-02-29", "0000-01-01", "é5 May", ""]
    return Tables(records(*(profile("a", birth_day) for birth_day in birth_days))), [
        ("", 1, 1, 0, 0, ""),
        ("9999-99-99", 3, 1, 3, 1, "0000-01-01"),
        ("é9 AAA", 1, 1, 0, 0, "é5 May"),
    ]


def redundant_entries_audit():
    """Scores are ignored, null entries equal entries with no element, and null lists are empty."""
    entry = {"element": "x", "score": 1}
    pairs = [
        ([entry, None], [{"element": "x"}, {}]),
        ([entry, None], [entry]),
        (None, [entry]),
        ([], None),
    ]
    changes = [
        {"zSetEntries": entries, "zsetEntries": redundant}
        for entries, redundant in pairs
    ]
    return Tables(records(*changes)), [(0, 1, 2, 1, 1), (0, 2, 0, 1, 0)]


def store_key_activity():
    """An empty entry list is still classified as an add, which takes precedence over a removal."""
    adds = [
        f'{{"key":"{encoded(key)}","zSetEntries":[],"members":[]}}'
        for key in ("u:1", "u:2")
    ]
    return Tables(
        records(*adds, None, "[]", '{"key":"!","value":0}', '{"value":null}')
    ), [
        (day(0), "", "broken", 2, 0, 2),
        (day(0), "", "other", 1, 0, 14),
        (day(0), "", "set", 1, 0, 21),
        (day(0), "u", "add", 2, 2, 88),
    ]


def snapshot_log_diff():
    """A null phone differs from an empty one, and rows with a null birthday are ignored."""
    dob = "1950-01-02"
    snapshot = [
        (1, "N", "a", None, dob),
        (2, "N", "b", "1", dob),
        (3, "X", "b", "2", None),
    ]
    profiles = records(profile("a", phone=""), profile("b"), profile("d"))
    return Tables(profiles, [], [*snapshot, (4, "N", "c", "1", dob)]), [
        ("a", "changed", False, True, False),
        ("b", "same", False, False, False),
        ("c", "only_snapshot", None, None, None),
        ("d", "only_log", None, None, None),
    ]


def risk_arrival_delays():
    """A delay of -1 microsecond floors to -1 ms, and the hour and day thresholds are exclusive."""
    delays = [-TICK, timedelta(0), timedelta(hours=1) + TICK, timedelta(days=1)]
    scores = records(*(risk("a", taken=START - delay) for delay in delays))
    return Tables(risk_events=scores), [(day(0), 4, 1, 1, 0, 0, *[24 * HOUR_MS] * 3)]


def stream_decade_sliding_risk():
    """Readings six days apart share one window, as a window's end is exclusive."""
    scores = sent_on((0, risk("a", 1)), (6, risk("a", 3)))
    summaries = [(1, 1.0, 1.0)] * 6 + [(2, 2.0, 3.0)] + [(1, 3.0, 3.0)] * 6
    windows = [
        (at(days=start), 1950, *summary) for start, summary in enumerate(summaries, -6)
    ]
    return Tables(records(profile("a", "1959")), scores), windows


def stream_customer_upsert():
    """A customer is deleted only by a later removal that exactly matches its document."""
    snapshot = [
        (row_id, "N", email, "1", "1950-01-02") for row_id, email in enumerate("abc")
    ]
    changes = records(
        removal(customer("a"), customer("b", phone="2"), customer("c")), profile("c")
    )
    expected = [
        ("b", "N", "1", "1950-01-02", None),
        ("c", "N", "1", "1950-01-02", START),
    ]
    return Tables(changes, [], snapshot), expected


def stream_risk_latest_profile():
    """The latest profile is selected by timestamp, then offset, and may be newer than the score."""
    profiles = sent_on((9, profile("a", "1960")), (0, profile("a")))
    scores = records(risk("a", None), risk("b"), risk(None))
    return Tables(profiles, scores), [(0, 0, "a", None, "1960"), (0, 1, "b", 1.0, None)]


def stream_sql_both_topics():
    """Age uses the UTC date, and a 29 February birthday falls on 1 March in non-leap years."""
    birthday = START.replace(year=2023, day=1)
    profiles = records(profile("a", "2000-02-29"), profile("a", "2023-03-01"))
    scores = records(
        risk("a", 1, birthday - TICK), risk("a", 1, birthday), risk("a", "NaN")
    )
    return Tables(profiles, scores), [
        ("a", "N", "2000-02-29", 1.0, birthday - TICK, 22),
        ("a", "N", "2000-02-29", 1.0, birthday, 23),
        ("a", "N", "2023-03-01", 1.0, birthday - TICK, None),
        ("a", "N", "2023-03-01", 1.0, birthday, 0),
    ]


EXAMPLES = [
    birth_day_audit,
    customer_risk_trends,
    customer_rolling_risk,
    daily_record_reconciliation,
    join_fanout_by_email,
    join_on_folded_email,
    redundant_entries_audit,
    risk_arrival_delays,
    risk_density_grid,
    snapshot_log_diff,
    store_key_activity,
    stream_customer_upsert,
    stream_decade_sliding_risk,
    stream_risk_latest_profile,
    stream_sql_both_topics,
    top_risk_per_birth_year,
]


@pytest.mark.parametrize("example", EXAMPLES)
def test_query_returns_expected_rows(side_by_side, tmp_path, example):
    @side_by_side
    def check(spark, example):
        (tables, expected), name = example(), example.__name__
        assert_same_rows(
            to_sorted_rows(queries()[name](spark, tables.write(tmp_path / name))),
            expected,
        )
