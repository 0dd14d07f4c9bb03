"""Tests for decoding individual values. All addresses and malformed values are synthetic."""

import json
import math
from datetime import UTC, datetime

import numpy as np
import pytest

from riskweave.functions.text import base64_text, to_base64, utf8_text
from riskweave.functions.times import strict_instant
from riskweave.operators.changes import customer_records
from riskweave.operators.pairs import parse_published, published_records
from riskweave.plans.core.decoding import (
    customer_birth_year,
    envelope_parse,
    risk_scores,
)
from riskweave.plans.core.join import customer_risk_join
from riskweave.plans.customers.snapshot import to_change_records
from riskweave.plans.quality.field_census import payload_field_census
from riskweave.schemas import CUSTOMER_SCHEMA, PAIR_SCHEMA
from riskweave.sources.inputs import read_snapshot
from riskweave.streaming.core.birth_years import stream_customer_birth_years
from riskweave.streaming.core.publish import stream_join
from tests.compare import assert_same_rows, evaluate, to_sorted_rows
from tests.made_up import Tables, customer, encoded, envelope, profile, records, risk


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    values = [
        b"",
        b"caf\xc3\xa9",
        b"caf\xe9",
        b"\xe2\x82",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x98x",
    ]
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, utf8_text, [*values, None], "binary") == [*expected, None]


def test_base64_tolerates_only_whitespace_and_missing_padding(spark):
    valid = ["YQ==", "YQ", "Y\r\nQ==", " YQ==\n", "YQ = ="]
    invalid = ["Y", "YQ=", "YQ===", "YWJj=", "_-8=", "Y!Q==", "YQ==YQ==", "=", None]
    assert evaluate(spark, base64_text, ["", *valid, *invalid]) == [
        "",
        *"aaaaa",
        *[None] * 9,
    ]


def test_base64_output_has_no_line_breaks(spark):
    assert evaluate(spark, to_base64, ["é" * 500]) == [encoded("é" * 500)]


def test_strict_instant_rejects_invalid_or_incomplete_timestamps(spark):
    valid = [
        "2024-02-29T12:00:00Z",
        "2024-02-29T17:30:00.0+05:30",
        "2024-02-29T12:00:00.000000-00:00",
    ]
    invalid = [
        *("2023-02-29T12:00:00Z", "2024-02-29T24:00:00Z", "2024-02-29T12:00:60Z"),
        *("2024-02-29T12:00:00", "2024-02-29 12:00:00Z", "2024-02-29T12:00:00+0530"),
        *(
            "2024-02-29T12:00:00.Z",
            "2024-02-29T12:00:00.1234567Z",
            "2024-02-29T12:00:00Z\n",
        ),
        *("0000-01-01T00:00:00Z", "2024-2-29T12:00:00Z", "now", "", None),
    ]
    noon = datetime(2024, 2, 29, 12, tzinfo=UTC)
    assert evaluate(spark, strict_instant, valid + invalid) == [noon] * 3 + [
        None
    ] * len(invalid)


@pytest.mark.parametrize("query", [customer_birth_year, stream_customer_birth_years])
def test_profile_requires_email_and_birthday_in_first_entry(spark, tmp_path, query):
    element = encoded(customer("dropped"))
    invalid = [
        *(None, "", "plain", [profile("dropped")], json.dumps(profile("dropped"))[:-1]),
        *(
            envelope(),
            envelope(None, element),
            envelope("A"),
            envelope(encoded("plain")),
        ),
        {"zSetEntries": [None]},
        {"zsetEntries": [{"element": element}]},
        *(profile(None), profile("dropped", None)),
        envelope(encoded({"email": "dropped", "birthday": "1950-01-02"})),
    ]
    valid = [
        envelope(encoded(customer("a")), element, key="another set"),
        *(
            profile("b", "2001"),
            profile("c", "01/03/2001"),
            profile("d", "-5"),
            profile("", ""),
        ),
    ]
    data_dir = Tables(records(*invalid, *valid)).write(tmp_path)

    expected = [("", ""), ("a", "1950"), ("b", "2001"), ("c", "01/03/2001"), ("d", "")]
    assert to_sorted_rows(query(spark, data_dir)) == expected


def test_envelope_fields_match_by_exact_name(spark, tmp_path):
    entries = [{"element": "YQ==", "Score": 0.0}]
    change = {"key": "aw==", "existType": "NONE", "Ch": False, "Incr": False}
    data_dir = Tables(records(change | {"zSetEntries": entries})).write(tmp_path)
    assert to_sorted_rows(envelope_parse(spark, data_dir)) == [
        ("aw==", None, "NONE", None, None, 1, None)
    ]


@pytest.mark.parametrize("query", [risk_scores])
def test_invalid_score_is_null_and_customer_is_preserved(spark, tmp_path, query):
    scores = {
        "8": 8.0,
        "1e40": math.inf,
        '"NaN"': math.nan,
        '"-Infinity"': -math.inf,
        '"+Infinity"': None,
        '"-INF"': None,
        '"28.5"': None,
        "true": None,
        '{"score":1}': None,
        '"x","score":2': 2.0,
        '2,"score":"3"': None,
        '2,"score":null': None,
    }
    values = [
        f'{{"score":{text},"customer":"{n:02}"}}' for n, text in enumerate(scores)
    ]
    malformed = [None, "", "plain", [risk("a")], '{"customer":"a","score":1']
    data_dir = Tables(risk_events=records(*values, *malformed)).write(tmp_path)

    expected = [(f"{n:02}", score) for n, score in enumerate(scores.values())]
    assert_same_rows(
        to_sorted_rows(query(spark, data_dir)),
        [(None, None)] * len(malformed) + expected,
    )


@pytest.mark.parametrize("query", [customer_risk_join, stream_join])
def test_joins_all_profile_versions_to_all_scores_on_exact_email(
    spark, tmp_path, query
):
    changes = records(
        profile("a@x.test", "1950"), profile("a@x.test", "1951"), profile("b@x.test")
    )
    scores = records(
        risk("a@x.test", 1), risk("a@x.test", None), risk("B@x.test"), risk(None)
    )
    joined = query(spark, Tables(changes, scores).write(tmp_path))

    expected = [("1950", None), ("1950", 1.0), ("1951", None), ("1951", 1.0)]
    assert to_sorted_rows(joined.select("birthYear", "score")) == expected


def test_published_values_round_trip_as_compact_json(spark):
    suffixes = {
        None: "}",
        7.0: ',"score":7.0}',
        -2.3: ',"score":-2.3}',
        1e7: ',"score":1.0E7}',
        2.2711286e8: ',"score":2.2711286E8}',
        -(2.0**-27): ',"score":-7.450581E-9}',
        math.nan: ',"score":"NaN"}',
        -math.inf: ',"score":"-Infinity"}',
    }
    joined = spark.createDataFrame(
        [('é"$1', "1950", 'é"$1', score) for score in suffixes], PAIR_SCHEMA
    )
    published = published_records(joined)

    prefix = '{"email":"é\\"$1","birthYear":"1950","customer":"é\\"$1"'
    assert to_sorted_rows(published) == sorted(
        ('é"$1', prefix + suffix) for suffix in suffixes.values()
    )
    assert_same_rows(to_sorted_rows(parse_published(published)), to_sorted_rows(joined))


def test_published_scores_use_shortest_representation_at_any_magnitude(spark):
    scores = (
        np.random.default_rng(0)
        .integers(2**23, 2**31 - 2**23, 3000, "uint32")
        .view("float32")
    )
    joined = spark.createDataFrame(
        [("", "", str(score), float(score)) for score in scores], PAIR_SCHEMA
    )
    for shortest_repr, value in to_sorted_rows(published_records(joined)):
        assert json.loads(value)["score"] == float(shortest_repr)


def test_snapshot_round_trips_through_change_records(spark, data_dir):
    snapshot = read_snapshot(spark, data_dir)
    decoded = customer_records(to_change_records(snapshot)).select(
        "record_offset", *CUSTOMER_SCHEMA.names
    )
    assert to_sorted_rows(decoded) == to_sorted_rows(snapshot)


def test_field_census_counts_duplicate_field_once_using_last_value(spark, tmp_path):
    value = '{"a":1,"a":"true","b:":"","c\\":\\"":[":\\""],"a b" :\n"{"}'
    field_summary = payload_field_census(
        spark, Tables(risk_events=records(value)).write(tmp_path)
    )

    expected = [
        ("a", "string", 1),
        ("a b", "string", 1),
        ("b:", "string", 1),
        ('c":"', "array", 1),
    ]
    assert (
        to_sorted_rows(field_summary.select("field", "json_type", "records"))
        == expected
    )
