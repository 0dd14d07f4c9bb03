"""Check that one invalid value does not affect others, using synthetic malformed envelopes."""

import json

import pytest

from riskweave.catalog import queries
from riskweave.functions.documents import parse_json_object
from riskweave.plans.core.decoding import customer_birth_year
from riskweave.plans.quality.field_census import payload_field_census
from riskweave.schemas import ENVELOPE_SCHEMA, SET_COMMAND_SCHEMA
from tests.compare import assert_matches_sql_definition, evaluate, to_sorted_rows
from tests.made_up import Tables, customer, encoded, records

ENTRY = {"element": encoded(customer("a")), "score": 1.0}
NOT_OBJECTS = [7, "x", "", json.dumps(ENTRY), [ENTRY], True]
MIXED_ENTRY_LISTS = [[ENTRY, item] for item in NOT_OBJECTS] + [
    [item, ENTRY] for item in NOT_OBJECTS
]
MIXED_ENTRY_ENVELOPES = [
    {"zSetEntries": entries, "key": encoded("set"), "ch": True}
    for entries in MIXED_ENTRY_LISTS
]
DUPLICATE_FIELD_ENVELOPES = [
    '{"ch":true,"ch":"x","incr":"x","incr":true}',
    '{"incr":true,"incr":"true","ch":false}',
    f'{{"zSetEntries":[{json.dumps(ENTRY)}],"zSetEntries":"[]"}}',
    f'{{"zSetEntries":"x","zSetEntries":[{json.dumps(ENTRY)}]}}',
]


def parse_json_values(spark, schema, values):
    json_strings = [
        value if isinstance(value, str) else json.dumps(value) for value in values
    ]
    return evaluate(spark, lambda _: parse_json_object("value", schema), json_strings)


def test_non_object_entry_is_null_without_affecting_other_values(spark, tmp_path):
    entry = ENTRY | {"score": "1.0"}
    parsed = parse_json_values(spark, ENVELOPE_SCHEMA, MIXED_ENTRY_ENVELOPES)
    assert [doc["zSetEntries"] for doc in parsed] == [[entry, None]] * 6 + [
        [None, entry]
    ] * 6
    assert all(doc["key"] == encoded("set") and doc["ch"] for doc in parsed)
    data_dir = Tables(records(*MIXED_ENTRY_ENVELOPES)).write(tmp_path)
    assert to_sorted_rows(customer_birth_year(spark, data_dir)) == [("a", "1950")] * 6


def test_duplicate_field_uses_last_value_even_if_invalid(spark):
    parsed = parse_json_values(spark, ENVELOPE_SCHEMA, DUPLICATE_FIELD_ENVELOPES)
    assert [(doc["ch"], doc["incr"], doc["zSetEntries"]) for doc in parsed] == [
        (None, True, None),
        (False, None, None),
        (None, None, None),
        (None, None, [ENTRY | {"score": "1.0"}]),
    ]
    commands = [
        '{"members":["YQ=="],"members":7}',
        '{"members":7,"members":["YQ==",[1]]}',
    ]
    parsed = parse_json_values(spark, SET_COMMAND_SCHEMA, commands)
    assert [doc["members"] for doc in parsed] == [None, ["YQ==", "[1]"]]


def test_field_names_containing_json_delimiters_remain_distinct(spark, tmp_path):
    data_dir = Tables(
        risk_events=records('{"note: ":1,"note:":"x","a\\":\\"":2}')
    ).write(tmp_path)
    fields = to_sorted_rows(
        payload_field_census(spark, data_dir).select("field", "json_type")
    )
    assert fields == [('a":"', "number"), ("note:", "string"), ("note: ", "number")]


@pytest.mark.parametrize(
    "name",
    [
        "change_envelopes_view",
        "customer_records_view",
        "payload_field_census",
        "redundant_entries_audit",
        "sorted_set_replay",
        "stream_route_store_entries",
    ],
)
def test_envelope_queries_match_sql_definitions(side_by_side, tmp_path, name):
    @side_by_side
    def check(spark, name):
        query = queries()[name]
        data_dir = Tables(
            records(*MIXED_ENTRY_ENVELOPES, *DUPLICATE_FIELD_ENVELOPES)
        ).write(tmp_path / name)
        assert (
            assert_matches_sql_definition(query(spark, data_dir), query, data_dir) > 0
        )
