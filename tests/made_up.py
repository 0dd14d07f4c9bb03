"""Test data builders. All customers, addresses and malformed values are synthetic."""

import base64
import json
import random
import uuid
from dataclasses import dataclass, field, fields
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskweave.schemas import (
    CUSTOMER_SNAPSHOT_SCHEMA,
    READER_COMMIT_SCHEMA,
    RECORD_SCHEMA,
    TEXT,
    struct_of,
)

START = datetime(2024, 3, 7, tzinfo=UTC)
TICK = timedelta(microseconds=1)

_TABLE_SCHEMAS = {
    "store_changes": RECORD_SCHEMA,
    "risk_events": RECORD_SCHEMA,
    "customer_snapshot": CUSTOMER_SNAPSHOT_SCHEMA,
    "risk_archive": struct_of(file_name=TEXT, line_text=TEXT),
    "reader_commits": READER_COMMIT_SCHEMA,
    "published_records": RECORD_SCHEMA,
}


class Record(NamedTuple):
    record_offset: int
    partition_id: int
    topic: str
    record_ts: datetime
    ts_type: int
    record_key: bytes | None
    record_value: bytes | None


@dataclass
class Tables:
    store_changes: list[Record] = field(default_factory=list)
    risk_events: list[Record] = field(default_factory=list)
    customer_snapshot: list[tuple] = field(default_factory=list)
    risk_archive: list[tuple] = field(default_factory=list)
    reader_commits: list[tuple] = field(default_factory=list)
    published_records: list[Record] = field(default_factory=list)

    def write(self, data_dir: Path) -> str:
        """Append the rows to the tables under `data_dir`, as one new Parquet file per table."""
        for table in fields(self):
            schema = to_arrow_schema(_TABLE_SCHEMAS[table.name])
            rows = [dict(zip(schema.names, row)) for row in getattr(self, table.name)]
            table_dir = data_dir / f"{table.name}.parquet"
            table_dir.mkdir(parents=True, exist_ok=True)
            pq.write_table(pa.Table.from_pylist(rows, schema), table_dir / ".draft")
            (table_dir / ".draft").rename(table_dir / f"{uuid.uuid4().hex}.parquet")
        return str(data_dir)

    def deliveries(self, num_batches: int, in_order: bool) -> list["Tables"]:
        """Split the two input topics into batches, either in record order or shuffled.

        Records with the same timestamp can be split across batches.
        """
        batches = [Tables() for _ in range(num_batches)]
        for topic in ("store_changes", "risk_events"):
            rows = sorted(
                getattr(self, topic), key=lambda row: (row.record_ts, *row[:2])
            )
            if not in_order:
                random.Random(0).shuffle(rows)
            for index, row in enumerate(rows):
                getattr(batches[index * num_batches // len(rows)], topic).append(row)
        return batches


def at(**delta_kwargs: float) -> datetime:
    return START + timedelta(**delta_kwargs)


def record(
    offset: int, value: Any, record_ts: datetime = START, partition: int = 0
) -> Record:
    return Record(offset, partition, "made up", record_ts, 0, None, _to_bytes(value))


def records(*values: Any) -> list[Record]:
    return [record(offset, value) for offset, value in enumerate(values)]


def encoded(value: Any) -> str:
    return base64.b64encode(_to_bytes(value)).decode()


def customer(
    email: Any, birth_day: Any = "1950-01-02", phone: Any = "1", name: Any = "N"
) -> dict:
    return {"customerName": name, "email": email, "phone": phone, "birthDay": birth_day}


def envelope(*elements: str | None, key: str = "customer_docs") -> dict:
    entries = [{"element": element, "score": 0.0} for element in elements]
    entry_fields = {"zSetEntries": entries, "zsetEntries": entries}
    return {"key": encoded(key), "existType": "NONE", **entry_fields}


def profile(email: Any, birth_day: Any = "1950-01-02", phone: Any = "1") -> dict:
    return envelope(encoded(customer(email, birth_day, phone)))


def removal(*members: Any, key: str = "customer_docs") -> dict:
    return {"key": encoded(key), "members": [encoded(member) for member in members]}


def risk(email: Any, score: Any = 1.0, taken: Any = START) -> dict:
    risk_date = taken.isoformat() if isinstance(taken, datetime) else taken
    return {"customer": email, "score": score, "riskDate": risk_date}


def pair(email: Any, score: Any, birth_year: Any = "1950") -> dict:
    return {"email": email, "birthYear": birth_year, "customer": email, "score": score}


def _to_bytes(value: Any) -> bytes | None:
    if isinstance(value, dict | list):
        value = json.dumps(value, ensure_ascii=False)
    return value.encode() if isinstance(value, str) else value


_EMAILS = [
    *["hot@x.test"] * 12,
    *("Hot@X.test", " hot@x.test\n", "zoë@x.test", "zoë@x.test", "ZOË@x.test"),
    *("", " ", 'q"\\:@x.test', "\U0001f600@x.test", "～@x.test", None, 7),
    *(f"user{number}@x.test" for number in range(14)),
]
_UNMATCHED_EMAILS = [
    "nobody@x.test",
    "second@x.test",
    "exported@x.test",
    "USER1@x.test\t",
]
_BIRTH_DAYS = [
    *["1950-01-02"] * 12,
    *(
        "1950-12-31",
        "1961-02-29",
        "1964-02-29",
        "1949-05-05",
        "0000-01-01",
        "2001",
        "01/03/2001",
    ),
    *("", "-5", " 1950-01-02", "1950\n", "١٩٥٠-01-01", 1977, None),
]
_PHONES = [None, "", "n/a", 5551, "555-1", *(f"55{number}0" for number in range(400))]
_SCORES = [
    None,
    "1.5",
    "NaN",
    "Infinity",
    "-Infinity",
    "+Infinity",
    True,
    [1],
    1e40,
    -0.0,
    1e-5,
    7,
]
_DATES = [
    *(
        None,
        "",
        1709537514327,
        "2024-03-07",
        "2024-04-31T00:00:00Z",
        "2024-03-07T24:00:00Z",
    ),
    *("2024-03-07T00:00:00", "2024-03-07T00:00:00.1234567Z", "2024-03-07T00:00:00Z\n"),
    *("1969-12-31T23:59:59.9995Z", "2030-01-01T00:00:00Z", "1500-03-01T00:00:00Z"),
]
_MALFORMED_VALUES = [
    *(None, b"", b" ", b"plain", b"{}", b"null", b"7"),
    *(b'{"key":"YQ==","zSet', b"\xff\xed\xa0{"),
]
_ELEMENTS = [
    None,
    "",
    "A",
    "_-8=",
    "eyJhIjoxfQ=",
    "ey!JhIjoxfQ==",
    "eyJlbWFpbCI6Ig==",
    "/w==",
]
_SET_NAMES = [
    "usage",
    "usage",
    "Usage",
    "wear:1",
    "wear:2",
    ":x",
    "a/b=é%:1",
    "f" * 300,
    "",
]


def make_edge_case_tables(seed: int = 0, size: int = 400) -> Tables:
    """Generate tables with few distinct customers and timestamps to force ties and boundary cases."""
    rng = random.Random(seed)
    tables = Tables(
        _random_topic_records(rng, size, lambda _: _random_change(rng)),
        _random_topic_records(
            rng, 2 * size, lambda record_ts: _random_risk(rng, record_ts)
        ),
    )
    for index in range(size // 10):
        email = rng.choice([*_EMAILS, *["exported@x.test"] * 4])
        document = _random_customer(rng) | {"email": email}
        string_values = (
            None if value is None else str(value) for value in document.values()
        )
        tables.customer_snapshot.append((index * 7 % size, *string_values))
    for _ in range(size // 2):
        value = _random_risk(rng, _random_timestamp(rng))
        line = json.dumps(
            rng.choice([value] * 9 + [[value]]), indent=rng.choice([None, None, 1])
        )
        tables.risk_archive.append(
            (rng.choice(["1", "01", "a", "a.jsonl", "b c.jsonl"]), line)
        )
    for _ in range(size // 10):
        reader = rng.choice(["enricher", "enricher", "auditor", "dashboard"])
        topic = rng.choice(["risk_events", "store_changes"])
        partition = rng.randrange(4)
        offset = rng.randrange(-20, size)
        commit_ts = at(days=rng.randrange(3))
        tables.reader_commits.append((reader, topic, partition, offset, commit_ts))
    tables.published_records = _random_topic_records(
        rng, size, lambda _: _random_pair(rng)
    )
    return tables


def _random_timestamp(rng: random.Random) -> datetime:
    return at(
        days=rng.choice([0, 1, 3, 7, 8, 10, 22, 30, 31, 45]),
        minutes=rng.choice([0, 0, 5, 10, 30, 60, 360]),
        microseconds=rng.choice([0, 0, 0, 1, -1]),
    )


def _random_topic_records(
    rng: random.Random, size: int, value_factory: Any
) -> list[Record]:
    offsets, rows = [10, 100, 65500], []
    for _ in range(size):
        partition = rng.randrange(3)
        record_ts = _random_timestamp(rng)
        random_value = rng.random()
        offsets[partition] += rng.choice(
            [1] * 20 + [2, 9, 70000 if partition == 2 else 1]
        )
        value = value_factory(record_ts)
        if random_value < 0.05:
            value = rng.choice([*_MALFORMED_VALUES, [value], _to_bytes(value)[:-1]])
        elif random_value < 0.1 and rows:
            value = rng.choice(rows).record_value
        key = rng.choice([None, b"", b"key", b"\xe2\x82"])
        rows.append(
            record(offsets[partition], value, record_ts, partition)._replace(
                record_key=key
            )
        )
    return rows


def _random_risk(rng: random.Random, record_ts: datetime) -> dict:
    score = rng.choice(_SCORES) if rng.random() < 0.15 else rng.randrange(-130, 130) / 2
    delay = rng.choice([0, 0, 0, 0, 5, 30, 60, 1440]) * timedelta(minutes=1)
    event_ts = record_ts - delay + rng.choice([0, 0, 0, 0, 1, -1]) * TICK
    event_ts = event_ts.astimezone(
        timezone(timedelta(minutes=rng.choice([0, 0, 330, -480])))
    )
    risk_date = rng.choice(_DATES) if rng.random() < 0.1 else event_ts
    extra_fields = (
        {"de:": {"score": "x"}, "Score": None, "": False} if rng.random() < 0.05 else {}
    )
    return extra_fields | risk(
        rng.choice(_EMAILS + _UNMATCHED_EMAILS), score, risk_date
    )


def _random_pair(rng: random.Random) -> dict:
    score = rng.choice(_SCORES) if rng.random() < 0.3 else rng.randrange(-130, 130) / 2
    return pair(
        rng.choice(_EMAILS), score, rng.choice(["1950", "1950", 1950, "", None])
    )


def _random_customer(rng: random.Random) -> dict:
    phone = rng.choice([None, None, "", rng.choice(_PHONES[:5]), rng.choice(_PHONES)])
    name = rng.choice(["N", "N", "N", "N", None, 'Å "x"\n' * 20])
    return customer(rng.choice(_EMAILS), rng.choice(_BIRTH_DAYS), phone, name)


def _random_change(rng: random.Random) -> dict:
    random_value = rng.random()
    document = _random_customer(rng)
    if random_value < 0.15:
        return removal(
            document, *(customer(rng.choice(_EMAILS), phone=None) for _ in range(5))
        )
    if random_value < 0.4:
        return _random_command(rng)
    element = encoded(document)
    line_wrapped = base64.encodebytes(_to_bytes(document)).decode()
    invalid_utf8 = encoded(_to_bytes(document).replace(b'"N"', b'"\xe9\xed\xa0\x80"'))
    edge_cases = [
        element.rstrip("="),
        line_wrapped,
        invalid_utf8,
        rng.choice(_ELEMENTS),
    ]
    extra_elements = rng.choice(
        [[], [], [], [None], [encoded(customer("second@x.test"))]]
    )
    change = envelope(rng.choice([element] * 8 + edge_cases), *extra_elements)
    if rng.random() < 0.15:
        entries = change["zSetEntries"]
        change[rng.choice(["zSetEntries", "zsetEntries"])] = rng.choice(
            [None, [], "text", [None, *entries], [*entries, None], [*entries, {}]]
        )
    return change


def _random_command(rng: random.Random) -> dict:
    set_name = rng.choice(_SET_NAMES)
    entries = [
        {
            "element": rng.choice(
                [encoded("a"), encoded("a"), "Yg", encoded("b"), "!"]
            ),
            rng.choice(["score", "Score"]): rng.choice(
                [1, 2.5, -4.0, 16, "8", "NaN", None]
            ),
        }
        for _ in range(rng.randrange(6))
    ]
    command = {
        "key": rng.choice([encoded(set_name)] * 9 + [None, "not base64!"]),
        "existType": rng.choice(["NONE", "NX", "XX", "XX", None]),
        "ch": rng.choice([True, False, "true"]),
        rng.choice(["incr", "Incr"]): rng.choice([True, True, True, False, 1]),
        "zSetEntries": entries,
    }
    key_value_write = {"key": encoded(set_name), "value": rng.choice(["YQ==", 0, None])}
    return rng.choice(
        [*[command] * 6, command | removal("a", key=set_name), key_value_write]
    )
