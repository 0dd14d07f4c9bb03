"""Compare the decoders with their Python equivalents on exhaustive small input mutations.

All values are synthetic and intentionally corrupted.
"""

import base64
import itertools
import json
import re
from contextlib import suppress
from datetime import datetime

from riskweave.functions.documents import is_json_object, parse_json_object
from riskweave.functions.text import base64_text, utf8_text
from riskweave.functions.times import strict_instant
from riskweave.schemas import ENVELOPE_SCHEMA
from tests.compare import evaluate


def sequences(alphabet, max_length):
    for length in range(max_length + 1):
        yield from itertools.product(alphabet, repeat=length)


def single_edits(text, characters):
    """Return the text with every single-character deletion, substitution or insertion."""
    edits = itertools.product(range(len(text)), ["", *characters], (0, 1))
    return sorted(
        {
            text[:pos] + char + text[pos + num_deleted :]
            for pos, char, num_deleted in edits
        }
    )


def test_utf8_decoding_matches_python_for_short_byte_sequences(spark):
    values = [
        bytes(seq) for seq in sequences(b"a\x80\x90\xa0\xc0\xc3\xe0\xed\xf0\xf4\xff", 4)
    ]
    expected = [value.decode(errors="replace") for value in values]
    assert evaluate(spark, utf8_text, values, "binary") == expected


def test_base64_decoding_requires_valid_or_absent_padding(spark):
    def reference_decode(text):
        stripped = "".join(text.split())
        if re.fullmatch(r"([Y/]{4})*([Y/]{2}(==)?|[Y/]{3}=?)?", stripped):
            return base64.b64decode(stripped + "==").decode(errors="replace")
        return None

    values = [
        "".join(seq) for seq in (*sequences("Y/= \n-é", 5), *sequences("Y=\t", 8))
    ]
    assert evaluate(spark, base64_text, values) == [
        reference_decode(value) for value in values
    ]


def test_corrupted_timestamp_is_null_unless_still_valid(spark):
    def reference_parse(text):
        if re.fullmatch(
            r"\d{4}-\d\d-\d\dT(\d\d:){2}\d\d(\.\d{1,6})?(Z|[+-]\d\d:[0-5]\d)", text
        ):
            with suppress(ValueError):
                return datetime.fromisoformat(text)
        return None

    values = [
        *single_edits("2024-02-29T23:50:09.123456Z", "0346-:TZ .+"),
        *single_edits("1999-12-31T04:00:00-03:30", "0346-:TZ .+"),
    ]
    assert evaluate(spark, strict_instant, values) == [
        reference_parse(value) for value in values
    ]


def test_corrupted_json_yields_fields_only_if_still_valid(spark):
    def reference_parse(text):
        # Like Spark, ignore trailing content after a complete object.
        with suppress(ValueError):
            parsed, _ = json.JSONDecoder().raw_decode(text.lstrip())
            return parsed if isinstance(parsed, dict) else None

    valid_json = '{"key":"YQ==","zSetEntries":[{"element":"YQ==","score":0.5},null],"other":[{"a":1}]}'
    values = single_edits(valid_json, '"{}[],:x1\\\n')
    documents = [reference_parse(value) for value in values]

    assert evaluate(spark, is_json_object, values) == [
        doc is not None for doc in documents
    ]
    keys = evaluate(
        spark, lambda _: parse_json_object("value", ENVELOPE_SCHEMA)["key"], values
    )
    assert keys == [(doc or {}).get("key") for doc in documents]
