"""Parse the change log into sorted-set commands, including all their entries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.documents import expand_struct_once, parse_json_object
from riskweave.functions.ordering import RECORD_ORDER
from riskweave.functions.text import base64_text
from riskweave.operators.records import with_value_text
from riskweave.schemas import SET_COMMAND_SCHEMA

# SET_COMMAND_SCHEMA with fields renamed to be unambiguous in Spark's case-insensitive resolution.
_DISAMBIGUATED_SCHEMA = """struct<
    key: string, existType: string, incr: boolean, capital_incr: boolean,
    entries: array<struct<element: string, score: double, capital_score: double>>,
    members: array<string>
>"""


def parse_set_commands(records: DataFrame) -> DataFrame:
    """Parse each record into `set_name`, `existType`, `increments`, `entries`, removed `members`."""
    command = parse_json_object(
        "value_text", SET_COMMAND_SCHEMA, allowNonNumericNumbers="false"
    )
    parsed = with_value_text(records).select(
        *RECORD_ORDER, expand_struct_once(command.cast(_DISAMBIGUATED_SCHEMA))
    )
    return parsed.select(
        *RECORD_ORDER,
        base64_text(F.col("key")).alias("set_name"),
        "existType",
        F.coalesce(F.col("incr") | F.col("capital_incr"), F.lit(False)).alias(
            "increments"
        ),
        "entries",
        "members",
    )


def entry_score(entry: Column) -> Column:
    """Return a command entry's score, accepting either capitalization of the field name."""
    return F.coalesce(entry["score"], entry["capital_score"])


def key_family(store_key: Column) -> Column:
    """Return a store key's prefix before the first colon, e.g. `visit` for `visit:17`."""
    return F.substring_index(store_key, ":", 1)
