"""Decode the store's change log: envelope, first entry, base64 payload, customer.

Each step adds columns to the raw records and supports both batch and streaming DataFrames.
Malformed values become null, so a bad record cannot fail a job.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskweave.functions.documents import (
    expand_struct_once,
    evaluate_once,
    parse_json_object,
)
from riskweave.functions.ordering import RECORD_ORDER, newest
from riskweave.functions.text import base64_text, birth_year, parse_year
from riskweave.operators.records import with_value_text
from riskweave.schemas import (
    CUSTOMER_SCHEMA,
    ELEMENTS_ONLY_SCHEMA,
    ENVELOPE_VIEW_SCHEMA,
)

PROFILE_FIELDS = ("customerName", "phone", "birthDay")


def parse_envelopes(
    records: DataFrame, schema: StructType = ENVELOPE_VIEW_SCHEMA
) -> DataFrame:
    """Parse each record's JSON envelope and add its fields as columns."""
    return with_value_text(records).select(
        "*", expand_struct_once(parse_json_object("value_text", schema))
    )


def first_element() -> Column:
    """Return the base64-encoded element of the envelope's first entry, or null if there is none."""
    return F.get("zSetEntries", 0)["element"]


def with_customer(df: DataFrame, element: Column) -> DataFrame:
    """Decode `element` into a `customer` column and add the parsed customer fields."""
    decoded = df.select("*", evaluate_once(base64_text(element)).alias("customer"))
    return decoded.select(
        "*", expand_struct_once(parse_json_object("customer", CUSTOMER_SCHEMA))
    )


def customer_records(
    records: DataFrame, schema: StructType = ELEMENTS_ONLY_SCHEMA
) -> DataFrame:
    """Add the decoded payload of each record's first entry and its parsed customer fields."""
    return with_customer(parse_envelopes(records, schema), first_element())


def is_profile() -> Column:
    """Check that the required `email` and `birthDay` are non-null. Empty strings are accepted."""
    return F.col("email").isNotNull() & F.col("birthDay").isNotNull()


def profiles(records: DataFrame) -> DataFrame:
    """Return one row per customer write that has an email and a birthday.

    The log contains every change to the store, so this also filters out unrelated events.
    """
    return (
        customer_records(records)
        .filter(is_profile())
        .select(
            *RECORD_ORDER,
            "email",
            *PROFILE_FIELDS,
            birth_year(F.col("birthDay")).alias("birthYear"),
        )
    )


def latest_birth_years(records: DataFrame) -> DataFrame:
    """Return the `birthYear` from each `customer`'s latest profile, as a lookup for risk rows."""
    by_customer = profiles(records).groupBy(F.col("email").alias("customer"))
    return by_customer.agg(newest("birthYear")["birthYear"].alias("birthYear"))


def numeric_birth_years(records: DataFrame) -> DataFrame:
    """Return a numeric `birth_year` per `customer` whose latest profile has a four-digit year."""
    years = latest_birth_years(records)
    return years.select(
        "customer", parse_year(F.col("birthYear")).alias("birth_year")
    ).dropna()


def snapshot_profiles(snapshot: DataFrame) -> DataFrame:
    """Return the last row with a birthday for each email in the customer snapshot."""
    last_entry = F.max(F.struct("entry_no", *PROFILE_FIELDS)).alias("last")
    return (
        snapshot.filter(is_profile())
        .groupBy("email")
        .agg(last_entry)
        .select("email", "last.*")
    )
