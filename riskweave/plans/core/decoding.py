"""Run each decoding step separately to find where a producer's records fail to decode."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.text import base64_text
from riskweave.operators.changes import (
    customer_records,
    parse_envelopes,
    first_element,
    profiles,
)
from riskweave.operators.records import decode_records
from riskweave.operators.risk import risk_values
from riskweave.operators.views import create_change_views
from riskweave.schemas import CUSTOMER_SCHEMA, ELEMENTS_ONLY_SCHEMA, RISK_SCHEMA
from riskweave.sources.inputs import read_changes, read_risk_events

BIRTH_YEARS_SQL = """
    SELECT email, substring_index(birthDay, '-', 1) AS birthYear
    FROM customer_records
    WHERE email IS NOT NULL AND birthDay IS NOT NULL
"""


def record_decode_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and value of each change record as UTF-8."""
    return decode_records(read_changes(spark, data_dir)).select("key", "value")


def record_decode_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and value of each risk record as UTF-8."""
    return decode_records(read_risk_events(spark, data_dir)).select("key", "value")


def envelope_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each envelope's fields, its entry count and the score of its first entry."""
    return parse_envelopes(read_changes(spark, data_dir)).select(
        "key",
        "exitType",
        "existType",
        "ch",
        "incr",
        F.array_size("zSetEntries").alias("n_entries"),
        F.get("zSetEntries", 0)["score"].alias("entry_score"),
    )


def first_entry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the base64-encoded element from each envelope's first entry."""
    parsed = parse_envelopes(read_changes(spark, data_dir), ELEMENTS_ONLY_SCHEMA)
    return parsed.select(first_element().alias("encodedCustomer"))


def payload_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the element of each envelope's first entry from base64 to text."""
    encoded = first_entry(spark, data_dir)
    return encoded.select(base64_text(F.col("encodedCustomer")).alias("customer"))


def customer_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the customer fields of each change record, returning nulls if it has no customer."""
    return customer_records(read_changes(spark, data_dir)).select(
        *CUSTOMER_SCHEMA.names
    )


def customer_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email and birth date of each customer write that has both."""
    return profiles(read_changes(spark, data_dir)).select("email", "birthDay")


def customer_birth_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the email and birth year of each customer write."""
    return profiles(read_changes(spark, data_dir)).select("email", "birthYear")


def sql_view_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the SQL temp views for the email and birth year of each customer write."""
    create_change_views(read_changes(spark, data_dir))
    return spark.sql(BIRTH_YEARS_SQL)


def risk_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fields of each risk record."""
    return risk_values(read_risk_events(spark, data_dir)).select(*RISK_SCHEMA.names)


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and score of each risk record."""
    return risk_parse(spark, data_dir).select("customer", "score")
