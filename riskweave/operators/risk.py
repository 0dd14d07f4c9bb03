"""Decode risk events in batch or streaming jobs. Malformed values become null."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskweave.functions.documents import (
    expand_struct_once,
    evaluate_once,
    parse_json_object,
)
from riskweave.functions.ordering import RECORD_ORDER
from riskweave.functions.scores import is_finite
from riskweave.functions.times import strict_instant
from riskweave.operators.records import with_value_text
from riskweave.schemas import RISK_SCHEMA


def parse_risk(df: DataFrame) -> DataFrame:
    """Add `customer`, `score` and `riskDate`, parsed from the JSON in `value_text`."""
    return df.select(
        "*", expand_struct_once(parse_json_object("value_text", RISK_SCHEMA))
    )


def risk_values(records: DataFrame) -> DataFrame:
    """Add `customer`, `score` and `riskDate` to every raw record."""
    return parse_risk(with_value_text(records))


def with_risk_ts(df: DataFrame) -> DataFrame:
    """Add `risk_ts`, the score's event time, which is null if `riskDate` is missing or invalid."""
    return df.select(
        "*", evaluate_once(strict_instant(F.col("riskDate"))).alias("risk_ts")
    )


def scores_with_customer(records: DataFrame) -> DataFrame:
    """Return records with a non-null customer, without validating the score or date."""
    with_customer = risk_values(records).filter(F.col("customer").isNotNull())
    return with_customer.select(*RECORD_ORDER, "customer", "score")


def is_valid_reading() -> Column:
    """Check that a parsed record has a customer, a finite score and a valid date."""
    return (
        F.col("customer").isNotNull()
        & is_finite(F.col("score"))
        & F.col("risk_ts").isNotNull()
    )


def readings(records: DataFrame) -> DataFrame:
    """Return the valid risk readings for use in statistics."""
    valid_readings = with_risk_ts(risk_values(records)).filter(is_valid_reading())
    return valid_readings.select(*RECORD_ORDER, "customer", "score", "risk_ts")
