"""Repair and republishing of risk records that are invalid only because of their formatting."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskweave.functions.documents import expand_struct_once, parse_json_object
from riskweave.functions.ordering import RECORD_ID
from riskweave.functions.times import MICROSECOND_TIMESTAMP_OPTIONS, strict_instant
from riskweave.operators.risk import is_valid_reading, risk_values, with_risk_ts
from riskweave.schemas import TEXT, struct_of
from riskweave.streaming.job import SinkJob

# The capitalised field names that some producers use, plus the score as a raw string.
_FIELD_VARIANTS_SCHEMA = struct_of(Customer=TEXT, Score=TEXT, RiskDate=TEXT, score=TEXT)
_RENAMED_VARIANTS_SCHEMA = struct_of(
    capital_customer=TEXT, capital_score=TEXT, capital_date=TEXT, score_text=TEXT
)


class RiskRepairs(SinkJob):
    """Repairs and appends each invalid record that can be fixed without guessing a value.

    Accepts capitalised field names, quoted scores, and dates given as epoch milliseconds or as
    MM/DD/YYYY hh:mm in UTC. `repaired` lists the fields that were fixed. `key` and `value` form
    a valid risk record, so the sink can be a topic that the other jobs consume.
    """

    def rows(self) -> DataFrame:
        repaired_df = repair_readings(self.topics.risk.stream(self.spark))
        payload = F.struct("customer", "score", F.col("risk_ts").alias("riskDate"))
        return repaired_df.withColumns(
            {
                "key": F.col("customer"),
                "value": F.to_json(payload, MICROSECOND_TIMESTAMP_OPTIONS),
            }
        )


def repair_readings(records_df: DataFrame) -> DataFrame:
    """Return the readings that lenient parsing recovers from records rejected by strict parsing."""
    parsed_df = with_risk_ts(risk_values(records_df))
    variants = parse_json_object("value_text", _FIELD_VARIANTS_SCHEMA).cast(
        _RENAMED_VARIANTS_SCHEMA
    )
    fallbacks = {
        "customer": F.col("capital_customer"),
        "score": _parse_number(F.coalesce("score_text", "capital_score")),
        "risk_ts": _parse_timestamp(F.coalesce("riskDate", "capital_date")),
    }
    missing_fields = (F.when(F.col(name).isNull(), name) for name in fallbacks)
    return (
        parsed_df.filter(~is_valid_reading().eqNullSafe(True))
        .select(*RECORD_ID, *fallbacks, "riskDate", expand_struct_once(variants))
        .select(
            *RECORD_ID,
            *(
                F.coalesce(name, fallback).alias(name)
                for name, fallback in fallbacks.items()
            ),
            F.concat_ws(",", *missing_fields).alias("repaired"),
        )
        .filter(is_valid_reading())
    )


def _parse_number(text: Column) -> Column:
    return F.when(
        text.rlike(r"\A-?\d+(\.\d+)?([eE][+-]?\d+)?\z"), text.try_cast("float")
    )


def _parse_timestamp(text: Column) -> Column:
    iso_text = F.regexp_replace(
        text, r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z", "$3-$1-$2T$4:00Z"
    )
    from_millis = F.when(
        text.rlike(r"\A\d{13}\z"), F.timestamp_millis(text.try_cast("long"))
    )
    return from_millis.otherwise(strict_instant(iso_text))


def stream_risk_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the risk events and return the readings recovered from malformed records."""
    return RiskRepairs.on_tables(spark, data_dir).catch_up().drop("key", "value")
