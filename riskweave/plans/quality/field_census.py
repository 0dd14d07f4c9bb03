"""Detect schema drift by profiling observed JSON fields and types and flagging undeclared fields."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskweave.functions.documents import (
    parse_json_map,
    json_type,
    mark_strings,
    evaluate_once,
)
from riskweave.functions.text import base64_text
from riskweave.operators.changes import parse_envelopes
from riskweave.operators.records import with_value_text
from riskweave.schemas import (
    CUSTOMER_SCHEMA,
    ELEMENTS_ONLY_SCHEMA,
    ENVELOPE_SCHEMA,
    RISK_SCHEMA,
    TEXT,
    struct_of,
)
from riskweave.sources.inputs import read_changes, read_risk_events

DECLARED_SCHEMAS = {
    "envelope": ENVELOPE_SCHEMA,
    "entry": ENVELOPE_SCHEMA["zSetEntries"].dataType.elementType,
    "payload": CUSTOMER_SCHEMA,
    "risk": RISK_SCHEMA,
}


def summarize_json_fields(changes: DataFrame, risk_events: DataFrame) -> DataFrame:
    """Return counts and first/last seen times by document type, top-level field and JSON type."""
    risk_documents = with_value_text(risk_events).select(
        "record_ts", F.lit("risk").alias("document"), F.col("value_text").alias("text")
    )
    parsed = (
        _extract_change_documents(changes)
        .unionByName(risk_documents)
        .select(
            "record_ts",
            "document",
            evaluate_once(parse_json_map(mark_strings(F.col("text")))).alias("all"),
        )
    )
    # Most documents share a few schemas, so aggregate by schema before exploding the fields.
    observed_schemas = parsed.groupBy(
        "document",
        F.map_keys("all").alias("names"),
        F.transform(F.map_values("all"), json_type).alias("types"),
    ).agg(
        F.count("*").alias("records"),
        F.min("record_ts").alias("first_seen"),
        F.max("record_ts").alias("last_seen"),
    )
    return (
        _deduplicate_fields(observed_schemas)
        .groupBy("document", "field", "json_type")
        .agg(
            F.sum("records").alias("records"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("declared", _is_declared())
    )


def _deduplicate_fields(observed_schemas: DataFrame) -> DataFrame:
    """Return one row per schema and `field`, keeping the last `json_type` of a duplicate field."""

    def build_field_struct(name: Column, position: Column) -> Column:
        field_type = F.get("types", position)
        return F.struct(
            name.alias("field"), position.alias("place"), field_type.alias("json_type")
        )

    def is_last_occurrence(item: Column, index: Column) -> Column:
        return ~F.get("by_name", index + 1)["field"].eqNullSafe(item["field"])

    with_sorted_fields = observed_schemas.withColumn(
        "by_name", evaluate_once(F.sort_array(F.transform("names", build_field_struct)))
    )
    return with_sorted_fields.select(
        "*", F.inline(F.filter("by_name", is_last_occurrence))
    )


def _extract_change_documents(changes: DataFrame) -> DataFrame:
    """Extract each change record's envelope, first entry and payload as rows of JSON `text`."""
    # When read as text, a string containing JSON is indistinguishable from an object. Parse with
    # the declared schema first to tell them apart.
    with_first_entry = parse_envelopes(changes, ELEMENTS_ONLY_SCHEMA).withColumn(
        "first", F.get("zSetEntries", 0)
    )
    documents = parse_envelopes(
        with_first_entry.drop("zSetEntries"), struct_of(zSetEntries=ArrayType(TEXT))
    ).select(
        "record_ts",
        F.col("value_text").alias("envelope"),
        F.when(F.isnotnull("first"), F.get("zSetEntries", 0)).alias("entry"),
        base64_text(F.col("first.element")).alias("payload"),
    )
    return documents.unpivot(
        "record_ts", ["envelope", "entry", "payload"], "document", "text"
    )


def _is_declared() -> Column:
    conditions = (
        (F.col("document") == document) & F.col("field").isin(schema.names)
        for document, schema in DECLARED_SCHEMAS.items()
    )
    return reduce(lambda acc, condition: acc | condition, conditions)


def payload_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every JSON field and type in both topics, and whether its schema declares the field."""
    return summarize_json_fields(
        read_changes(spark, data_dir), read_risk_events(spark, data_dir)
    )
