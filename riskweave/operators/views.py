"""Register the decoded topics as SQL temp views. Streaming inputs produce streaming views."""

from pyspark.sql import DataFrame

from riskweave.functions.ordering import RECORD_ID
from riskweave.operators.changes import customer_records, parse_envelopes
from riskweave.operators.lanes import Lanes
from riskweave.operators.risk import risk_values, with_risk_ts
from riskweave.schemas import CUSTOMER_SCHEMA, RISK_SCHEMA, ENVELOPE_VIEW_SCHEMA

_RECORD_COLUMNS = (*RECORD_ID, "record_ts")


def create_change_views(records: DataFrame, salt_buckets: Lanes | None = None) -> None:
    """Create `change_envelopes` and `customer_records`, each with one row per change record.

    For a stream-stream join, pass `salt_buckets` to add a `lanes` array of salts to customer rows.
    """
    envelope_rows = parse_envelopes(records).select(
        *_RECORD_COLUMNS, *ENVELOPE_VIEW_SCHEMA.names
    )
    envelope_rows.createOrReplaceTempView("change_envelopes")
    customer_rows = customer_records(records).select(
        *_RECORD_COLUMNS, "customer", *CUSTOMER_SCHEMA.names
    )
    if salt_buckets:
        customer_rows = customer_rows.withColumn("lanes", salt_buckets.of_profile())
    customer_rows.createOrReplaceTempView("customer_records")


def create_risk_view(records: DataFrame, salt_buckets: Lanes | None = None) -> None:
    """Create `customer_risk`, with one row per risk record and an optional `lanes` salt array."""
    risk_rows = with_risk_ts(risk_values(records)).select(
        *_RECORD_COLUMNS, *RISK_SCHEMA.names, "risk_ts"
    )
    if salt_buckets:
        risk_rows = risk_rows.withColumn("lanes", salt_buckets.of_score())
    risk_rows.createOrReplaceTempView("customer_risk")
