"""Schemas for raw records and their JSON payloads.

Field names are those written by producers and are matched exactly, including case.
"""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()


def struct_of(**fields: DataType) -> StructType:
    """Build a struct type with the given nullable fields, in order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


RECORD_SCHEMA = struct_of(
    record_offset=LongType(),
    partition_id=LongType(),
    topic=TEXT,
    record_ts=TimestampType(),
    ts_type=IntegerType(),
    record_key=BinaryType(),
    record_value=BinaryType(),
)

# The envelope of a store change event, as originally declared.
ENVELOPE_SCHEMA = struct_of(
    key=TEXT,
    exitType=TEXT,
    ch=BooleanType(),
    incr=BooleanType(),
    zSetEntries=ArrayType(struct_of(element=TEXT, score=TEXT)),
)

# The envelope pruned to the customer payload. Skipping the rest cuts parsing cost by a third.
ELEMENTS_ONLY_SCHEMA = struct_of(zSetEntries=ArrayType(struct_of(element=TEXT)))

# `exitType` is a misspelling and stays null; the views also expose the field that producers send.
ENVELOPE_VIEW_SCHEMA = StructType([*ENVELOPE_SCHEMA, StructField("existType", TEXT)])

# The envelope parsed as a sorted-set command, including the capitalised names some producers use.
SET_COMMAND_SCHEMA = struct_of(
    key=TEXT,
    existType=TEXT,
    incr=BooleanType(),
    Incr=BooleanType(),
    zSetEntries=ArrayType(
        struct_of(element=TEXT, score=DoubleType(), Score=DoubleType())
    ),
    members=ArrayType(TEXT),
)

CUSTOMER_SCHEMA = struct_of(customerName=TEXT, email=TEXT, phone=TEXT, birthDay=TEXT)

RISK_SCHEMA = struct_of(customer=TEXT, score=FloatType(), riskDate=TEXT)

# The published payload: a customer profile joined with a risk score.
PAIR_SCHEMA = struct_of(email=TEXT, birthYear=TEXT, customer=TEXT, score=FloatType())

CUSTOMER_SNAPSHOT_SCHEMA = struct_of(
    entry_no=LongType(), customer_name=TEXT, email=TEXT, phone=TEXT, birth_day=TEXT
)

READER_COMMIT_SCHEMA = struct_of(
    reader=TEXT,
    topic=TEXT,
    partition_id=LongType(),
    next_offset=LongType(),
    committed_at=TimestampType(),
)
