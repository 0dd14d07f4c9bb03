"""Column expressions for parsing JSON documents."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FloatType,
    StringType,
    StructField,
    StructType,
)

CORRUPT_RECORD_COLUMN = "flawed_text"
STRING_MARKER = " "
JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

_CORRUPT_RECORD_FIELD = StructField(CORRUPT_RECORD_COLUMN, StringType())
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
# From the last match, capture everything up to the next string value (keys too), then that value.
_NEXT_STRING_VALUE = rf'\G((?:[^"]++|{JSON_STRING}(?=\s*:))*+")({JSON_STRING[1:]})'
_NUMBER = r"\A-?\d"
# A 32-bit float is a JSON number or one of these three strings.
_FLOAT = rf"{_NUMBER}|\A{STRING_MARKER}(?:NaN|Infinity|-Infinity)\z"


def evaluate_once(expression: Column) -> Column:
    """Wrap an expression so it is evaluated once per row, regardless of downstream use.

    Catalyst inlines a projected expression into every filter on it, so a parsed document with
    three predicates is parsed four times. A generator blocks this predicate pushdown.
    """
    return F.explode(F.array(expression))


def expand_struct_once(struct: Column) -> Column:
    """Like `evaluate_once`, but with one column per field. A null struct yields a row of nulls."""
    return F.inline(F.array(struct))


def parse_json_object(text: str, schema: StructType, **options: str) -> Column:
    """Parse the column named by `text` using `schema`, returning null if it is not a JSON object.

    A type mismatch nulls only that field or array element, and duplicate keys use the last value.
    `from_json` handles valid records correctly. For corrupt records it drops a whole array over
    one bad element, keeps an earlier duplicate if the last is invalid, and returns the fields
    before a syntax error. It also accepts extra spellings of infinity. These rare records are
    reparsed one value at a time.
    """
    raw = F.col(text)
    # Pre-filter: the parser is several times slower to reject plain text than to parse an object.
    candidate_json = F.when(raw.contains("}"), raw)
    parsed = F.from_json(
        candidate_json,
        StructType([*schema, _CORRUPT_RECORD_FIELD]),
        _CORRUPT_RECORD_OPTIONS | options,
    )
    float_fields = [field.name for field in schema if field.dataType == FloatType()]

    def reparse_if_needed(fields: Column) -> Column:
        needs_reparse = fields[CORRUPT_RECORD_COLUMN].isNotNull()
        for name in float_fields:
            needs_reparse |= F.abs(fields[name]) >= math.inf
        reparsed = F.when(
            is_json_object(raw), _parse_fields(raw, mark_strings(raw), schema)
        )
        return F.when(needs_reparse, reparsed).otherwise(
            fields.dropFields(CORRUPT_RECORD_COLUMN)
        )

    # Wrap in an array so the JSON is parsed once rather than once per field reference.
    return F.transform(F.array(parsed), reparse_if_needed)[0]


def _parse_fields(text: Column, marked: Column, schema: StructType) -> Column:
    """Read fields as strings and convert each separately, using `marked` to detect JSON types."""
    string_schema = StructType(
        [StructField(field.name, StringType()) for field in schema]
    )
    if string_schema == schema:
        return F.from_json(text, schema)
    # Access fields by position, since Spark cannot distinguish names that differ only in case.
    ordinal_schema = StructType(
        [StructField(str(i), StringType()) for i in range(len(schema))]
    )

    def convert_fields(raw_fields: Column, marked_fields: Column) -> Column:
        return F.struct(
            *(
                _parse_value(raw_fields[i], marked_fields[i], field.dataType).alias(
                    field.name
                )
                for i, field in zip(ordinal_schema.names, schema)
            )
        )

    arrays = (
        F.array(F.from_json(col, string_schema).cast(ordinal_schema))
        for col in (text, marked)
    )
    return F.zip_with(*arrays, convert_fields)[0]


def _parse_value(text: Column, marked: Column, data_type: DataType) -> Column:
    match data_type:
        case StringType():
            return text
        case BooleanType():
            return F.when(marked.isin("true", "false"), marked == "true")
        case StructType():
            return F.when(
                marked.startswith("{"), _parse_fields(text, marked, data_type)
            )
        case ArrayType(elementType=element_type):
            arrays = (
                F.from_json(col, ArrayType(StringType())) for col in (text, marked)
            )
            items = F.zip_with(
                *arrays,
                lambda item, marked_item: _parse_value(item, marked_item, element_type),
            )
            return F.when(marked.startswith("["), items)
    return F.when(
        marked.rlike(_FLOAT if data_type == FloatType() else _NUMBER),
        text.try_cast(data_type),
    )


def is_json_object(text: Column) -> Column:
    """Check whether the text is a well-formed JSON object. Never returns null."""
    # With no data fields in the schema, only a syntax error can make the record corrupt.
    parsed = F.from_json(
        text, StructType([_CORRUPT_RECORD_FIELD]), _CORRUPT_RECORD_OPTIONS
    )
    valid_result = F.struct(F.lit(None).cast("string").alias(CORRUPT_RECORD_COLUMN))
    return text.contains("}") & parsed.eqNullSafe(valid_result)


def parse_json_map(text: Column) -> Column:
    """Parse a JSON object's top-level fields into a string map, or null for a non-object."""
    return F.from_json(text, "map<string, string>")


def mark_strings(text: Column) -> Column:
    """Prefix every JSON string value with `STRING_MARKER`, leaving keys unchanged.

    Reading a value as a string yields `1.5` for both 1.5 and "1.5"; the marker distinguishes them.
    """
    return F.regexp_replace(text, _NEXT_STRING_VALUE, f"$1{STRING_MARKER}$2")


def json_type(marked: Column) -> Column:
    """Return the JSON type of a field read as a string from the output of `mark_strings`."""
    first_char = F.substring(marked, 1, 1)
    return (
        F.when(marked.isNull(), "null")
        .when(first_char == STRING_MARKER, "string")
        .when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char.isin("t", "f"), "boolean")
        .otherwise("number")
    )
