"""Check the assumption that `zsetEntries` duplicates `zSetEntries`, the field the jobs read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskweave.functions.documents import expand_struct_once, parse_json_object
from riskweave.functions.ordering import RECORD_ID
from riskweave.operators.records import with_value_text
from riskweave.schemas import TEXT, struct_of
from riskweave.sources.inputs import read_changes

_ELEMENTS_TYPE = ArrayType(struct_of(element=TEXT))
_BOTH_LISTS_SCHEMA = struct_of(zSetEntries=_ELEMENTS_TYPE, zsetEntries=_ELEMENTS_TYPE)
_RENAMED_LISTS_SCHEMA = struct_of(original=_ELEMENTS_TYPE, twin=_ELEMENTS_TYPE)


def find_entry_list_mismatches(changes: DataFrame) -> DataFrame:
    """Return records whose two lists have different elements, with the first mismatch index."""
    entry_lists = parse_json_object("value_text", _BOTH_LISTS_SCHEMA).cast(
        _RENAMED_LISTS_SCHEMA
    )
    original, duplicate = (
        F.coalesce(f"{name}.element", F.array()) for name in _RENAMED_LISTS_SCHEMA.names
    )
    element_matches = F.zip_with(
        original, duplicate, lambda left, right: left.eqNullSafe(right)
    )
    first_unequal = F.nullif(F.array_position(element_matches, False), F.lit(0)) - 1
    first_difference = F.least(
        first_unequal.cast("int"), F.size(original), F.size(duplicate)
    )
    return (
        with_value_text(changes)
        .select(*RECORD_ID, expand_struct_once(entry_lists))
        .filter(original != duplicate)
        .select(
            *RECORD_ID,
            F.size(original).alias("entries"),
            F.size(duplicate).alias("twin_entries"),
            first_difference.alias("first_difference"),
        )
    )


def redundant_entries_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change records whose two entry lists do not match."""
    return find_entry_list_mismatches(read_changes(spark, data_dir))
