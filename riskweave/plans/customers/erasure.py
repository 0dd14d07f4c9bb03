"""Erase customers deleted from the store from all other retained tables.

A string references an email if it equals that email or is a JSON object with that email in its
`email` or `customer` field. A row contains the emails referenced by its text columns; a change
record also contains those referenced by the base64 values in its envelope. Matching base64 values
are set to null, preserving the record's other customers. Rows that contain an erased email in any
other way are dropped, and all remaining rows are copied byte for byte.

Few rows contain an erased email, so Bloom filters select candidate rows, and only those are
parsed, digested and compared exactly. The remaining rows are never shuffled.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from riskweave.functions.documents import (
    JSON_STRING,
    expand_struct_once,
    evaluate_once,
    parse_json_object,
)
from riskweave.functions.ordering import RECORD_ORDER, record_position
from riskweave.functions.text import base64_text, utf8_text
from riskweave.operators.changes import (
    PROFILE_FIELDS,
    parse_envelopes,
    profiles,
    snapshot_profiles,
    with_customer,
)
from riskweave.operators.lookups import broadcast_if_small, with_shuffle_hint
from riskweave.operators.membership import BloomPrefilter
from riskweave.operators.records import with_value_text
from riskweave.schemas import TEXT, struct_of
from riskweave.sources.inputs import (
    CHANGES,
    PUBLISHED,
    RISK_EVENTS,
    read_changes,
    read_snapshot,
    table_path,
)
from riskweave.storage.scratch import materialize, scratch_folder

# Maps each table to its count column in the erasure receipt and its text columns.
_RECORD_TEXT_COLUMNS = ("record_key", "record_value")
TABLES = {
    CHANGES: ("change_rows", _RECORD_TEXT_COLUMNS),
    RISK_EVENTS: ("risk_rows", _RECORD_TEXT_COLUMNS),
    PUBLISHED: ("published_rows", _RECORD_TEXT_COLUMNS),
    "customer_snapshot": ("snapshot_rows", ("email",)),
    "risk_archive": ("archive_rows", ("line_text",)),
}

_IDENTIFIER_SCHEMA = struct_of(email=TEXT, customer=TEXT)
_ENTRIES = ArrayType(struct_of(element=TEXT))
_MEMBERS = ArrayType(TEXT)
_ENCODED_SCHEMA = struct_of(
    value=TEXT, members=_MEMBERS, zSetEntries=_ENTRIES, zsetEntries=_ENTRIES
)
_DISAMBIGUATED_SCHEMA = struct_of(
    value=TEXT, members=_MEMBERS, entries=_ENTRIES, twins=_ENTRIES
)
# Matches a field name with its colon, a string value, or the text between them.
_JSON_TOKEN = rf'{JSON_STRING}(?:\s*:)?|[^"]+|"'


def removed_customers(changes: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Return each `email` whose latest document (from the log, else the snapshot) was then removed."""
    document = F.struct(*PROFILE_FIELDS).alias("document")
    log_docs = profiles(changes).select(
        "email", record_position().alias("written"), document
    )
    snapshot_docs = snapshot_profiles(snapshot).select("email", document)
    latest_docs = (
        log_docs.unionByName(snapshot_docs, allowMissingColumns=True)
        .groupBy("email")
        .agg(F.max(F.struct("written", "document")).alias("version"))
        .select("email", "version.*")
    )
    # The field name either appears literally or contains a Unicode escape.
    text = F.col("record_value").cast("string")
    removal_candidates = changes.filter(text.contains("members") | text.contains("\\u"))
    members = parse_envelopes(removal_candidates, struct_of(members=_MEMBERS))
    members = members.select(*RECORD_ORDER, F.explode("members").alias("member"))
    removals = with_customer(members, F.col("member")).groupBy("email", document)
    removals = removals.agg(F.max(record_position()).alias("removed"))
    matched = latest_docs.join(with_shuffle_hint(removals), ["email", "document"])
    return matched.filter(
        "email != '' AND (written IS NULL OR removed > written)"
    ).select("email")


def erase(tables: Mapping[str, DataFrame], emails: DataFrame, folder: str) -> DataFrame:
    """Copy the `TABLES` to a new folder with `emails` erased, verify them, and return receipts.

    Each receipt gives the number of rows per table that contained the email.
    """
    emails = materialize(emails)
    prefilter = BloomPrefilter(emails, "email")
    email_lookup = broadcast_if_small(emails)

    def find_matches(table_name: str, df: DataFrame) -> DataFrame:
        return _find_email_mentions(table_name, df, prefilter).join(
            email_lookup, "email", "semi"
        )

    receipts, copies = emails, {}
    for table_name, df in tables.items():
        matches = find_matches(table_name, df)
        # A row emits each of its mentions once, so the count is the number of identical rows.
        match_counts = materialize(matches.groupBy(*matches.columns).count())
        digest_counts = match_counts.groupBy("digest", "email").agg(
            F.max("count").alias("rows")
        )
        counts = digest_counts.groupBy("email").agg(
            F.sum("rows").alias(TABLES[table_name][0])
        )
        receipts = receipts.join(with_shuffle_hint(counts), "email", "left")
        path = table_path(folder, table_name)
        _erase_from_table(table_name, df, match_counts).write.parquet(path)
        copies[table_name] = emails.sparkSession.read.schema(df.schema).parquet(path)
    remaining_matches = reduce(
        DataFrame.union, (find_matches(*item) for item in copies.items())
    )
    # Unlike `isEmpty`, `count` scans all files in parallel.
    if remaining_matches.count():
        raise RuntimeError(f"The copies in {folder} still hold erased customers")
    return receipts.fillna(0)


def erase_removed_customers(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Copy the tables without customers deleted from the store and return a receipt per customer."""
    emails = removed_customers(
        read_changes(spark, data_dir), read_snapshot(spark, data_dir)
    )
    tables = {name: spark.read.parquet(table_path(data_dir, name)) for name in TABLES}
    return erase(tables, emails, folder or scratch_folder(spark, "erased"))


def _digest(text_cols: tuple[str, ...]) -> Column:
    """Hash the text columns into a `digest`. Rows with equal text must be handled identically."""
    hashes = (
        F.coalesce(F.sha2(F.col(name).cast("binary"), 256), F.lit(""))
        for name in text_cols
    )
    return F.unhex(F.sha2(F.concat_ws(",", *hashes), 256)).alias("digest")


def _find_email_mentions(
    table_name: str, df: DataFrame, prefilter: BloomPrefilter
) -> DataFrame:
    """Return each referenced `email` that passes the prefilter, with its row's `hash` and `digest`.

    `place` is the position of the referencing string, and `encoded` is its value if it is base64.
    """
    _, text_cols = TABLES[table_name]
    hash_cols = [F.xxhash64(*text_cols).alias("hash"), _digest(text_cols)]
    plain_texts = F.posexplode(F.array(*(utf8_text(F.col(name)) for name in text_cols)))
    mentions = _explode_emails(
        df.select(*text_cols, plain_texts.alias("place", "text")), prefilter
    )
    mentions = mentions.select(
        *hash_cols, "place", F.lit(None).cast("string").alias("encoded"), "named"
    )
    if table_name == CHANGES:
        parsed = parse_json_object("value_text", _ENCODED_SCHEMA).cast(
            _DISAMBIGUATED_SCHEMA
        )
        arrays = F.array(
            F.array("value"), "members", "entries.element", "twins.element"
        )
        items = F.posexplode(F.array_distinct(F.flatten(F.array_compact(arrays))))
        # Compute the digest before exploding to avoid copying a large envelope for every item.
        encoded = with_value_text(df).select(*hash_cols, expand_struct_once(parsed))
        encoded = encoded.select("hash", "digest", items.alias("place", "encoded"))
        decoded = encoded.select(
            "*", evaluate_once(base64_text(F.col("encoded"))).alias("text")
        )
        mentions = mentions.union(
            _explode_emails(decoded, prefilter).select(*mentions.columns)
        )
    return mentions.withColumnRenamed("named", "email")


def _explode_emails(df: DataFrame, prefilter: BloomPrefilter) -> DataFrame:
    """Return one row per email in `text` that passes the prefilter, with the email in `named`."""
    fields = expand_struct_once(parse_json_object("text", _IDENTIFIER_SCHEMA)).alias(
        "as_email", "as_customer"
    )
    email = F.explode(F.array_distinct(F.array("text", "as_email", "as_customer")))
    mentions = (
        _prefilter_texts(df, prefilter).select("*", fields).withColumn("named", email)
    )
    return prefilter.marked(mentions, F.col("named")).filter("passes")


def _prefilter_texts(df: DataFrame, prefilter: BloomPrefilter) -> DataFrame:
    """Drop rows whose `text` clearly references no email that passes the prefilter.

    In a document without escapes or single quotes, field names and strings appear literally. If
    a name then occurs once and is followed by a string, the field has either that value or none.
    """
    text, suffix = F.col("text"), F.col("rest")
    flagged = prefilter.marked(df, text)
    is_candidate = F.col("passes") | text.contains("\\") | text.contains("'")
    flagged = flagged.withColumn("may_name", is_candidate)
    for json_key in (f'"{field}"' for field in _IDENTIFIER_SCHEMA.names):
        after_key = F.when(
            text.contains(json_key), F.substring_index(text, json_key, -1)
        )
        next_string = F.substring_index(F.substring_index(suffix, '"', 2), '"', -1)
        is_string = F.trim(F.substring_index(suffix, '"', 1)) == ":"
        occurs_once = F.substring_index(text, json_key, 2) == text
        is_ambiguous = suffix.isNotNull() & ~(is_string & occurs_once)
        flagged = prefilter.marked(
            flagged.drop("passes").withColumn("rest", after_key), next_string
        )
        flagged = flagged.withColumn(
            "may_name", F.expr("may_name OR passes") | is_ambiguous
        )
    return flagged.filter("may_name").select(*df.columns)


def _erase_from_table(table_name: str, df: DataFrame, matches: DataFrame) -> DataFrame:
    _, text_cols = TABLES[table_name]
    row_matches = materialize(
        matches.groupBy("hash", "digest").agg(
            F.max(F.isnull("encoded")).alias("in_plain"),
            F.collect_set("encoded").alias("doomed"),
        )
    )
    flagged = BloomPrefilter(row_matches, "hash").marked(
        df, F.xxhash64(*text_cols), "_suspect"
    )
    candidates = flagged.filter("_suspect").select("*", _digest(text_cols))
    retained = candidates.join(
        broadcast_if_small(row_matches.drop("hash")), "digest", "left"
    )
    retained = retained.filter("in_plain IS NOT TRUE")
    if table_name == CHANGES:
        value = F.col("record_value")
        redacted = _redact_json_values(value, F.col("doomed"))
        retained = retained.withColumn(
            "record_value", F.when(F.isnull("doomed"), value).otherwise(redacted)
        )
    return (
        flagged.filter("NOT _suspect")
        .drop("_suspect")
        .union(retained.select(*df.columns))
    )


def _redact_json_values(document: Column, targets: Column) -> Column:
    """Replace JSON string values found in `targets` with null, leaving all other bytes unchanged."""

    def redact_token(token: Column) -> Column:
        value = F.get(F.from_json(F.concat(F.lit("["), token, F.lit("]")), _MEMBERS), 0)
        return F.when(
            token.endswith('"') & F.array_contains(targets, value), "null"
        ).otherwise(token)

    # Latin-1 maps every byte to a character, so invalid UTF-8 bytes round-trip unchanged.
    tokens = F.regexp_extract_all(
        F.decode(document, "ISO-8859-1"), F.lit(_JSON_TOKEN), 0
    )
    return F.encode(F.array_join(F.transform(tokens, redact_token), ""), "ISO-8859-1")
