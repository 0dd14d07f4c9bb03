"""Query plan tests that catch performance regressions from code changes or upgrades."""

import re
from contextlib import redirect_stdout
from datetime import date
from io import StringIO

import pytest
from pyspark.sql import functions as F

from riskweave.operators.lookups import join_lookup
from riskweave.plans.core.decoding import (
    customer_birth_year,
    risk_scores,
    sql_view_customers,
)
from riskweave.plans.core.join import customer_risk_join, sink_records
from riskweave.plans.graph.bands import approx_score_quantiles
from riskweave.plans.graph.top_customers import top_risk_per_birth_year
from riskweave.plans.joins.folded import join_on_folded_email
from riskweave.plans.scores.rolling import customer_rolling_risk
from riskweave.plans.topics.offset_gaps import topic_offset_gaps
from riskweave.sources.inputs import Topics
from riskweave.streaming.topics.archive import ArchiveJob
from tests.compare import to_sorted_rows


def get_query_plan(df):
    with redirect_stdout(StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


def get_scanned_columns(df):
    schemas = re.findall(r"ReadSchema: struct<(.*)>", get_query_plan(df))
    return {name for schema in schemas for name in re.findall(r"(\w+):", schema)}


@pytest.mark.parametrize(
    ("query", "documents"),
    [
        (customer_birth_year, 2),
        (sql_view_customers, 2),
        (risk_scores, 1),
        (customer_rolling_risk, 1),
        (sink_records, 1),
    ],
)
def test_json_is_parsed_once_unless_malformed(spark, odd_dir, query, documents):
    plan = get_query_plan(query(spark, odd_dir))
    lambda_bodies = re.findall(
        r"array\(transform\(array\(from_json.*?lambdafunction\((.*)", plan
    )
    assert len(lambda_bodies) == documents
    assert all(
        re.match(r"CASE WHEN \(?isnotnull\(.*?flawed_text", body)
        for body in lambda_bodies
    )
    assert plan.count("from_json") == documents + "".join(lambda_bodies).count(
        "from_json"
    )


@pytest.mark.parametrize("query", [customer_birth_year, risk_scores])
def test_decoding_does_not_shuffle(spark, odd_dir, query):
    assert "Exchange" not in get_query_plan(query(spark, odd_dir))


def test_scans_prune_unused_columns(spark, odd_dir):
    assert get_scanned_columns(customer_birth_year(spark, odd_dir)) == {"record_value"}
    profile_columns = {"email", "birthYear"}
    assert get_scanned_columns(customer_risk_join(spark, odd_dir)) == {
        "record_value",
        *profile_columns,
    }
    metadata_columns = {"partition_id", "record_offset", "record_ts"}
    assert get_scanned_columns(topic_offset_gaps(spark, odd_dir)) == metadata_columns


def test_day_filter_uses_partition_pruning_or_predicate_pushdown(spark, odd_dir):
    archive_job = ArchiveJob.on_tables(spark, odd_dir)
    archive_job.run(until_done=True)
    topic_df = archive_job.topics.risk.sent_on(spark, date(2024, 3, 8))
    archive_df = Topics.in_archive(archive_job.sink.path).risk.sent_on(
        spark, date(2024, 3, 8)
    )

    assert to_sorted_rows(archive_df) == to_sorted_rows(topic_df) != []
    assert re.search(
        r"PartitionFilters: .*record_day#\d+ = 2024-03-08", get_query_plan(archive_df)
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(record_ts.*LessThan",
        get_query_plan(topic_df),
    )


@pytest.mark.parametrize(
    ("limit", "join"), [("2m", "BroadcastHashJoin"), ("1m", "SortMergeJoin")]
)
def test_lookup_broadcast_depends_on_in_memory_size(spark, configure, limit, join):
    configure({"spark.sql.autoBroadcastJoinThreshold": limit})
    # 1.5 MB in memory, but negligible once compressed.
    lookup_df = spark.range(1500).withColumn("text", F.repeat(F.lit("a"), 1000))
    assert join in get_query_plan(join_lookup(spark.range(10), lookup_df, "id"))


@pytest.mark.parametrize("query", [join_on_folded_email, approx_score_quantiles])
def test_large_lookup_uses_shuffled_hash_join(spark, configure, odd_dir, query):
    broadcast_row_count = query(spark, odd_dir).count()
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    df = query(spark, odd_dir)
    assert "ShuffledHashJoin" in get_query_plan(
        df
    ) and "SortMergeJoin" not in get_query_plan(df)
    assert df.count() == broadcast_row_count > 0


def test_lookup_uses_sort_merge_join_when_partitions_are_too_large_to_hash(
    spark, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("riskweave.operators.lookups._HASHED_BYTES", 100)
    joined_df = join_lookup(spark.range(10), spark.range(1500), "id", unique=True)
    assert "SortMergeJoin" in get_query_plan(joined_df)


def test_top_customers_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert "row_number(), 10, Partial" in get_query_plan(
        top_risk_per_birth_year(spark, odd_dir)
    )
