"""Check that estimates and samples stay within their error bounds of the exact results."""

import math
import statistics
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from riskweave.operators.membership import build_bloom_filter, with_membership
from riskweave.plans.graph.bands import QUANTILES, approx_score_quantiles
from riskweave.plans.graph.sample import graph_sample_by_birth_year
from riskweave.plans.joins.screening import approx_known_customer_filter
from riskweave.plans.scores.active_customers import (
    estimate_active_customers,
    approx_active_customers,
    build_daily_sketches,
)
from riskweave.sources.inputs import Topics
from riskweave.streaming.scores.hot_customers import (
    HotCustomerJob,
    approx_hot_customers,
)
from tests.compare import to_sorted_rows, select
from tests.made_up import Tables, at, make_edge_case_tables, record, risk

NON_NULL_CUSTOMERS_SQL = "FROM risk_values WHERE customer IS NOT NULL"
READINGS_WITH_PROFILES_SQL = "FROM readings JOIN newest_profiles ON email = customer"


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def test_active_customer_estimates_are_within_five_percent(spark, data_dir):
    customers_by_day = group_by_key(
        select(f"SELECT record_day, customer {NON_NULL_CUSTOMERS_SQL}", data_dir)
    )
    rows = to_sorted_rows(approx_active_customers(spark, data_dir))

    assert [row[:2] for row in rows] == [
        (day, len(names)) for day, names in sorted(customers_by_day.items())
    ]
    for day, _, *estimates in rows:
        weekly_customers = {
            name
            for lag in range(7)
            for name in customers_by_day.get(day - timedelta(lag), [])
        }
        for estimate, exact in zip(
            estimates, (len(set(customers_by_day[day])), len(weekly_customers))
        ):
            assert abs(estimate - exact) <= max(0.05 * exact, 2)


def test_daily_sketch_stays_small_and_accurate_at_high_cardinality(spark):
    scores = spark.range(600_000).select(
        (F.col("id") % 400_000).cast("string").alias("customer"),
        F.timestamp_seconds(F.expr("id DIV 300000 * 86400")).alias("record_ts"),
    )
    sketches = build_daily_sketches(scores)

    assert all(len(row.sketch) < 17_000 for row in sketches.collect())
    estimates = [row[2:] for row in to_sorted_rows(estimate_active_customers(sketches))]
    assert estimates == [
        pytest.approx((3e5, 3e5), rel=0.03),
        pytest.approx((3e5, 4e5), rel=0.03),
    ]


def test_stored_sketches_persist_after_source_records_expire(spark, tmp_path):
    scores = [record(n, risk(name), at(days=n // 2)) for n, name in enumerate("abbcd")]
    for name, retained in (("first", scores[:4]), ("later", scores[3:])):
        data_dir = Tables(risk_events=retained).write(tmp_path / name)
        rows = to_sorted_rows(
            approx_active_customers(spark, data_dir, str(tmp_path / "sketches"))
        )
    assert [row[1:] for row in rows] == [(2, 2, 2), (2, 2, 3), (1, 1, 4)]


def test_late_records_merge_into_daily_sketch_after_earlier_records_expire(
    spark, tmp_path
):
    scores = [record(n, risk(name)) for n, name in enumerate("abcde")]
    for name, retained in (
        ("first", scores[:3]),
        ("later", scores[3:]),
        ("again", scores[3:]),
    ):
        data_dir = Tables(risk_events=retained).write(tmp_path / name)
        rows = to_sorted_rows(
            approx_active_customers(spark, data_dir, str(tmp_path / "sketches"))
        )
    assert [row[1:] for row in rows] == [(5, 5, 5)]


def assert_hot_customers(rows, counts, min_share):
    total = sum(counts.values())
    hot_customers = {
        name for name, count in counts.items() if count >= min_share * total
    }
    assert {row[0] for row in rows} >= hot_customers
    for name, estimate, reported_total in rows:
        assert reported_total == total
        assert counts[name] >= min_share / 2 * total
        assert counts[name] <= estimate <= counts[name] + min_share / 2 * total


def test_hot_customer_estimates_are_within_error_bounds(spark, data_dir):
    counts = dict(
        select(
            f"SELECT customer, count(*) {NON_NULL_CUSTOMERS_SQL} GROUP BY ALL", data_dir
        )
    )
    assert_hot_customers(
        to_sorted_rows(approx_hot_customers(spark, data_dir)), counts, 0.001
    )


def test_detects_hot_customer_that_is_never_most_frequent_in_a_batch(spark, tmp_path):
    counts = Counter()
    for batch in range(6):
        names = ["steady"] * 12 + [f"burst {batch} {n}" for n in range(4)] * 13
        names += [f"single {batch} {n}" for n in range(50)]
        counts.update(names)
        rows = [record(1000 * batch + n, risk(name)) for n, name in enumerate(names)]
        Tables(risk_events=rows).write(tmp_path)
    topics = Topics.in_folder(str(tmp_path), files_per_batch=1)
    job = HotCustomerJob(spark, topics, str(tmp_path / "job"), min_share=0.1)

    rows = to_sorted_rows(job.catch_up())

    assert [row[0] for row in rows] == ["steady"]
    assert_hot_customers(rows, counts, 0.1)
    summary = job.summary.read().first()
    assert len(summary.counters) <= 20 and summary.discount > 0


def test_known_customer_filter_has_no_false_negatives_and_few_false_positives(
    spark, data_dir
):
    counts = select(
        f"SELECT customer, count(*) {NON_NULL_CUSTOMERS_SQL} GROUP BY ALL", data_dir
    )
    known_emails = {
        email for (email,) in select("SELECT email FROM profiles", data_dir)
    }
    rows = to_sorted_rows(approx_known_customer_filter(spark, data_dir))

    assert [row[:2] for row in rows] == counts
    assert all(passes is True for name, _, passes in rows if name in known_emails)
    unknown_flags = [passes for name, _, passes in rows if name not in known_emails]
    assert sum(unknown_flags) <= 0.02 * len(unknown_flags) + 3


def test_bloom_filter_has_under_one_percent_false_positives_at_two_bytes_per_key(spark):
    keys = spark.range(200_000).select("id", F.col("id").cast("string").alias("key"))
    bloom = build_bloom_filter(keys.filter("id < 100000"), "key")
    positives = with_membership(keys, "key", bloom, "passes").filter("passes")

    assert bloom.count() * 8 <= 2 * 100_000
    assert positives.filter("id < 100000").count() == 100_000
    assert positives.filter("id >= 100000").count() < 1000


def test_empty_bloom_filter_rejects_all_keys(spark):
    keys = spark.createDataFrame([("",), ("a",)], "key string")
    result = with_membership(
        keys, "key", build_bloom_filter(keys.limit(0), "key"), "passes"
    )
    assert to_sorted_rows(result) == [("", False), ("a", False)]


def test_score_quantiles_are_observed_scores_within_rank_error(spark, data_dir):
    scores_by_year = group_by_key(
        select(f"SELECT birthYear, score {READINGS_WITH_PROFILES_SQL}", data_dir)
    )
    rows = to_sorted_rows(approx_score_quantiles(spark, data_dir))

    assert [row[:2] for row in rows] == [
        (year, len(scores)) for year, scores in sorted(scores_by_year.items())
    ]
    for year, count, *estimates in rows:
        assert estimates == sorted(estimates)
        for score, quantile in zip(estimates, QUANTILES.values()):
            ranks = range(
                bisect_left(scores_by_year[year], score) + 1,
                bisect_right(scores_by_year[year], score) + 1,
            )
            assert any(
                abs(rank - quantile * count) <= 0.01 * count + 1 for rank in ranks
            )


def test_stratified_sample_has_expected_sizes_weights_and_means(spark, data_dir):
    columns = (
        "readings.partition_id, readings.record_offset, birthYear, customer, score"
    )
    eligible = group_by_key(
        (row[2], row)
        for row in select(f"SELECT {columns} {READINGS_WITH_PROFILES_SQL}", data_dir)
    )
    sampled = group_by_key(
        (row[2], row)
        for row in to_sorted_rows(graph_sample_by_birth_year(spark, data_dir))
    )

    assert sampled.keys() == eligible.keys()
    for year, rows in sampled.items():
        size = min(len(eligible[year]), 200)
        scores = [row[4] for row in eligible[year]]
        assert len(rows) == len({row[:5] for row in rows} & set(eligible[year])) == size
        assert {row[5] for row in rows} == {len(scores) / size}
        error = statistics.mean(row[4] for row in rows) - statistics.mean(scores)
        assert abs(error) <= 5 * statistics.pstdev(scores) / math.sqrt(size)


def test_sample_depends_on_seed_but_not_file_layout(spark, odd_dir, tmp_path):
    for batch in make_edge_case_tables().deliveries(5, in_order=False):
        batch.write(tmp_path)

    def draw_sample(data_dir, seed):
        return to_sorted_rows(
            graph_sample_by_birth_year(spark, str(data_dir), size=5, seed=seed)
        )

    assert (
        draw_sample(odd_dir, seed=1)
        == draw_sample(tmp_path, seed=1)
        != draw_sample(tmp_path, seed=2)
    )
