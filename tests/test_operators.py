"""Tests that skew-aware operators return the same results as their naive equivalents."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from riskweave.operators.components import connected_components
from riskweave.operators.lanes import SALTS_PER_TASK, Lanes
from riskweave.operators.pairs import (
    PAIR_COLUMNS,
    count_join_sides,
    salted_join_condition,
    pairs,
)
from riskweave.operators.percentiles import exact_percentiles
from riskweave.operators.timelines import SLICES_PER_TASK, Timeline
from tests.compare import to_sorted_rows


def build_reference_window():
    return Window.partitionBy("key").orderBy("place")


@pytest.fixture(scope="module")
def amounts(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice("aaaabc"), position, rng.choice([None, *range(-3, 4)]))
        for position in rng.sample(range(-300, 300), 250)
    ]
    return spark.createDataFrame(rows, "key string, place int, amount int")


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_timeline_steps_match_window_lag(amounts, width):
    df = amounts.dropna()
    is_changed = ~F.col("previous").eqNullSafe(F.col("amount"))
    timeline = Timeline(["key"], ["place"], F.floor(F.col("place") / width))
    expected_df = df.withColumn(
        "previous", F.lag("amount").over(build_reference_window())
    ).filter(is_changed)
    assert to_sorted_rows(timeline.steps(df, "amount", is_changed)) == to_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("fold", [F.sum, F.max])
@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_aggregates_match_window_aggregates(amounts, width, fold):
    timeline = Timeline(["key"], ["place"], F.floor(F.col("place") / width))
    preceding_window = build_reference_window().rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = amounts.withColumn("so_far", fold("amount").over(preceding_window))
    assert to_sorted_rows(
        timeline.running(amounts, fold, so_far="amount")
    ) == to_sorted_rows(expected_df)


def test_measured_timeline_splits_only_hot_keys_and_balances_bursts(spark):
    df = spark.range(30_000).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 5000)) AS key",
        "timestamp_micros(if(id < 25000, 1, id)) AS sent",
        "id AS place",
    )
    timeline = Timeline.measured(df, ["key"], ["sent", "place"])
    slices = df.filter(timeline.is_cut).groupBy("key", timeline.slice_of.alias("slice"))
    slice_stats = to_sorted_rows(
        slices.agg(F.count("*"), F.min("place"), F.max("place"))
    )

    keys, _, sizes, starts, ends = zip(*slice_stats)
    assert set(keys) == {"hot"} and sum(sizes) == 10_000
    assert max(sizes) < 3 * 30_000 / (8 * SLICES_PER_TASK)
    assert all(end < next_start for end, next_start in zip(ends, starts[1:]))


@pytest.mark.parametrize("bucket_bits", [0, 3, 40])
def test_exact_percentiles_match_nearest_rank(spark, bucket_bits):
    rng = random.Random(0)
    sizes = (1, 2, 100, 333)
    groups = {
        size: sorted(rng.randrange(-40, 40) for _ in range(size)) for size in sizes
    }
    value_counts = [
        (size, *item) for size in sizes for item in Counter(groups[size]).items()
    ]
    percents = {"low": 1, "median": 50, "high": 99, "most": 100}
    df = spark.createDataFrame(value_counts, "group int, value long, count long")

    assert to_sorted_rows(
        exact_percentiles(df, "group", "value", percents, bucket_bits)
    ) == [
        (
            size,
            *(
                values[math.ceil(percent * size / 100) - 1]
                for percent in percents.values()
            ),
        )
        for size, values in groups.items()
    ]


def find_components_by_label_propagation(edges):
    labels = {node: node for edge in edges for node in edge}
    while unconverged_edges := [
        (src, dst) for src, dst in edges if labels[src] != labels[dst]
    ]:
        for src, dst in unconverged_edges:
            labels[src] = labels[dst] = min(labels[src], labels[dst])
    return sorted((node, root) for node, root in labels.items() if node != root)


def build_path_edges(nodes):
    return list(zip(nodes, nodes[1:]))


@pytest.mark.parametrize(
    "edges",
    [
        [],
        [(1, 1), (2, 3), (3, 2)],
        build_path_edges(range(300))
        + build_path_edges(random.Random(0).sample(range(300, 600), 300)),
        [(500, node) for node in range(1000)],
        [tuple(random.Random(seed).sample(range(400), 2)) for seed in range(250)],
    ],
    ids=["none", "loops and copies", "long chains", "one hub", "random"],
)
def test_connected_components_match_label_propagation(spark, edges):
    components_df = connected_components(
        spark.createDataFrame(edges, "one int, other int")
    )
    assert to_sorted_rows(components_df) == find_components_by_label_propagation(edges)


@pytest.fixture(scope="module")
def skewed_sides(spark):
    """Return skewed inputs: a third of profiles are for `edited`, a third of scores for `hot`."""

    def build_skewed_df(num_rows, hot_key):
        return spark.range(num_rows).selectExpr(
            "id AS record_offset",
            "0L AS partition_id",
            "timestamp_seconds(id) AS record_ts",
            f"CASE WHEN id < 2 THEN array('hot', 'edited')[id] WHEN id % 3 = 0 THEN '{hot_key}'"
            " ELSE string(id % 2000) END AS email",
        )

    profiles_df = build_skewed_df(3000, "edited").withColumn("birthYear", F.lit("1950"))
    scores_df = (
        build_skewed_df(9000, "hot")
        .withColumnRenamed("email", "customer")
        .withColumn("score", F.lit(1))
    )
    return profiles_df, scores_df


def test_salted_join_salts_only_hot_keys_and_preserves_all_pairs(skewed_sides):
    profiles_df, scores_df = skewed_sides
    salt_buckets = Lanes.measure(count_join_sides(profiles_df, scores_df), tasks=8)

    assert (salt_buckets.profiles.keys(), salt_buckets.risk.keys()) == (
        {"edited"},
        {"hot"},
    )
    assert Lanes.from_json(salt_buckets.to_json()) == salt_buckets
    max_bucket_size_df = (
        salt_buckets.spread_risk(scores_df)
        .groupBy("customer", "lane")
        .count()
        .agg(F.max("count"))
    )
    assert max_bucket_size_df.first()[0] < 1.5 * scores_df.count() / (
        8 * SALTS_PER_TASK
    )
    assert (
        salt_buckets.spread_profiles(profiles_df).count() < 1.02 * profiles_df.count()
    )
    joined_df = salt_buckets.spread_profiles(profiles_df).join(
        salt_buckets.spread_risk(scores_df), salted_join_condition()
    )
    assert to_sorted_rows(joined_df[PAIR_COLUMNS]) == to_sorted_rows(
        pairs(profiles_df, scores_df)[PAIR_COLUMNS]
    )
