"""Validate fitted models against brute-force solutions and held-out readings."""

import itertools
import json
import math
import random

import numpy as np
import pytest

from riskweave.plans.models.age_line import AgeLine
from riskweave.plans.models.robust_line import (
    fit_huber_regression,
    robust_risk_age_line,
)
from riskweave.plans.models.score_levels import ScoreLevels
from riskweave.plans.models.segments import Segments, customer_risk_segments
from riskweave.sources.inputs import Topics
from riskweave.streaming.scores.forecast import (
    TRAINING_END,
    ForecastJob,
    next_score_forecast,
)
from tests.compare import assert_same_rows, to_sorted_rows, select
from tests.made_up import START, Tables, make_edge_case_tables, records, risk

FEATURES_SCHEMA = "customer string, mean_score double, stddev_score double"


def huber_loss(points, intercept, slope):
    x, y = np.array(points, dtype=float).T
    abs_residuals = np.abs(y - intercept - slope * x)
    return np.where(
        abs_residuals <= 3, abs_residuals**2 / 2, 3 * (abs_residuals - 1.5)
    ).mean()


def assert_optimal_fit(points, fitted):
    """Assert that the gradient is near zero, which implies a global minimum as the loss is convex."""
    count, intercept, slope, mean_loss = fitted
    x, y = np.array(points, dtype=float).T
    clipped_residuals = np.clip(y - intercept - slope * x, -3, 3)
    assert count == len(points)
    assert mean_loss == pytest.approx(
        huber_loss(points, intercept, slope), rel=1e-9, abs=1e-12
    )
    assert abs(clipped_residuals.mean()) < 1e-8 and abs(
        (clipped_residuals * (x - x.mean())).mean()
    ) < 1e-8 * np.ptp(x)


def test_huber_regression_minimizes_loss(spark, data_dir):
    points = select(
        "SELECT birth_year - 1900, score FROM readings JOIN newest_profiles ON email = customer"
        " WHERE birth_year IS NOT NULL",
        data_dir,
    )
    (fitted,) = to_sorted_rows(robust_risk_age_line(spark, data_dir))
    if points:
        assert_optimal_fit(points, fitted)
    else:
        assert fitted == (0, None, None, None)


@pytest.mark.parametrize(
    "points",
    [
        [(0, 0.0), (1, 1000.0)],
        [(0, -50.0), (0, 50.0), (9, -50.0), (9, 70.0)],
        [*((x, 2.0 - x / 4) for x in range(40)), (3, 2.0**126), (30, -(2.0**100))],
        [*((x % 3 + 50, float(x % 7)) for x in range(60)), (-1900, 5.0), (8099, 900.0)],
        [(x, float(random.Random(x).randrange(-(10**6), 10**6))) for x in range(25)],
    ],
    ids=[
        "two points",
        "none near the line",
        "huge spikes",
        "far years",
        "widely scattered",
    ],
)
def test_huber_regression_converges_on_edge_cases(spark, points):
    (fitted,) = to_sorted_rows(
        fit_huber_regression(spark.createDataFrame(points, "x int, y float"))
    )
    assert_optimal_fit(points, fitted)


def test_single_birth_year_gives_null_huber_fit_and_flat_linear_fit(spark, tmp_path):
    points = spark.createDataFrame([(50, 1.0), (50, 4.0)], "x int, y double")
    assert to_sorted_rows(fit_huber_regression(points)) == [(2, None, None, None)]

    AgeLine(spark, str(tmp_path)).train(points.toDF("birth_year", "mean_score"))
    unseen_year = spark.createDataFrame([(99,)], "birth_year int")
    assert to_sorted_rows(AgeLine(spark, str(tmp_path)).predict(unseen_year)) == [
        (99, 2.5, 0.0)
    ]


def compute_inertia(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(axis=0)) ** 2).sum()
        for label in set(labels)
    )


def compute_best_inertia(points):
    """Return the exact minimum inertia for small inputs, else the best of many k-means restarts."""
    if len(points) <= 8:
        assignments = itertools.product(range(4), repeat=len(points) - 1)
        return min(
            compute_inertia(points, np.array([0, *labels])) for labels in assignments
        )
    rng, inertias = np.random.default_rng(1), []
    for _ in range(60):
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(40):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in set(labels)]
            )
        inertias.append(compute_inertia(points, labels))
    return min(inertias)


def assert_clustering_quality(rows):
    features = np.array([row[1:3] for row in rows])
    labels = np.array([row[3] for row in rows])
    points = features / np.where(features.std(axis=0) > 0, features.std(axis=0), 1)
    assert set(labels) == set(range(min(4, len(np.unique(points, axis=0)))))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in sorted(set(labels))]
    )
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert compute_inertia(points, labels) <= 1.25 * compute_best_inertia(points)
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        distances[np.arange(len(rows)), labels] == distances.min(axis=1)
    ).mean() >= 0.95


def test_segments_are_near_optimal(spark, data_dir):
    expected = select(
        "SELECT customer, avg(score), stddev_pop(score) FROM readings"
        " GROUP BY customer HAVING count(*) >= 5",
        data_dir,
    )
    rows = to_sorted_rows(customer_risk_segments(spark, data_dir))
    assert_same_rows([row[:3] for row in rows], expected)
    if rows:
        assert_clustering_quality(rows)


@pytest.mark.parametrize(
    "features",
    [
        [(1.0, 0.0)] * 3,
        [(1.0, 0.0), (1.0, 0.0), (2.0, 0.0), (4.0, 0.0)],
        [
            (0.0, 1.0),
            (1.0, 0.0),
            (2.0, 3.0),
            (5.0, 1.0),
            (6.0, 1.5),
            (9.0, 4.0),
            (9.5, 0.5),
        ],
        [(0.0, 1.0), (0.5, 1.0), (9.0, 1.0), (9.5, 1.0), (1e15, 1.0), (1e30, 1.0)],
        [(1.0, 1.0)] * 20_000 + [(1.5, 1.0), (1e3, 1.0), (1e6, 1.0)],
    ],
    ids=[
        "one point",
        "three points",
        "seven points",
        "far outliers",
        "one crowded point",
    ],
)
def test_segments_handle_edge_case_features(spark, tmp_path, features):
    customers = spark.createDataFrame(
        [(str(n), *point) for n, point in enumerate(features)], FEATURES_SCHEMA
    )
    Segments(spark, str(tmp_path)).train(customers)
    assert_clustering_quality(
        to_sorted_rows(Segments(spark, str(tmp_path)).predict(customers))
    )


def test_segments_do_not_depend_on_partitioning(spark, tmp_path):
    features = np.random.default_rng(0).gamma(2, size=(9000, 2)).tolist()
    customers = spark.createDataFrame(
        [(str(n), *point) for n, point in enumerate(features)], FEATURES_SCHEMA
    )
    model = Segments(spark, str(tmp_path))
    predictions = []
    for num_partitions in (1, 7):
        model.train(customers.repartition(num_partitions))
        predictions.append(to_sorted_rows(model.predict(customers)))
    assert predictions[0] == predictions[1]
    assert_clustering_quality(predictions[0])


def test_forecast_matches_or_beats_baseline_on_held_out_readings(spark, data_dir):
    cutoff = f"TIMESTAMPTZ '{TRAINING_END}'"
    expected = select(
        f"""
        WITH past AS (SELECT * FROM readings WHERE record_ts < {cutoff})
        SELECT partition_id, record_offset, customer, score,
               coalesce(own, (SELECT avg(score) FROM past), 0)
        FROM readings LEFT JOIN (SELECT customer, avg(score) AS own FROM past GROUP BY ALL)
            USING (customer)
        WHERE record_ts >= {cutoff}
        """,
        data_dir,
    )
    rows = to_sorted_rows(next_score_forecast(spark, data_dir))

    assert [row[:4] for row in rows] == [row[:4] for row in expected]
    assert all(math.isfinite(row[4]) for row in rows)
    model_sse, baseline_sse = (
        sum((row[3] - row[4]) ** 2 for row in forecast) for forecast in (rows, expected)
    )
    assert model_sse <= baseline_sse


def test_held_out_records_do_not_leak_into_predictions(spark, odd_dir, tmp_path):
    def replace_held_out_score(row):
        if row.record_ts < TRAINING_END or row[:2] not in held_out_keys:
            return row
        return row._replace(
            record_value=json.dumps(json.loads(row[-1]) | {"score": 99}).encode()
        )

    expected = to_sorted_rows(next_score_forecast(spark, odd_dir).drop("score"))
    held_out_keys = {(offset, partition) for partition, offset, *_ in expected}
    tables = make_edge_case_tables()
    training_changes = [
        row for row in tables.store_changes if row.record_ts < TRAINING_END
    ]
    modified_dir = Tables(
        training_changes, list(map(replace_held_out_score, tables.risk_events))
    ).write(tmp_path)
    assert_same_rows(
        to_sorted_rows(next_score_forecast(spark, modified_dir).drop("score")), expected
    )


def test_forecast_without_training_data_predicts_zero_and_reports_error_metrics(
    spark, tmp_path
):
    model = ScoreLevels(spark, str(tmp_path / "model"))
    model.train(
        spark.createDataFrame([], "customer string, score float, record_ts timestamp"),
        spark.createDataFrame([], "customer string, birth_year int"),
    )
    data_dir = Tables(risk_events=records(risk("a", 3), risk("b", -3))).write(tmp_path)
    topics = Topics.in_folder(data_dir)
    job_dir = str(tmp_path / "job")
    job = ForecastJob(spark, topics, job_dir, model_folder=model.folder, since=START)

    assert to_sorted_rows(job.catch_up().select("predicted")) == [(0.0,), (0.0,)]
    assert to_sorted_rows(job.report_errors()) == [(2, 3.0, 3.0)]
