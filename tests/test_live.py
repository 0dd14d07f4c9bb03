"""What only shows in a job that lives through many batches: new hot keys and late records."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta

import pytest

from riskweave.operators.lanes import Lanes
from riskweave.streaming.core.publish import JoinedPairs
from riskweave.streaming.customers.field_changes import FieldChanges
from riskweave.streaming.graph.year_summary import YearSummary
from riskweave.streaming.joins.time_bounded import BoundedPairs
from riskweave.streaming.joins.timeouts import UnmatchedTimeouts
from riskweave.streaming.scores.jumps import ScoreJumps
from tests.compare import to_sorted_rows
from tests.feeds import Feed
from tests.made_up import START, TICK, at, profile


def wait_until(condition):
    deadline = time.monotonic() + 300
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def count_late_records(job):
    return sum(records for _, records in to_sorted_rows(job.too_late.read()))


@pytest.mark.parametrize("kind", [JoinedPairs, BoundedPairs])
def test_accounts_that_turn_hot_are_spread_and_lose_no_pair(
    side_by_side, tmp_path, kind
):
    @side_by_side
    def check(spark, kind):
        feed = Feed(spark, tmp_path / kind.__name__)
        job = feed.job(kind)
        job.run(until_done=True)
        assert job.saved_lanes() == Lanes()

        # The first profile and the first score lie behind the watermark, but can still match.
        feed.change(profile("busy"))
        feed.score("edited", at(days=3, minutes=-10), score=1)
        feed.score("busy", at(days=6), score=2, times=300)
        feed.change(profile("edited"), at(days=3), times=200)
        feed.change(profile("clock"), at(days=6))
        feed.job(kind).run(until_done=True)
        feed.score("busy", at(days=7), score=3, times=90)
        feed.score("busy", at(days=7) + TICK, score=4, times=5)
        feed.change(profile("edited", "1960"), at(days=3, minutes=10), times=90)
        found = feed.job(kind).catch_up().groupBy("score").count()

        beyond_bound = [(4.0, 5)] * (kind is JoinedPairs)
        assert to_sorted_rows(found) == [
            (1.0, 290),
            (2.0, 300),
            (3.0, 90),
            *beyond_bound,
        ]
        written, scores = job.state()
        later = written.filter("birthYear = '1960'"), scores.filter("score = 3")
        for rows, lane in zip(later, ("profile_lane", "lane")):
            assert (
                max(count for _, count in to_sorted_rows(rows.groupBy(lane).count()))
                < 90 / 5
            )
        assert count_late_records(job) == 0


def test_a_running_join_widens_its_lanes_without_being_stopped(feed):
    job = feed.job(JoinedPairs)
    with ThreadPoolExecutor(1) as thread:
        running = thread.submit(job.run)
        try:
            wait_until(lambda: feed.spark.streams.active)
            feed.change(profile("busy"))
            feed.score("busy", times=300)
            wait_until(lambda: running.done() or job.saved_lanes().risk)
            wait_until(lambda: running.done() or feed.spark.streams.active)
            feed.score("busy", score=2, times=50)
            feed.spark.streams.active[0].processAllAvailable()
        finally:
            for query in feed.spark.streams.active:
                query.stop()
            running.result()
    assert to_sorted_rows(job.result().groupBy("score").count()) == [
        (1.0, 300),
        (2.0, 50),
    ]
    assert job.state()[1].select("lane").distinct().count() > 10


@pytest.mark.parametrize(
    "kind", [ScoreJumps, FieldChanges, UnmatchedTimeouts, BoundedPairs]
)
def test_two_days_of_disorder_change_nothing_and_more_is_reported(
    side_by_side, tmp_path, kind
):
    @side_by_side
    def check(spark, kind):
        feed = Feed(spark, tmp_path / kind.__name__)

        def send(email, day, score):
            feed.change(profile(email, phone=str(day)), at(days=day))
            feed.score(email, at(days=day), score)
            return feed.job(kind).catch_up().count()

        feed.score("a", at(days=1), score=0, taken=START)
        send("a", 3, 40)
        send("a", 1, 20)
        expected = {
            ScoreJumps: 2,
            FieldChanges: 1,
            UnmatchedTimeouts: 0,
            BoundedPairs: 5,
        }
        assert send("clock", 30, 0) == expected[kind]
        assert count_late_records(feed.job(kind)) == 0
        send("a", 2, 0)
        assert count_late_records(feed.job(kind)) == (2 if kind is BoundedPairs else 1)


def test_a_job_that_answers_at_once_reports_overtaken_records(feed):
    for day in (2, 1):
        feed.score("a", at(days=day))
        feed.job(ScoreJumps, disorder=timedelta(0)).run(until_done=True)
    assert to_sorted_rows(feed.job(ScoreJumps).too_late.read()) == [(1, 1)]


@pytest.mark.parametrize("batches", [1, 3])
def test_the_spread_of_large_scores_does_not_cancel(feed, batches):
    feed.change(profile("a"))
    feed.score("a", score=16777214)
    for _ in range(batches):
        feed.score("a", score=16777215, times=999 // batches)
        summary = feed.job(YearSummary).catch_up()
    assert summary.first().stddev_score == pytest.approx(0.001**0.5, rel=1e-6)
