"""Scores as of a date, players over periods, importances of the caller's models, and the attribute order."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, collect_frame
from scoutlens.plans import activity, assessments, features, history, modeling
from scoutlens.sources.tables import Tables


@pytest.mark.parametrize("month", [8, 11])
def test_scores_as_of_a_date(spark, small_dir, month):
    time = dt.datetime(2025, month, 15, 12, tzinfo=dt.timezone.utc)
    ratings = Tables(spark, small_dir).ratings
    then = history.scores_as_of(history.score_history(spark, small_dir), time)
    assert_same_rows(collect_frame(then), collect_frame(assessments.current_scores(ratings.where(F.col("submitted_at") <= time))))


def test_players_of_any_period(spark, small_dir):
    ratings = Tables(spark, small_dir).ratings
    seen = {(r.month, r.player_id) for r in ratings.select(F.trunc("submitted_at", "month").alias("month"), "player_id").distinct().collect() if r.player_id}
    months = sorted({month for month, _ in seen})
    got = {(r.from_month, r.to_month): r.approx_players for r in activity.distinct_players_by_period(spark, small_dir).collect()}
    assert got.keys() == {(a, b) for a in months for b in months if a <= b}
    for (first, last), estimate in got.items():
        exact = len({player for month, player in seen if first <= month <= last})
        assert abs(estimate - exact) <= max(1, 0.05 * exact)


def test_pause_of_exactly_the_limit_goes_on(spark, small_dir):
    """Made-up submission times around the limit of thirty minutes."""
    start = dt.datetime(2025, 8, 1, 23, 50, tzinfo=dt.timezone.utc)
    minutes = [0, 30, 60, 90.1, 90.1, 121]
    rows = [(1, 1, 7, 1, 2, i // 2, i, 1.0, start + dt.timedelta(minutes=m)) for i, m in enumerate(minutes)]
    ratings = spark.createDataFrame(rows, Tables(spark, small_dir).ratings.schema)
    got = activity.sessions(ratings.union(ratings)).orderBy("session_start").collect()
    assert [(r.n_scores, r.n_analyses, r.minutes) for r in got] == [(3, 2, 60.0), (2, 2, 0.0), (1, 1, 0.0)]


def test_tied_importances_keep_the_order_of_features(spark):
    ranked = modeling.importance_frame(spark, ["a", "b", "c", "d", "e"], [0.2, None, 0.5, 0.2, 0.0])
    assert [tuple(r) for r in ranked.collect()] == [("c", 0.5, 1), ("a", 0.2, 2), ("d", 0.2, 3), ("e", 0.0, 4), ("b", None, 5)]
