"""Hand-built inputs with known answers: join, filters, pivot, scaling, folds, metrics, k-NN."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from scoutlens.operators.reshape import pivot_mean
from scoutlens.operators.scaling import fit_scaler
from scoutlens.operators.splits import stratified_folds
from scoutlens.plans.assessments import (
    attach_verdicts,
    current_scores,
    current_verdicts,
    drop_below_average,
    drop_goalkeepers,
)
from scoutlens.plans.features import PROFILE_KEY, complete_rows
from scoutlens.sources.tables import RATINGS_SCHEMA, VERDICTS_SCHEMA

T0 = dt.datetime(2025, 8, 1, 12, 0, tzinfo=dt.timezone.utc)

# Made-up scores and verdicts for the test:
# task_response_id, match_id, evaluator_id, player_id, position_id, analysis_id, attribute_id, attribute_value
SCORES = [
    (1, 10, 100, 1, 2, 1001, 9, 45.0),
    (1, 10, 100, 1, 2, 1001, 10, 56.0),
    (2, 11, 101, 1, 2, 1002, 9, 56.0),
    (2, 11, 101, 1, 2, 1002, 10, None),
    (3, 12, 100, 1, 2, 1003, 9, 89.0),
    (3, 12, 100, 1, 2, 1003, 10, 78.0),
    (1, 10, 100, 2, 1, 1004, 11, 67.0),
    (1, 10, 100, 3, 7, 1005, 9, 23.0),
    (1, 10, 100, 4, 7, 1006, 9, 34.0),
    (1, 10, 100, 5, 9, 1007, 9, 67.0),
    (1, 10, 100, 6, 9, 1008, 12, None),
]
VERDICTS = [
    (1, 10, 100, 1, "average"),
    (2, 11, 101, 1, "average"),
    (3, 12, 100, 1, "highlighted"),
    (1, 10, 100, 2, "average"),
    (1, 10, 100, 3, "below_average"),
    (1, 10, 100, 5, "average"),
    (1, 10, 100, 6, "average"),
    (9, 99, 109, 7, "highlighted"),
]


@pytest.fixture(scope="module")
def frames(spark):
    ratings = spark.createDataFrame([r + (T0,) for r in SCORES], RATINGS_SCHEMA)
    verdicts = spark.createDataFrame([v + (T0,) for v in VERDICTS], VERDICTS_SCHEMA)
    return ratings, verdicts


def test_join_and_filters_keep_unknowns(frames):
    ratings, verdicts = frames
    joined = attach_verdicts(current_scores(ratings), current_verdicts(verdicts))
    assert joined.count() == 11
    outfield = drop_goalkeepers(joined)
    assert outfield.count() == 10
    kept = drop_below_average(outfield)
    assert kept.count() == 9
    assert kept.where(F.col("player_id") == 4).first()["potential_label"] is None


def test_pivot_and_scaling(frames):
    ratings, verdicts = frames
    rows = complete_rows(
        drop_below_average(drop_goalkeepers(attach_verdicts(current_scores(ratings), current_verdicts(verdicts)))),
        [9, 10, 12],
    )
    pivot = pivot_mean(rows, PROFILE_KEY, "attribute_id", "attribute_value", [9, 10, 12])
    got = {(r.player_id, r.potential_label): (r["9"], r["10"], r["12"]) for r in pivot.collect()}
    assert got == {
        (1, "average"): (50.5, 56.0, None),
        (1, "highlighted"): (89.0, 78.0, None),
        (5, "average"): (67.0, None, None),
    }
    scaled = fit_scaler(pivot, ["9", "10", "12"]).transform(pivot)
    z = {(r.player_id, r.potential_label): (r["9"], r["10"]) for r in scaled.collect()}
    assert z[(1, "average")][0] == pytest.approx(-1.1625, abs=1e-4)
    assert z[(1, "highlighted")][0] == pytest.approx(1.2787, abs=1e-4)
    assert z[(5, "average")][0] == pytest.approx(-0.1162, abs=1e-4)
    assert z[(1, "average")][1] == pytest.approx(-1.0)
    assert z[(1, "highlighted")][1] == pytest.approx(1.0)
    assert z[(5, "average")][1] is None


def test_latest_verdict_rules(spark):
    # Made-up verdict rows: case and blanks, a junk label, a later conflicting
    # verdict, and a NULL player that is a key value of its own.
    rows = [
        (1, 1, 1, 1, " Average ", T0),
        (1, 1, 1, 1, "HIGHLIGHTED", T0 + dt.timedelta(hours=1)),
        (1, 1, 1, 1, "unsure", T0 + dt.timedelta(hours=2)),
        (2, 1, 1, None, "average", T0),
        (2, 1, 1, None, "below_average", T0),
        (3, 1, 1, 3, None, T0),
    ]
    latest = current_verdicts(spark.createDataFrame(rows, VERDICTS_SCHEMA))
    got = {(r.task_response_id, r.player_id): r.potential_label for r in latest.collect()}
    assert got == {(1, 1): "highlighted", (2, None): "average"}


def test_clean_scores_rules(spark):
    # Made-up corrections: the later row wins; ties go to the larger value
    # with NaN lowest; off-grid values become NULL.
    nan = float("nan")
    rows = [
        (1, 1, 1, 1, 2, 10, 5, 45.0, T0),
        (1, 1, 1, 1, 2, 10, 5, 56.0, T0 + dt.timedelta(days=1)),
        (1, 1, 1, 1, 2, 10, 6, nan, T0),
        (1, 1, 1, 1, 2, 10, 6, 12.0, T0),
        (1, 1, 1, 1, 2, 10, 7, 5.5, T0),
        (1, 1, 1, 1, 2, 10, 7, 5.5, T0),
    ]
    clean = current_scores(spark.createDataFrame(rows, RATINGS_SCHEMA))
    got = {r.attribute_id: r.attribute_value for r in clean.collect()}
    assert got == {5: 56.0, 6: 12.0, 7: None}


def test_stratified_folds_example(spark):
    labels = [0, 0, 1, 0, 0, 1, 0, 0, 1, 0, 1]
    df = spark.createDataFrame([(i, float(y)) for i, y in enumerate(labels)], "row_id long, label double")
    folds = {r.row_id: r.fold for r in stratified_folds(df, "label", "row_id", k=3).collect()}
    assert [folds[i] for i in range(11)] == [0, 0, 0, 0, 1, 1, 1, 2, 1, 2, 2]
