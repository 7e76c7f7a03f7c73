"""Classifiers: exact optima, planted signals, fold isolation and importances."""

import dataclasses
import random
import tracemalloc

import numpy as np
import pytest
from scoutlens.ml.crossval import bounded
from scoutlens.operators.splits import stratified_folds


@pytest.fixture(scope="module")
def planted(spark):
    """Made-up rows: the label follows feature 0 (plus noise); features 1-3 are noise."""
    rnd = random.Random(11)
    rows = []
    for i in range(300):
        x = [rnd.gauss(0, 1) for _ in range(4)]
        y = 1.0 if x[0] + 0.5 * rnd.gauss(0, 1) > 0.3 else 0.0
        rows.append((i, y, x))
    df = spark.createDataFrame(rows, "row_id long, label double, features array<double>")
    return stratified_folds(df, "label", "row_id", k=3).cache()


def _scores(preds):
    return {r.row_id: r.score for r in preds.collect()}


def test_fit_rows_are_bounded_and_stable(planted):
    ids = {r.row_id for r in bounded(planted, 50).collect()}
    assert len(ids) == 50
    assert ids == {r.row_id for r in bounded(planted.repartition(5), 50).collect()}
