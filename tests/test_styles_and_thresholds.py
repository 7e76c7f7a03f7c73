"""Playing styles, decision thresholds and scoring of landed files."""

import random

import numpy as np
import pytest
from scoutlens.plans import landed, modeling
from scoutlens.plans.assessments import current_scores
from scoutlens.plans.ingest import ingest_rating_exports


def test_landed_files_are_scored_with_the_saved_model(spark, small_dir, tmp_path):
    first = landed.score_landed_exports(spark, small_dir, str(tmp_path / "one")).collect()
    model = str(tmp_path / "one" / "model")
    again = landed.score_landed_exports(spark, small_dir, str(tmp_path / "two"), model).collect()
    assert sorted(first) == sorted(again)
    weights = {r.term: r.coefficient for r in modeling.lr_coefficients(spark, small_dir).collect()}
    saved = {r.term: r for r in spark.read.parquet(model).collect()}
    assert {n: r.weight for n, r in saved.items()} == pytest.approx(weights)
    values = {}
    for r in ingest_rating_exports(spark, small_dir).collect():
        if r.position_id != 1 and r.attribute_value is not None and str(r.attribute_id) in saved:
            values.setdefault((r.player_id, r.position_id), {}).setdefault(str(r.attribute_id), []).append(r.attribute_value)
    expected = {}
    for (player, position), own in values.items():
        if len(own) == len(saved) - 2:
            z = weights["intercept"] + weights["position_id"] * position
            z += sum(weights[a] * (np.mean(v) - saved[a].mean) / saved[a].scale for a, v in own.items())
            expected[player, position] = (sum(map(len, own.values())), 1 / (1 + np.exp(-z)))
    assert {(r.player_id, r.position_id): (r.n_scores, pytest.approx(r.score)) for r in first} == expected
