"""Large jobs read and send each score as few times as they can, with the same results."""

import random
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoutlens.operators import profile
from scoutlens.plans import features, modeling, profiling, scouting, validation
from scoutlens.sources.tables import RATINGS_SCHEMA, Tables


def test_profiles_are_built_once(spark, small_dir):
    """What comes back is computed from stored profiles, not from the scores again."""
    assert features.standardize(spark, small_dir).inputFiles() == []


def test_unlabelled_scores_need_no_second_pass(spark, small_dir):
    assert modeling.score_unlabeled_assessments(spark, small_dir).inputFiles() == []


def test_model_input_takes_stored_profiles(spark, small_dir):
    profiles = features.stored(features.outfield_pivot(Tables(spark, small_dir)))
    given, built = (validation.model_input(spark, small_dir, profiles=p).orderBy("row_id") for p in (profiles, None))
    for a, b in zip(given.collect(), built.collect(), strict=True):
        assert (a.row_id, a.player_id, a.fold, a.part) == (b.row_id, b.player_id, b.fold, b.part)
        assert a.features == pytest.approx(b.features)


def test_distinct_values_are_counted_column_by_column(spark):
    rows = [(1, 2.0), (1, float("nan")), (None, 0.0), (3, -0.0), (3, None)]
    counts = profile.distinct_counts(spark.createDataFrame(rows, "a long, b double"))
    assert {r.column_name: r.n_distinct for r in counts.collect()} == {"a": 2, "b": 2}
    assert "Expand" not in counts._jdf.queryExecution().optimizedPlan().toString()


def test_only_first_scores_are_joined(spark):
    keys = "task_response_id long, match_id long, evaluator_id long, player_id long"
    at = datetime(2026, 1, 1)
    # Four scores come first, four more sort alike at the fifth place, the rest can't be among the first five.
    places = [(1, None), (1, 1.0), (2, 1.0), (2, 12.0), *[(3, 1.0)] * 4, *[(k, 1.0) for k in range(4, 40)]]
    rows = [(i, 1, 1, 1, 7, analysis, 1, value, at) for i, (analysis, value) in enumerate(places)]
    scores = spark.createDataFrame(rows, RATINGS_SCHEMA)
    verdicts = spark.createDataFrame([(0, 1, 1, 1, "average", at)] * 2, f"{keys}, potential_label string, labeled_at timestamp")
    found = profiling.first_joined(scores, verdicts).collect()
    assert sorted(r.task_response_id for r in found) == [0, 0, 1, 2, 3, 4, 5, 6, 7]


def test_joined_rows_are_counted_before_the_join(spark):
    keys = "task_response_id long, match_id long, evaluator_id long, player_id long"
    scores = spark.createDataFrame([(1, 1, 1, None, 7)] * 3 + [(2, 1, 1, 5, 7)], f"{keys}, position_id long")
    verdicts = spark.createDataFrame([(1, 1, 1, None, "average")] * 2, f"{keys}, potential_label string")
    counted = profiling._joined_counts(scores, verdicts, "position_id")
    assert sorted(r.repeats for r in counted.collect()) == [1, 6]
    found = profile.value_counts(profiling._joined_counts(scores, verdicts, "potential_label"), "potential_label", F.col("repeats"))
    assert [tuple(r) for r in found.collect()] == [("average", 6)]


def test_scouting_report_finds_current_scores_once(spark, small_dir):
    """The report is computed from stored current scores, not from all submitted ones again."""
    read = scouting.player_scouting_report(spark, small_dir).inputFiles()
    assert read and not any("/ratings.parquet" in path for path in read)
