"""Jobs on a handful of made-up scores and verdicts whose answers can be worked out by hand."""

import datetime as dt
import math
import tempfile

import pytest

from frames import collect_frame
from scoutlens.plans import analytics, assessments, features, modeling, profiling
from scoutlens.sources.tables import SCHEMAS

START = dt.datetime(2025, 8, 1, tzinfo=dt.timezone.utc)
# (analysis, scout, player, position, scores on attributes 1 and 2, verdict)
ASSESSMENTS = [
    (10, 1, 100, 5, (56.0, 12.0), "average"),
    (11, 2, 100, 5, (34.0, 12.0), "average"),
    (12, 1, 101, 5, (89.0, 45.0), "highlighted"),
    (13, 2, 101, 5, (67.0, 45.0), None),
    (14, 3, 102, 6, (23.0, 78.0), "below_average"),
    (15, 1, 103, 1, (45.0, None), "average"),
]


@pytest.fixture(scope="module")
def tiny(spark):
    folder = tempfile.mkdtemp(prefix="scoutlens-tiny-")
    scores = [
        (a, 7, scout, player, position, a, attribute, value, START + dt.timedelta(hours=a))
        for a, scout, player, position, values, _ in ASSESSMENTS
        for attribute, value in enumerate(values, 1)
    ]
    verdicts = [(a, 7, scout, player, v, START) for a, scout, player, _, _, v in ASSESSMENTS if v]
    tables = {
        "ratings": scores,
        "potential_labels": verdicts,
        "attributes": [(1, "one", "technical", True, True), (2, "two", "mental", True, False)],
        "positions": [(p, str(p), str(p), "x") for p in range(1, 11)],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, SCHEMAS[name]).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, *order):
    return [tuple(r) for r in df.orderBy(*order).collect()]


def test_profile(spark, tiny):
    got = {r.column_name: r for r in profiling.profile_assessments(spark, tiny).collect()}
    assert {r.n_rows for r in got.values()} == {12}
    assert (got["attribute_value"].n_missing, got["attribute_value"].n_distinct) == (1, 8)
    assert (got["potential_label"].n_missing, got["potential_label"].n_distinct) == (2, 3)
    assert got["attribute_value"].value_1 == "56.0" and got["submitted_at"].value_1 == "2025-08-01 10:00:00"
    assert got["player_id"].spark_type == "BIGINT" and got["labeled_at"].spark_type == "TIMESTAMP"
    firsts = {r.column_name: r.value_3 for r in profiling.first_values(spark, tiny).collect()}
    assert firsts["analysis_id"] == "11" and firsts["potential_label"] == "average"


def test_profiles_of_players(spark, tiny):
    assert rows(features.head_rows(spark, tiny), "player_id") == [(100, 5, "average", 45.0, 12.0), (101, 5, "highlighted", 89.0, 45.0)]
    assert rows(features.encode_label(spark, tiny), "code") == [("average", 0), ("highlighted", 1)]
    assert rows(features.build_feature_table(spark, tiny), "player_id") == [(100, 5, 0, -1.0, -1.0), (101, 5, 1, 1.0, 1.0)]
    keepers = features.build_goalkeeper_features(spark, tiny)
    assert rows(keepers, "player_id") == [(103, 1, 0, 0.0)]
    correlation = rows(analytics.attribute_correlation_matrix(spark, tiny), "n_rows")
    assert correlation == [(1, 2, 2, pytest.approx(1.0))]
    auc = {r.attribute_id: r.auc for r in analytics.roc_auc_by_attribute(spark, tiny).collect()}
    assert auc == {1: 1.0, 2: 1.0}


def test_unlabelled_profiles_are_scored_directly(spark, small_dir):
    """The score equals the model's weights applied to profiles built here from the attached scores."""
    weights = [r.coefficient for r in modeling.lr_coefficients(spark, small_dir).collect()]
    scale = collect_frame(features.scaler_stats(spark, small_dir)).set_index("attribute_id")
    attached = collect_frame(assessments.attach_labels(spark, small_dir))
    open_ = attached[attached.potential_label.isna() & (attached.position_id != 1)]
    open_ = open_.dropna(subset=["player_id", "position_id", "attribute_value"])
    wide = open_.pivot_table(index=["player_id", "position_id"], columns="attribute_id", values="attribute_value")
    wide = wide.reindex(columns=sorted(scale.index)).dropna()
    wide = (wide - scale["mean"]) / scale["scale"]
    expected = {}
    for (player, position), cells in wide.iterrows():
        margin = weights[0] + weights[1] * position + sum(w * x for w, x in zip(weights[2:], cells, strict=True))
        expected[int(player), int(position)] = 1 / (1 + math.exp(-margin))
    got = {(r.player_id, r.position_id): r.score for r in modeling.score_unlabeled_assessments(spark, small_dir).collect()}
    assert got.keys() == expected.keys() and len(got) > 0
    assert all(got[k] == pytest.approx(expected[k], abs=1e-6) for k in got)
