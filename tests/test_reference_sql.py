"""Jobs against their reference SQL in DuckDB over the same tables."""

import os

import duckdb
import pyarrow.parquet as pq
import pytest

from frames import assert_same_rows, collect_frame, duck_frame
from scoutlens.plans import (
    activity,
    analytics,
    assessments,
    features,
    history,
    ingest,
    modeling,
    profiling,
    quality,
    scouting,
    validation,
)
from scoutlens.plans.reference import reference_sql
from scoutlens.streaming import incomplete

JOBS = {
    "clean_ratings": assessments.clean_ratings,
    "latest_verdicts": assessments.latest_verdicts,
    "attach_labels": assessments.attach_labels,
    "exclude_goalkeepers": assessments.exclude_goalkeepers,
    "exclude_below_average": assessments.exclude_below_average,
    "pivot_mean": features.pivot_mean,
    "scaler_stats": features.scaler_stats,
    "build_feature_table": features.build_feature_table,
    "feature_matrix": features.feature_matrix,
    "table_shape": profiling.table_shape,
    "missing_counts": profiling.missing_counts,
    "distinct_counts": profiling.distinct_counts,
    "position_value_counts": profiling.position_value_counts,
    "label_value_counts": profiling.label_value_counts,
    "validate_ratings": quality.validate_ratings,
    "drop_duplicate_ratings": quality.drop_duplicate_ratings,
    "duplicate_verdict_keys": quality.duplicate_verdict_keys,
    "orphan_verdicts": quality.orphan_verdicts,
    "unmatched_ratings": quality.unmatched_ratings,
    "incomplete_assessments": quality.incomplete_assessments,
    "late_ratings": quality.late_ratings,
    "attribute_stats_by_position": analytics.attribute_stats_by_position,
    "evaluator_workload": analytics.evaluator_workload,
    "evaluator_leniency": analytics.evaluator_leniency,
    "inter_rater_agreement": analytics.inter_rater_agreement,
    "player_position_changes": analytics.player_position_changes,
    "label_rate_by_position": analytics.label_rate_by_position,
    "label_rate_by_evaluator": analytics.label_rate_by_evaluator,
    "match_coverage": analytics.match_coverage,
    "player_rating_trend": analytics.player_rating_trend,
    "competition_label_summary": analytics.competition_label_summary,
    "top_players_by_attribute": analytics.top_players_by_attribute,
    "verdict_mix_by_month": analytics.verdict_mix_by_month,
    "player_scouting_report": scouting.player_scouting_report,
    "scout_verdict_agreement": scouting.scout_verdict_agreement,
    "score_history": history.score_history,
    "point_in_time_features": history.point_in_time_features,
    "scouting_sessions": activity.scouting_sessions,
    "player_teams": activity.player_teams,
    "stream_incomplete_alerts": incomplete.stream_incomplete_alerts,
    "ingest_rating_exports": ingest.ingest_rating_exports,
    "ingest_label_exports": ingest.ingest_label_exports,
    "quarantine_export_lines": ingest.quarantine_export_lines,
    "stratified_folds": validation.stratified_folds,
    "fold_metrics_rule_score": validation.fold_metrics_rule_score,
    "mean_fold_score": validation.mean_fold_score,
    "cv_knn": modeling.cv_knn,
    "similar_players_knn": modeling.similar_players_knn,
}

# Also compared on the sample with NULLs, repeated rows and repeated keys.
ODD_JOBS = [
    "clean_ratings", "pivot_mean", "feature_matrix", "latest_verdicts", "table_shape", "missing_counts", "distinct_counts", "position_value_counts",
    "label_value_counts", "validate_ratings", "drop_duplicate_ratings", "duplicate_verdict_keys",
    "orphan_verdicts", "late_ratings", "label_rate_by_evaluator", "competition_label_summary", "verdict_mix_by_month",
    "ingest_rating_exports", "ingest_label_exports", "quarantine_export_lines",
    "score_history", "point_in_time_features", "scouting_sessions", "player_teams",
    "stream_incomplete_alerts",
]

TABLES = ["ratings", "potential_labels", "matches", "export_lines", "positions", "attributes"]


def _duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _outfield(data_dir: str) -> list[int]:
    rows = pq.read_table(f"{data_dir}/attributes.parquet").to_pylist()
    return sorted(r["attribute_id"] for r in rows if r["rated_for_outfield"])


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, small_dir, name):
    sql = reference_sql(_outfield(small_dir))[name]
    expected = duck_frame(_duck(small_dir), sql)
    actual = collect_frame(JOBS[name](spark, small_dir))
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", ODD_JOBS)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    odd = os.path.join(data_root, "odd")
    sql = reference_sql(_outfield(odd))[name]
    expected = duck_frame(_duck(odd), sql)
    actual = collect_frame(JOBS[name](spark, odd))
    assert_same_rows(actual, expected)
