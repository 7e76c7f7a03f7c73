"""Reference SQL (DuckDB dialect) for the jobs whose result SQL can state.

Each statement reads the tables as views under their own names. The feature
jobs' statements depend on the outfield attribute ids, which come from the
attribute catalog; pass them in.
"""

from __future__ import annotations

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
from scoutlens.streaming import incomplete


def reference_sql(outfield_ids: list[int], n_folds: int = validation.N_FOLDS) -> dict[str, str]:
    parts = features.pivot_sql_parts(outfield_ids)
    pivot = features.OUTFIELD_PIVOT_SQL_TEMPLATE.format(attach_sql=assessments.ATTACH_LABELS_SQL, **parts)
    stats = features.SCALER_STATS_SQL_TEMPLATE.format(pivot_sql=pivot, **parts)
    table = features.FEATURE_TABLE_SQL_TEMPLATE.format(pivot_sql=pivot, stats_sql=stats, **parts)
    matrix = validation.FEATURE_MATRIX_SQL_TEMPLATE.format(
        feature_table_sql=table, **validation.matrix_sql_parts(outfield_ids)
    )
    folds = validation.STRATIFIED_FOLDS_SQL_TEMPLATE.format(matrix_sql=matrix, k=n_folds)
    rule_metrics = validation.FOLD_METRICS_RULE_SCORE_SQL_TEMPLATE.format(matrix_sql=matrix, folds_sql=folds)
    return {
        "clean_ratings": assessments.CLEAN_RATINGS_SQL,
        "latest_verdicts": assessments.LATEST_VERDICTS_SQL,
        "attach_labels": assessments.ATTACH_LABELS_SQL,
        "exclude_goalkeepers": assessments.EXCLUDE_GOALKEEPERS_SQL,
        "exclude_below_average": assessments.EXCLUDE_BELOW_AVERAGE_SQL,
        "pivot_mean": pivot,
        "scaler_stats": stats,
        "build_feature_table": table,
        "feature_matrix": matrix,
        "table_shape": profiling.TABLE_SHAPE_SQL,
        "missing_counts": profiling.MISSING_COUNTS_SQL,
        "distinct_counts": profiling.DISTINCT_COUNTS_SQL,
        "position_value_counts": profiling.POSITION_VALUE_COUNTS_SQL,
        "label_value_counts": profiling.LABEL_VALUE_COUNTS_SQL,
        "validate_ratings": quality.VALIDATE_RATINGS_SQL,
        "drop_duplicate_ratings": quality.DROP_DUPLICATE_RATINGS_SQL,
        "duplicate_verdict_keys": quality.DUPLICATE_VERDICT_KEYS_SQL,
        "orphan_verdicts": quality.ORPHAN_VERDICTS_SQL,
        "unmatched_ratings": quality.UNMATCHED_RATINGS_SQL,
        "incomplete_assessments": quality.INCOMPLETE_ASSESSMENTS_SQL,
        "late_ratings": quality.LATE_RATINGS_SQL,
        "attribute_stats_by_position": analytics.ATTRIBUTE_STATS_BY_POSITION_SQL,
        "evaluator_workload": analytics.EVALUATOR_WORKLOAD_SQL,
        "evaluator_leniency": analytics.EVALUATOR_LENIENCY_SQL,
        "inter_rater_agreement": analytics.INTER_RATER_AGREEMENT_SQL,
        "player_position_changes": analytics.PLAYER_POSITION_CHANGES_SQL,
        "label_rate_by_position": analytics.LABEL_RATE_BY_POSITION_SQL,
        "label_rate_by_evaluator": analytics.LABEL_RATE_BY_EVALUATOR_SQL,
        "match_coverage": analytics.MATCH_COVERAGE_SQL,
        "player_rating_trend": analytics.PLAYER_RATING_TREND_SQL,
        "competition_label_summary": analytics.COMPETITION_LABEL_SUMMARY_SQL,
        "top_players_by_attribute": analytics.TOP_PLAYERS_BY_ATTRIBUTE_SQL,
        "verdict_mix_by_month": analytics.VERDICT_MIX_BY_MONTH_SQL,
        "player_scouting_report": scouting.PLAYER_SCOUTING_REPORT_SQL,
        "scout_verdict_agreement": scouting.SCOUT_VERDICT_AGREEMENT_SQL,
        "score_history": history.SCORE_HISTORY_SQL,
        "point_in_time_features": history.point_in_time_sql(outfield_ids),
        "scouting_sessions": activity.SCOUTING_SESSIONS_SQL,
        "player_teams": activity.PLAYER_TEAMS_SQL,
        "stream_incomplete_alerts": incomplete.INCOMPLETE_ALERTS_SQL,
        "ingest_rating_exports": ingest.INGEST_RATING_EXPORTS_SQL,
        "ingest_label_exports": ingest.INGEST_LABEL_EXPORTS_SQL,
        "quarantine_export_lines": ingest.QUARANTINE_EXPORT_LINES_SQL,
        "stratified_folds": folds,
        "fold_metrics_rule_score": rule_metrics,
        "mean_fold_score": validation.MEAN_FOLD_SCORE_SQL_TEMPLATE.format(fold_metrics_sql=rule_metrics),
        "cv_knn": modeling.CV_KNN_SQL_TEMPLATE.format(matrix_sql=matrix, folds_sql=folds),
        "similar_players_knn": modeling.SIMILAR_PLAYERS_KNN_SQL_TEMPLATE.format(matrix_sql=matrix),
    }
