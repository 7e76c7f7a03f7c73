"""Registry of the jobs by name, each a function of (spark, data_dir)."""

from __future__ import annotations

from scoutlens.plans import (
    activity,
    analytics,
    assessments,
    consensus,
    evaluation,
    features,
    history,
    incremental,
    ingest,
    landed,
    modeling,
    profiling,
    quality,
    scouting,
    styles,
    validation,
)
from scoutlens.streaming import incomplete
from scoutlens.streaming import jobs as streaming

_MODULES = [
    assessments, features, profiling, quality, analytics, ingest, validation, modeling,
    evaluation, styles, landed, scouting, activity, history, consensus, incremental, streaming, incomplete,
]

_NAMES = {
    assessments: ["clean_ratings", "latest_verdicts", "attach_labels", "exclude_goalkeepers", "exclude_below_average"],
    features: [
        "pivot_mean", "head_rows", "encode_label", "scaler_stats", "standardize", "build_feature_table",
        "build_goalkeeper_features", "feature_column_names", "feature_matrix",
    ],
    profiling: [
        "table_shape", "column_types", "missing_counts", "distinct_counts", "first_values",
        "profile_assessments", "position_value_counts", "label_value_counts", "approx_distinct_profile",
    ],
    quality: [
        "validate_ratings", "drop_duplicate_ratings", "duplicate_verdict_keys", "orphan_verdicts",
        "unmatched_ratings", "incomplete_assessments", "late_ratings",
    ],
    analytics: [
        "attribute_stats_by_position", "evaluator_workload", "evaluator_leniency", "inter_rater_agreement",
        "player_position_changes", "label_rate_by_position", "label_rate_by_evaluator", "match_coverage",
        "player_rating_trend", "competition_label_summary", "top_players_by_attribute",
        "approx_attribute_quantiles", "roc_auc_by_attribute", "attribute_label_correlation",
        "attribute_correlation_matrix", "verdict_mix_by_month",
    ],
    ingest: [
        "ingest_rating_exports", "ingest_label_exports", "quarantine_export_lines", "infer_export_schema",
        "build_features_from_exports",
    ],
    validation: ["holdout_split", "stratified_folds", "fold_metrics_rule_score", "mean_fold_score"],
    modeling: [
        "cv_logistic_regression", "cv_with_fold_scaling", "lr_coefficients", "score_unlabeled_assessments",
        "cv_knn", "similar_players_knn", "cv_decision_tree", "cv_random_forest", "cv_rbf_svm", "cv_adaboost",
        "cv_gradient_boosting", "cv_boost_depthwise", "cv_boost_leafwise", "cv_boost_symmetric",
        "importance_tree", "importance_forest", "importance_split_count", "importance_boosting",
        "compare_classifiers_cv", "explain_feature_importance",
    ],
    evaluation: [
        "evaluate_own_model", "calibration_by_model", "decision_threshold_by_model", "tune_classifiers",
        "backtest_by_month", "explain_own_model", "attribute_selection_path",
    ],
    styles: ["player_styles"],
    landed: ["score_landed_exports"],
    scouting: ["player_scouting_report", "scout_verdict_agreement"],
    activity: ["scouting_sessions", "distinct_players_by_period", "player_teams"],
    history: ["score_history", "point_in_time_features"],
    consensus: ["scout_consensus_iterative", "scout_offset_by_attribute_group"],
    incremental: ["refresh_feature_table_incremental"],
    streaming: [
        "stream_assessments_to_features", "stream_scout_hourly_counts", "stream_validate_ratings",
        "stream_late_rating_alerts", "stream_latest_verdicts", "stream_ingest_exports",
        "stream_watermarked_window_counts",
    ],
    incomplete: ["stream_incomplete_alerts"],
}

JOBS = {name: getattr(module, name) for module in _MODULES for name in _NAMES[module]}
