"""Splits, folds and fold metrics over the model matrix.

``model_input`` builds the matrix once with its fold and holdout part and
checkpoints it to the shared checkpoint folder, so every model fit and every
fold reads the same materialized rows (and a lost executor recomputes from the
checkpoint, not from the raw scores).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.operators.metrics import binary_metrics, mean_over_folds
from scoutlens.operators.splits import holdout_split as holdout_split_op
from scoutlens.operators.splits import stratified_folds as stratified_folds_op
from scoutlens.plans.features import encoded_profile, feature_table, model_matrix
from scoutlens.session import checkpoint_dir
from scoutlens.sources.tables import Tables

N_FOLDS = 10
MATRIX_KEY = ["player_id", "position_id", "label"]


def matrix_of(t: Tables, profiles: DataFrame | None = None) -> DataFrame:
    return model_matrix(feature_table(t) if profiles is None else encoded_profile(profiles, t.catalog.outfield))


def with_folds(matrix: DataFrame, k: int = N_FOLDS) -> DataFrame:
    return stratified_folds_op(matrix, "label", "row_id", k)


def with_holdout(matrix: DataFrame, seed: int = 0) -> DataFrame:
    return holdout_split_op(matrix, MATRIX_KEY, seed=seed)


def model_input(
    spark: SparkSession, data_dir: str, k: int = N_FOLDS, seed: int = 0, profiles: DataFrame | None = None
) -> DataFrame:
    """row_id, player_id, position_id, label, features, fold, part; checkpointed.

    ``profiles`` is the stored outfield pivot, for callers that use it as well.
    """
    matrix = checkpointed_matrix(spark, data_dir, profiles)
    folded = with_folds(matrix, k)
    parted = with_holdout(matrix, seed).select("row_id", "part")
    return folded.join(parted, "row_id").checkpoint(eager=True)


def checkpointed_matrix(spark: SparkSession, data_dir: str, profiles: DataFrame | None = None) -> DataFrame:
    """The model matrix, materialized once in the shared checkpoint folder."""
    checkpoint_dir(spark)
    return matrix_of(Tables(spark, data_dir), profiles).checkpoint(eager=True)


def holdout_split(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """row_id and part ('train' or 'test'): exactly ceil(0.2 n) test rows."""
    return with_holdout(checkpointed_matrix(spark, data_dir), seed).select("row_id", "part")


def stratified_folds(spark: SparkSession, data_dir: str, k: int = N_FOLDS) -> DataFrame:
    """row_id and fold: k unshuffled folds that keep the class ratio."""
    return with_folds(checkpointed_matrix(spark, data_dir), k).select("row_id", "fold")


def rule_scores(data: DataFrame) -> DataFrame:
    """The fixed rule: mean standardized rating (features after position), > 0 predicts 1."""
    attrs = F.slice(F.col("features"), 2, F.size("features") - 1)
    mean = F.aggregate(attrs, F.lit(0.0), lambda acc, x: acc + x) / F.size(attrs)
    return data.select(
        "row_id", "fold", "label", mean.alias("score"), F.when(mean > 0, 1).otherwise(0).alias("prediction")
    )


def fold_metrics_rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five metrics per fold for the mean-standardized-rating rule."""
    data = model_input(spark, data_dir)
    return binary_metrics(rule_scores(data), ["fold"]).select(
        F.col("fold").cast("int"), "metric", "value"
    )


def mean_fold_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rule-score metric averaged over folds and rounded half-even to 4 places."""
    per_fold = fold_metrics_rule_score(spark, data_dir)
    return mean_over_folds(per_fold, [])


# ---------------------------------------------------------------- reference SQL
# Template over the feature table SQL: {nonnull_all} and {feature_array} come
# from matrix_sql_parts().

FEATURE_MATRIX_SQL_TEMPLATE = """
WITH ft AS ({feature_table_sql})
SELECT CAST(row_number() OVER (ORDER BY player_id, position_id, potential_label) - 1 AS BIGINT) AS row_id,
       player_id, position_id, CAST(potential_label AS DOUBLE) AS label, {feature_array} AS features
FROM ft WHERE {nonnull_all}
"""

STRATIFIED_FOLDS_SQL_TEMPLATE = """
WITH m AS ({matrix_sql}),
cls AS (SELECT label, min(row_id) AS first, count(*) AS m FROM m GROUP BY label),
cls_o AS (SELECT *, COALESCE(sum(m) OVER (ORDER BY first ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o FROM cls),
r AS (SELECT m.row_id, row_number() OVER (PARTITION BY m.label ORDER BY m.row_id) - 1 AS r, c.o, c.m
      FROM m JOIN cls_o c USING (label)),
g AS (SELECT r.*, f, (floor((o + m) / {k}) * (f + 1) + least((o + m) % {k}, f + 1))
                    - (floor(o / {k}) * (f + 1) + least(o % {k}, f + 1)) AS cum
      FROM r, range({k}) t(f))
SELECT row_id, CAST(min(f) AS INTEGER) AS fold FROM g WHERE r < cum GROUP BY row_id
"""

FOLD_METRICS_RULE_SCORE_SQL_TEMPLATE = """
WITH m AS ({matrix_sql}), f AS ({folds_sql}),
s AS (SELECT m.row_id, f.fold, m.label, list_avg(m.features[2:]) AS score,
             CASE WHEN list_avg(m.features[2:]) > 0 THEN 1 ELSE 0 END AS prediction
      FROM m JOIN f USING (row_id)),
c AS (SELECT fold,
             count(*) FILTER (WHERE label = 1 AND prediction = 1)::DOUBLE AS tp,
             count(*) FILTER (WHERE label = 0 AND prediction = 1)::DOUBLE AS fp,
             count(*) FILTER (WHERE label = 1 AND prediction = 0)::DOUBLE AS fn,
             count(*)::DOUBLE AS n,
             count(*) FILTER (WHERE label = 1)::DOUBLE AS np, count(*) FILTER (WHERE label = 0)::DOUBLE AS nn
      FROM s GROUP BY fold),
a AS (SELECT p.fold, sum(CASE WHEN p.score > q.score THEN 1.0 WHEN p.score = q.score THEN 0.5 ELSE 0.0 END) AS wins
      FROM s p JOIN s q ON p.fold = q.fold AND p.label = 1 AND q.label = 0 GROUP BY p.fold),
w AS (SELECT c.fold,
             CASE WHEN np > 0 AND nn > 0 THEN COALESCE(a.wins, 0) / (np * nn) END AS roc_auc,
             CASE WHEN 2 * tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0.0 END AS f1,
             CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0.0 END AS precision,
             CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0.0 END AS recall,
             (n - fp - fn) / n AS accuracy
      FROM c LEFT JOIN a USING (fold))
SELECT CAST(fold AS INTEGER) AS fold, metric, value FROM w
UNPIVOT INCLUDE NULLS (value FOR metric IN (roc_auc, f1, precision, recall, accuracy))
"""

MEAN_FOLD_SCORE_SQL_TEMPLATE = """
SELECT metric, round_even(avg(value), 4) AS score, CAST(count(value) AS INTEGER) AS n_folds
FROM ({fold_metrics_sql}) x GROUP BY metric
"""


def matrix_sql_parts(ids: list[int]) -> dict[str, str]:
    return {
        "nonnull_all": " AND ".join(f'"{i}" IS NOT NULL' for i in ids),
        "feature_array": "[CAST(position_id AS DOUBLE), " + ", ".join(f'"{i}"' for i in ids) + "]",
    }
