"""Classifier comparison: out-of-fold predictions, leaderboard, importances.

Every model reads the same checkpointed model input (matrix + fold + holdout
part). Each model is fitted once per fold and all five metrics come from the
same predictions. Trees, boosters and the kernel machine are fitted on a bounded
sample of rows, one task per fold (see ``ml.crossval``).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.ml import trees
from scoutlens.ml.crossval import cross_val_predict, fit_on_all, typed_predictions
from scoutlens.ml.knn import knn_out_of_fold, nearest_neighbours
from scoutlens.ml.linear import ALL, fit_logistic, fold_standardizers, predict_logistic
from scoutlens.ml.svm import KernelSvm
from scoutlens.operators.metrics import binary_metrics, mean_over_folds
from scoutlens.operators.reshape import pivot_mean as pivot_mean_op
from scoutlens.operators.scaling import fit_scaler
from scoutlens.plans.assessments import attached_scores, drop_below_average, drop_goalkeepers
from scoutlens.plans.features import PROFILE_KEY, attribute_columns, complete_rows, feature_names, outfield_pivot, stored
from scoutlens.plans.validation import model_input
from scoutlens.sources.tables import Tables


def feature_labels(spark: SparkSession, data_dir: str) -> list[str]:
    """Names of the model features in matrix order (position, then attribute ids)."""
    return feature_names(outfield_pivot(Tables(spark, data_dir)).columns)


def _k(data: DataFrame) -> int:
    return data.agg(F.max("fold")).first()[0] + 1


def lr_out_of_fold(data: DataFrame, C: float = 1.0, transforms: dict | None = None) -> DataFrame:
    """All fold models of L2 logistic regression fitted together, then each row scored by its fold's model."""
    k = _k(data)
    weights = fit_logistic(data, list(range(k)), C=C, transforms=transforms)
    return typed_predictions(predict_logistic(data, weights, transforms))


def _input(spark: SparkSession, data_dir: str, data: DataFrame | None) -> DataFrame:
    return data if data is not None else model_input(spark, data_dir)


def cv_logistic_regression(spark: SparkSession, data_dir: str, data: DataFrame | None = None) -> DataFrame:
    """Out-of-fold predictions of L2 logistic regression (C = 1)."""
    return lr_out_of_fold(_input(spark, data_dir, data))


def cv_with_fold_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression cross-validated with the scaler refitted on each fold's training rows."""
    data = model_input(spark, data_dir)
    preds = lr_out_of_fold(data, transforms=fold_standardizers(data, _k(data)))
    per_fold = fold_metrics(preds, data, ["fold"])
    return mean_over_folds(per_fold, []).select("metric", "score")


def cv_decision_tree(spark: SparkSession, data_dir: str, data: DataFrame | None = None) -> DataFrame:
    """Out-of-fold predictions of one unpruned Gini tree."""
    return cross_val_predict(_input(spark, data_dir, data), trees.DecisionTree())


def cv_random_forest(spark: SparkSession, data_dir: str, data: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """Out-of-fold predictions of a 100-tree random forest."""
    return cross_val_predict(_input(spark, data_dir, data), trees.RandomForest(seed=seed))


def lr_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intercept and one weight per feature of L2 logistic regression on all rows."""
    w = fit_logistic(model_input(spark, data_dir), [ALL])[ALL]
    names = feature_labels(spark, data_dir)
    rows = [("intercept", float(w[0]))] + [(n, float(v)) for n, v in zip(names, w[1:])]
    return spark.createDataFrame(rows, "term string, coefficient double")


def importance_frame(spark: SparkSession, names: list[str], values: list[float | None]) -> DataFrame:
    """feature, importance and rank (by importance, NULL last, then feature position), one row per feature."""
    order = sorted(range(len(names)), key=lambda i: (values[i] is None, -(values[i] or 0.0), i))
    rows = [(names[i], values[i], rank) for rank, i in enumerate(order, 1)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def model_importances(spark: SparkSession, data_dir: str, model, data: DataFrame | None = None) -> DataFrame:
    """Ranked importances of any model that has them, fitted on the 80% training part.

    A ``pyspark.ml`` estimator is fitted on all of its rows, and its model must have
    ``featureImportances``; what another model's ``fit`` returns needs ``importances()``.
    """
    training = _input(spark, data_dir, data).where(F.col("part") == "train")
    if isinstance(model, Estimator):
        found = model.fit(training.withColumn("features", array_to_vector("features"))).featureImportances
        values = found.toArray().tolist() if isinstance(found, Vector) else found
    else:
        values = fit_on_all(training, model).importances().tolist()
    return importance_frame(spark, feature_labels(spark, data_dir), values)


def importance_tree(spark: SparkSession, data_dir: str, data: DataFrame | None = None) -> DataFrame:
    """Gini importances of one unpruned tree fitted on the training part."""
    return model_importances(spark, data_dir, trees.DecisionTree(), data)


def importance_forest(spark: SparkSession, data_dir: str, data: DataFrame | None = None, seed: int = 0) -> DataFrame:
    """Mean Gini importances of the random forest fitted on the training part."""
    return model_importances(spark, data_dir, trees.RandomForest(seed=seed), data)


def importance_split_count(spark: SparkSession, data_dir: str, data: DataFrame | None = None) -> DataFrame:
    """Split counts per feature of leaf-wise boosting fitted on the training part."""
    return model_importances(spark, data_dir, trees.LEAFWISE, data)


def importance_boosting(spark: SparkSession, data_dir: str, data: DataFrame | None = None) -> DataFrame:
    """Normalized impurity decrease per feature of gradient boosting fitted on the training part."""
    return model_importances(spark, data_dir, trees.GRADIENT_BOOSTING, data)


def fold_metrics(preds: DataFrame, data: DataFrame, group_cols: list[str]) -> DataFrame:
    labelled = preds.join(data.select("row_id", "label"), "row_id")
    return binary_metrics(labelled, group_cols)


def leaderboard(preds_by_model: dict[str, DataFrame], data: DataFrame) -> DataFrame:
    """(model, metric, score): fold metrics in one pass, averaged and rounded."""
    union = None
    for name, p in preds_by_model.items():
        tagged = p.withColumn("model", F.lit(name))
        union = tagged if union is None else union.unionByName(tagged)
    per_fold = fold_metrics(union, data, ["model", "fold"])
    return mean_over_folds(per_fold, ["model"]).select("model", "metric", "score")


def score_unlabeled_assessments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score outfield profiles that have no verdict yet with LR trained on the labelled matrix.

    The unlabelled profile is the mean per outfield attribute over clean
    outfield scores whose assessment key has no latest verdict, one row per
    (player, position), standardized with the labelled table's scaler. Labelled
    and unlabelled profiles come from one pass over the scores.
    """
    t = Tables(spark, data_dir)
    ids = t.catalog.outfield
    scores = drop_below_average(drop_goalkeepers(attached_scores(t))).fillna({"potential_label": "unlabelled"})
    profiles = stored(pivot_mean_op(complete_rows(scores, ids), PROFILE_KEY, "attribute_id", "attribute_value", ids))
    labelled = profiles.where("potential_label != 'unlabelled'")
    w = fit_logistic(model_input(spark, data_dir, profiles=labelled), [ALL])[ALL]
    scaler = fit_scaler(labelled, attribute_columns(ids))
    scaled = scaler.transform(profiles.where("potential_label = 'unlabelled'"))
    cols = attribute_columns(ids)
    complete = scaled.where(reduce(lambda a, b: a & b, [F.col(f"`{c}`").isNotNull() for c in cols]))
    matrix = complete.select(
        "player_id",
        "position_id",
        F.array(F.col("position_id").cast("double"), *[F.col(f"`{c}`") for c in cols]).alias("features"),
    )
    return predict_logistic(matrix, {ALL: w}, keep=("player_id", "position_id"))


def cv_knn(spark: SparkSession, data_dir: str, data: DataFrame | None = None, k: int = 5) -> DataFrame:
    """Out-of-fold predictions of a 5-nearest-neighbour vote (exact, Euclidean)."""
    return typed_predictions(knn_out_of_fold(_input(spark, data_dir, data), k))


def similar_players_knn(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five most similar other profiles of every profile by its standardized ratings."""
    data = model_input(spark, data_dir).withColumn(
        "ratings_only", F.slice(F.col("features"), 2, F.size("features") - 1)
    )
    nn = nearest_neighbours(data, F.col("ratings_only"), k, exclude="self")
    return nn.select("row_id", "rank", "neighbor_row_id", "distance")


# ---------------------------------------------------------------- reference SQL
# Templates over the model matrix and folds SQL.

CV_KNN_SQL_TEMPLATE = """
WITH m AS ({matrix_sql}), f AS ({folds_sql}),
x AS (SELECT m.*, f.fold FROM m JOIN f USING (row_id)),
d AS (SELECT q.row_id, q.fold, c.row_id AS cid, c.label,
             list_sum(list_transform(list_zip(q.features, c.features), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d2
      FROM x q JOIN x c ON q.fold <> c.fold),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY d2, cid) AS rk FROM d)
SELECT row_id, CAST(min(fold) AS INTEGER) AS fold, avg(label) AS score,
       CAST(CASE WHEN avg(label) > 0.5 THEN 1 ELSE 0 END AS INTEGER) AS prediction
FROM r WHERE rk <= 5 GROUP BY row_id
"""

SIMILAR_PLAYERS_KNN_SQL_TEMPLATE = """
WITH m AS ({matrix_sql}),
d AS (SELECT q.row_id, c.row_id AS neighbor_row_id,
             list_sum(list_transform(list_zip(q.features[2:], c.features[2:]), lambda p: (p[1] - p[2]) * (p[1] - p[2]))) AS d2
      FROM m q JOIN m c ON q.row_id <> c.row_id),
r AS (SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY d2, neighbor_row_id) AS rk FROM d)
SELECT row_id, CAST(rk AS INTEGER) AS rank, neighbor_row_id, sqrt(d2) AS distance FROM r WHERE rk <= 5
"""


def cv_adaboost(spark: SparkSession, data_dir: str, data: DataFrame | None = None) -> DataFrame:
    """Out-of-fold predictions of discrete AdaBoost (SAMME) over 50 Gini stumps."""
    return cross_val_predict(_input(spark, data_dir, data), trees.AdaBoost())


def cv_gradient_boosting(spark: SparkSession, data_dir: str, data: DataFrame | None = None) -> DataFrame:
    """Out-of-fold predictions of 100 depth-3 gradient-boosted regression trees on log loss."""
    return cross_val_predict(_input(spark, data_dir, data), trees.GRADIENT_BOOSTING)


def cv_boost_depthwise(spark: SparkSession, data_dir: str, data: DataFrame | None = None) -> DataFrame:
    """Out-of-fold predictions of second-order boosting grown level by level."""
    return cross_val_predict(_input(spark, data_dir, data), trees.DEPTHWISE)


def cv_boost_leafwise(spark: SparkSession, data_dir: str, data: DataFrame | None = None) -> DataFrame:
    """Out-of-fold predictions of second-order boosting grown by best leaf."""
    return cross_val_predict(_input(spark, data_dir, data), trees.LEAFWISE)


def cv_boost_symmetric(
    spark: SparkSession, data_dir: str, data: DataFrame | None = None, learning_rate: float = 0.03
) -> DataFrame:
    """Out-of-fold predictions of second-order boosting with symmetric (oblivious) trees."""
    return cross_val_predict(_input(spark, data_dir, data), trees.symmetric_boosting(learning_rate))


def cv_rbf_svm(spark: SparkSession, data_dir: str, data: DataFrame | None = None) -> DataFrame:
    """Out-of-fold predictions of a Gaussian-kernel SVM (C = 1, gamma from the data)."""
    return cross_val_predict(_input(spark, data_dir, data), KernelSvm())


# Model name -> out-of-fold prediction job, in leaderboard order.
CLASSIFIERS = {
    "lr": cv_logistic_regression,
    "knn": cv_knn,
    "svc": cv_rbf_svm,
    "cart": cv_decision_tree,
    "rf": cv_random_forest,
    "adaboost": cv_adaboost,
    "gbm": cv_gradient_boosting,
    "boost_depthwise": cv_boost_depthwise,
    "boost_leafwise": cv_boost_leafwise,
    "boost_symmetric": cv_boost_symmetric,
}


def run_concurrently(jobs: dict, max_workers: int | None = None) -> dict:
    """Run independent driver-side jobs from parallel threads.

    Iterative fits submit many small Spark jobs one after another; running the
    models side by side lets the scheduler overlap them instead of leaving the
    executors idle between one model's steps.
    """
    with ThreadPoolExecutor(max_workers=max_workers or len(jobs)) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: f.result() for name, f in futures.items()}


def compare_classifiers_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaderboard: ten classifiers x five metrics, mean over 10 stratified folds.

    Each model is fitted once per fold; all metrics come from the same
    checkpointed out-of-fold predictions, in one grouped pass. The ten models
    train concurrently over one shared, checkpointed model input.
    """
    data = model_input(spark, data_dir)
    preds = run_concurrently(
        {
            name: (lambda job=job: job(spark, data_dir, data).checkpoint(eager=True))
            for name, job in CLASSIFIERS.items()
        }
    )
    return leaderboard({name: preds[name] for name in CLASSIFIERS}, data)


def explain_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature importances of rf, boost_leafwise, cart and gbm fitted on the 80% training part."""
    data = model_input(spark, data_dir)
    parts = run_concurrently(
        {
            "rf": lambda: importance_forest(spark, data_dir, data),
            "boost_leafwise": lambda: importance_split_count(spark, data_dir, data),
            "cart": lambda: importance_tree(spark, data_dir, data),
            "gbm": lambda: importance_boosting(spark, data_dir, data),
        }
    )
    out = None
    for name, df in parts.items():
        tagged = df.select(F.lit(name).alias("model"), "feature", "importance", "rank")
        out = tagged if out is None else out.unionByName(tagged)
    return out
