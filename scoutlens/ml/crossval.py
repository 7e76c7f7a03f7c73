"""Fit a model per fold, score every row with the model that hasn't seen it.

A model is anything with ``fit(features, labels)`` on numpy arrays that returns
an object with ``predict(features) -> (scores, predictions)``, or a
``pyspark.ml`` ``Estimator``.

Models of the first kind are fitted on at most ``FIT_ROWS`` labelled rows,
picked by a seeded hash of ``row_id``; up to that many, all rows are used. Each
fold's model trains in a task of its own, so all folds run side by side, and
sees nothing but its own training rows, in the order of ``row_id``: how the
input is partitioned makes no difference. Scoring runs over all rows.
"""

from __future__ import annotations

import pickle
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FIT_ROWS = 10_000
PREDICTIONS = "row_id long, fold int, score double, prediction int"


def folds_in(data: DataFrame) -> int:
    return (data.agg(F.max("fold")).first()[0] or 0) + 1


def feature_rows(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A list column as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1).astype(float)


def fit_models(training: DataFrame, model, count: int) -> dict[int, object]:
    """Fit ``model`` once for each value 0 to ``count - 1`` of the column ``model``; values without rows are left out."""

    def fit(batches):
        batches = [b for b in batches if b.num_rows]
        if batches:
            own = pa.Table.from_batches(batches).sort_by("row_id")
            fitted = model.fit(feature_rows(own["features"]), own["label"].to_numpy().astype(float))
            yield pa.RecordBatch.from_arrays(
                [own["model"].combine_chunks()[:1], pa.array([pickle.dumps(fitted)], pa.binary())], ["model", "fitted"]
            )

    columns = training.select(F.col("model").cast("int"), "row_id", "label", "features")
    fitted = columns.repartitionById(count, F.col("model").cast("int")).mapInArrow(fit, "model int, fitted binary")
    return {r.model: pickle.loads(r.fitted) for r in fitted.collect()}


def bounded(data: DataFrame, rows: int = FIT_ROWS, seed: int = 0) -> DataFrame:
    """At most ``rows`` rows, the same ones however the data is stored."""
    return data.orderBy(F.xxhash64(F.lit(seed), "row_id"), "row_id").limit(rows)


def fit_on_all(data: DataFrame, model, rows: int = FIT_ROWS):
    """One model fitted on all of ``data``."""
    fitted = fit_models(bounded(data, rows).withColumn("model", F.lit(0)), model, 1)
    if not fitted:
        raise ValueError("there are no rows to fit a model on")
    return fitted[0]


def cross_val_predict(data: DataFrame, model, rows: int = FIT_ROWS) -> DataFrame:
    """row_id, fold, score and prediction of every row of ``data`` (row_id, fold, label, features)."""
    count = folds_in(data)
    if isinstance(model, Estimator):
        return _estimator_predict(data, model, count)
    others = F.filter(F.sequence(F.lit(0), F.lit(count - 1)), lambda k: k != F.col("fold"))
    fitted = fit_models(bounded(data, rows).withColumn("model", F.explode(others)), model, count)
    sent = data.sparkSession.sparkContext.broadcast(fitted)

    def score(batches):
        for batch in batches:
            folds = batch.column("fold").to_numpy()
            for fold in np.unique(folds):
                own = batch.filter(pa.array(folds == fold))
                if fold in sent.value:
                    scores, predictions = sent.value[fold].predict(feature_rows(own.column("features")))
                    yield pa.RecordBatch.from_arrays(
                        [own.column("row_id"), own.column("fold"), pa.array(scores, pa.float64()),
                         pa.array(predictions.astype(np.int32))],
                        ["row_id", "fold", "score", "prediction"],
                    )

    return data.select(F.col("row_id").cast("long"), F.col("fold").cast("int"), "features").mapInArrow(score, PREDICTIONS)


def _estimator_predict(data: DataFrame, estimator: Estimator, count: int) -> DataFrame:
    """Out-of-fold predictions of a ``pyspark.ml`` classifier, fitted on all rows of the other folds."""
    vectors = data.withColumn("features", array_to_vector("features"))
    labels = data.groupBy("fold").agg(F.collect_set("label").alias("labels")).collect()
    parts = []
    for fold in range(count):
        if len({label for r in labels if r.fold != fold for label in r.labels}) < 2:
            continue  # nothing to tell apart
        scored = estimator.fit(vectors.where(F.col("fold") != fold)).transform(vectors.where(F.col("fold") == fold))
        score = "probability" if "probability" in scored.columns else "rawPrediction"
        parts.append(scored.select("row_id", "fold", vector_to_array(score)[1].alias("score"), "prediction"))
    if not parts:
        return data.sparkSession.createDataFrame([], PREDICTIONS)
    return typed_predictions(reduce(DataFrame.unionByName, parts))


def typed_predictions(df: DataFrame) -> DataFrame:
    return df.select(
        F.col("row_id").cast("bigint"),
        F.col("fold").cast("int"),
        F.col("score").cast("double"),
        F.col("prediction").cast("int"),
    )
