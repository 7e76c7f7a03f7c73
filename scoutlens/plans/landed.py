"""Score newly landed score files with a model that was fitted and saved before."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.ml.linear import ALL, fit_logistic, predict_logistic
from scoutlens.operators.scaling import ScalerModel, fit_scaler
from scoutlens.plans.features import attribute_columns, outfield_pivot, stored
from scoutlens.plans.ingest import ingest_rating_exports
from scoutlens.plans.validation import model_input
from scoutlens.session import scratch_path
from scoutlens.sources.tables import Tables

MODEL = "place int, term string, weight double, mean double, scale double"
PLAYER = ["player_id", "position_id"]


def save_verdict_model(spark: SparkSession, data_dir: str, path: str) -> None:
    """Fit the logistic regression on all labelled profiles and save its weights with the scaler's figures.

    The table has one row per term: intercept, position, then the attributes.
    """
    t = Tables(spark, data_dir)
    columns = attribute_columns(t.catalog.outfield)
    profiles = stored(outfield_pivot(t))
    weights = fit_logistic(model_input(spark, data_dir, profiles=profiles), [ALL])[ALL]
    scaler = fit_scaler(profiles, columns)
    terms = ["intercept", "position_id", *columns]
    rows = [(i, n, float(w), scaler.means.get(n), scaler.scales.get(n)) for i, (n, w) in enumerate(zip(terms, weights, strict=True))]
    spark.createDataFrame(rows, MODEL).coalesce(1).write.parquet(path)


def score_players(scores: DataFrame, model_path: str) -> DataFrame:
    """Probability of a highlighted verdict per player and position with a score for every attribute of the saved model."""
    saved = sorted(scores.sparkSession.read.parquet(model_path).collect())  # one row per term
    columns = [r.term for r in saved[2:]]
    scaler = ScalerModel(columns, {r.term: r.mean for r in saved[2:]}, {r.term: r.scale for r in saved[2:]})
    used = scores.where("player_id is not null and position_id != 1 and attribute_value is not null").where(
        F.col("attribute_id").isin([int(c) for c in columns])
    )
    means = [F.avg(F.when(F.col("attribute_id") == int(c), F.col("attribute_value"))).alias(c) for c in columns]
    profiles = used.groupBy(*PLAYER).agg(F.count("*").alias("n_scores"), *means).dropna(subset=columns)
    features = F.array(F.col("position_id").cast("double"), *[F.col(f"`{c}`") for c in columns]).alias("features")
    matrix = scaler.transform(profiles).select(*PLAYER, "n_scores", features)
    return predict_logistic(matrix, {ALL: np.array([r.weight for r in saved])}, keep=(*PLAYER, "n_scores"))


def score_landed_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None, model_path: str | None = None) -> DataFrame:
    """Predictions for the players in the landed score files, from raw lines to the table ``scored`` under ``out_dir``.

    ``model_path`` names a model saved before; without it one is fitted and saved under ``out_dir``.
    """
    out_dir = out_dir or scratch_path(spark, "landed-scores")
    if model_path is None:
        model_path = f"{out_dir}/model"
        save_verdict_model(spark, data_dir, model_path)
    landed = ingest_rating_exports(spark, data_dir, f"{out_dir}/ingested")
    score_players(landed, model_path).write.mode("overwrite").parquet(f"{out_dir}/scored")
    return spark.read.parquet(f"{out_dir}/scored")
