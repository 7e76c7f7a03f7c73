"""Exact ranks, holdout sizes and folds do not depend on partitioning."""

import math
import random

from pyspark.sql import functions as F

from scoutlens.operators.ranking import rank_by_key
from scoutlens.operators.splits import holdout_split, stratified_folds


def _keys(spark, n=500, seed=3):
    rnd = random.Random(seed)
    rows = list({(rnd.randrange(10_000), rnd.randrange(10), float(rnd.randrange(2))) for _ in range(n)})
    return spark.createDataFrame(rows, "player_id long, position_id long, label double")


def test_rank_by_key_is_exact(spark):
    df = _keys(spark)
    ranked = rank_by_key(df, ["player_id", "position_id", "label"], "row_id", n_buckets=16).collect()
    expected = sorted((r.player_id, r.position_id, r.label) for r in ranked)
    got = sorted(ranked, key=lambda r: r.row_id)
    assert [r.row_id for r in got] == list(range(len(expected)))
    assert [(r.player_id, r.position_id, r.label) for r in got] == expected


def test_holdout_has_exact_size_and_ignores_partitioning(spark):
    df = _keys(spark)
    n = df.count()
    keys = ["player_id", "position_id", "label"]
    a = holdout_split(df, keys, seed=7)
    b = holdout_split(df.repartition(13), keys, seed=7)
    test_a = {tuple(r) for r in a.where(F.col("part") == "test").select(*keys).collect()}
    test_b = {tuple(r) for r in b.where(F.col("part") == "test").select(*keys).collect()}
    assert len(test_a) == math.ceil(0.2 * n)
    assert test_a == test_b
    other_seed = {tuple(r) for r in holdout_split(df, keys, seed=8).where(F.col("part") == "test").select(*keys).collect()}
    assert other_seed != test_a


def test_folds_partition_rows_and_keep_class_ratio(spark):
    df = rank_by_key(_keys(spark), ["player_id", "position_id", "label"], "row_id")
    folds = stratified_folds(df.repartition(7), "label", "row_id", k=10).collect()
    assert sorted(r.row_id for r in folds) == list(range(df.count()))
    per = {}
    for r in folds:
        per.setdefault((r.fold, r.label), 0)
        per[(r.fold, r.label)] += 1
    for label in (0.0, 1.0):
        sizes = [per.get((f, label), 0) for f in range(10)]
        assert max(sizes) - min(sizes) <= 1
