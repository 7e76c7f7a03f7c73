"""Train/test splits and stratified folds with exact sizes.

Both are defined by ranks, and ranks come from ``exact_rank`` (bucketed, no
single-partition window), so the assignment depends only on the data and the
seed, never on how rows happen to be partitioned.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoutlens.operators.ranking import exact_rank

HASH_BUCKET_BITS = 10


def holdout_split(df: DataFrame, key_cols: list[str], seed: int = 0, test_fraction: float = 0.2) -> DataFrame:
    """Add ``part``: exactly ceil(test_fraction * n) rows are 'test'.

    Rows are ordered by a seeded 64-bit hash of their key; the first rows in
    that order form the test part. Not stratified.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    hashed = df.withColumn("_h", h)
    bucket = F.shiftrightunsigned(F.col("_h"), 64 - HASH_BUCKET_BITS)
    ranked = exact_rank(hashed, bucket, [F.col("_h"), *[F.col(c) for c in key_cols]], "_r")
    n = df.count()
    n_test = math.ceil(test_fraction * n - 1e-9)
    return ranked.withColumn("part", F.when(F.col("_r") < n_test, "test").otherwise("train")).drop("_h", "_r")


def _cum_fold_size(x: Column, f: int, k: int) -> Column:
    """g(x, f) = floor(x / k) * (f + 1) + min(x mod k, f + 1)."""
    return F.floor(x / k) * (f + 1) + F.least(x % k, F.lit(f + 1))


def stratified_folds(df: DataFrame, label_col: str, order_col: str, k: int = 10, n_buckets: int = 256) -> DataFrame:
    """Add ``fold`` (0..k-1) keeping each class's share in every fold, without shuffling.

    Classes are taken in order of first appearance by ``order_col``. For a
    class of m rows with o rows of earlier classes, its row of rank r goes to
    the first fold f with r < g(o + m, f) - g(o, f).
    """
    classes = df.groupBy(label_col).agg(F.min(order_col).alias("_first"), F.count(F.lit(1)).alias("_m"))
    # One row per class: a window over it is bounded by the number of classes.
    before = Window.orderBy("_first").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.withColumn("_o", F.coalesce(F.sum("_m").over(before), F.lit(0)))
    stats = df.agg(F.min(order_col).alias("lo"), F.max(order_col).alias("hi")).first()
    lo, hi = (stats["lo"] or 0), (stats["hi"] or 0)
    width = max(1, math.ceil((hi - lo + 1) / n_buckets))
    bucket = F.floor((F.col(order_col) - F.lit(lo)) / F.lit(width))
    ranked = exact_rank(df, bucket, [F.col(order_col)], "_r", group_cols=[label_col])
    joined = ranked.join(F.broadcast(classes), label_col)
    o, m, r = F.col("_o"), F.col("_m"), F.col("_r")
    fold = F.lit(k - 1)
    for f in range(k - 2, -1, -1):
        fold = F.when(r < _cum_fold_size(o + m, f, k) - _cum_fold_size(o, f, k), F.lit(f)).otherwise(fold)
    return joined.withColumn("fold", fold.cast("int")).drop("_first", "_m", "_o", "_r")
