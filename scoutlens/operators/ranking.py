"""Exact, partition-independent row ranks without a single-partition window.

A window with no PARTITION BY moves every row into one task. Instead, rows are
spread over a bounded number of buckets whose order agrees with the sort order;
each bucket is ranked in its own task, and each row adds the number of rows in
earlier buckets. The bucket-count table has at most ``n_buckets`` rows per
group, so broadcasting it has a proven size bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def bucket_by_bounds(x: Column, bounds: list) -> Column:
    """Number of sorted ``bounds`` that are <= x, as a balanced CASE tree."""

    def build(lo: int, hi: int) -> Column:
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(x < F.lit(bounds[mid]), build(lo, mid)).otherwise(build(mid + 1, hi))

    return build(0, len(bounds))


def exact_rank(
    df: DataFrame,
    bucket: Column,
    order: list[Column],
    rank_col: str,
    group_cols: list[str] | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 0-based rank of each row by ``order`` within ``group_cols``.

    ``bucket`` must be non-decreasing in ``order``: every row of a lower bucket
    sorts before every row of a higher one. Ties in ``order`` are broken
    arbitrarily, so pass a unique order for a deterministic result.
    """
    group_cols = group_cols or []
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *group_cols, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    joined = b.join(F.broadcast(offsets), [*group_cols, "_bucket"])
    within = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    return joined.withColumn(
        rank_col, (F.col("_offset") + F.row_number().over(within) - 1).cast("bigint")
    ).drop("_bucket", "_offset")


def range_bounds(df: DataFrame, column: str, n_buckets: int = DEFAULT_BUCKETS) -> list:
    """Approximate quantile boundaries of a numeric column (driver-side list).

    The boundaries become literals, so later recomputation of any partition
    assigns rows to the same buckets.
    """
    probs = [i / n_buckets for i in range(1, n_buckets)]
    qs = df.approxQuantile(column, probs, 1.0 / (4 * n_buckets))
    return sorted(set(q for q in qs if q is not None))


def rank_by_key(df: DataFrame, key_cols: list[str], rank_col: str, n_buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """0-based rank of rows ordered by ``key_cols`` ascending (first key numeric)."""
    bounds = range_bounds(df, key_cols[0], n_buckets)
    return exact_rank(
        df,
        bucket_by_bounds(F.col(key_cols[0]), bounds),
        [F.col(c).asc() for c in key_cols],
        rank_col,
    )
