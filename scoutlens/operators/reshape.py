"""Long-to-wide reshaping of scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def pivot_mean(
    df: DataFrame,
    keys: list[str],
    pivot_col: str,
    value_col: str,
    pivot_values: list[int],
) -> DataFrame:
    """One row per ``keys``; one DOUBLE column per pivot value holding the mean.

    Columns are named by the pivot value as text, in the order given, and are
    always present; a group with no value for one gets NULL. The values are
    passed in, so no discovery job runs, and the whole reshape is a single
    hash aggregate with map-side partial means: the shuffle carries one partial
    row per group and map task, however hot a key is.
    """
    aggs = [
        F.avg(F.when(F.col(pivot_col) == v, F.col(value_col))).alias(str(v))
        for v in pivot_values
    ]
    return df.groupBy(*keys).agg(*aggs)
