"""Keep one row per key by an explicit preference order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def keep_best_per_key(df: DataFrame, keys: list[str], rank: list[Column]) -> DataFrame:
    """One row per ``keys``: the row whose ``rank`` tuple is largest.

    ``rank`` lists expressions compared left to right, larger wins and NULL
    counts as lowest; which of several rows tied in all of them is kept makes no
    difference if they cover the columns that are read later. NULL key values
    form their own group, as in a GROUP BY.

    One shuffle and one sort: the kept row is the one that no other row of its
    key precedes. Few rows repeat a key, so folding them before the shuffle
    would only add a second sort.
    """
    best_first = Window.partitionBy(*keys).orderBy(*[r.desc_nulls_last() for r in rank])
    return df.withColumn("_before", F.lag(F.lit(1)).over(best_first)).where("_before is null").drop("_before")
