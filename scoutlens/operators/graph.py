"""Connected components of links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scoutlens.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node that it is linked to over any number of links (``a``, ``b``).

    Each turn hangs every node's larger neighbours on its smallest neighbour,
    then its smaller ones; long chains shrink to stars in a few turns. Only
    minima per node are gathered, so a node may have any number of links. They are
    joined by sort and merge, never sent through the driver.
    """

    checkpoint_dir(links.sparkSession)

    def towards_least(edges: DataFrame, upwards: bool) -> DataFrame:
        """edges: node ``a`` with neighbour ``b``; upwards: rehang neighbours above a, else a and those below."""
        least = edges.groupBy(F.col("a").alias("of")).agg(F.min("b").alias("b_min"))
        least = least.select("of", F.least("of", "b_min").alias("root"))
        moved = edges.join(least.hint("merge"), edges.a == least.of).where("b > a" if upwards else "b <= a").select("b", "root")
        if not upwards:
            moved = moved.union(least.select(F.col("of"), F.col("root")))
        return moved.where("b != root").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct()
    edges = edges.checkpoint()
    before = None
    while (now := state(edges)) != before:
        before = now
        both = edges.union(edges.select("b", "a").toDF("a", "b"))
        edges = towards_least(towards_least(both, True), False).checkpoint()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
