"""Approximate nearest neighbours by inner product, on robustly pruned graphs.

Vectors are dealt to shards of bounded size. Each shard is a directed graph in
which a greedy search finds its way: vectors join in batches, a search in the
graph so far proposes neighbours for each, and of these only diverse ones are
kept. A candidate goes if it lies closer, by a factor ``RELAX``, to a neighbour
already kept than to the vector itself, so some long edges survive. Queries
follow the edges in every shard with a beam of the best vectors seen, and the
shards' results are merged.

The largest inner product is the smallest distance once each vector gets one
more component that brings all to the same length. Equal vectors are one node
that knows its ``k + 1`` smallest ids, so any number of copies does no harm.
Scores are computed anew in double precision.

Vectors that are NULL, zero, or hold a NULL, NaN or infinite component take no
part, neither as queries nor as results. Rows repeated in full count once.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlens.session import checkpoint_dir

NEAREST = 20
SHARD_VECTORS = 16_384
QUERY_BLOCK = 4_096
QUERY_SHARE = 20  # every 20th vector is a query
DEGREE = 32
BUILD_BEAM, SEARCH_BEAM = 64, 160
RELAX = 1.2
BATCH = 512

FOUND = "query_id long, vec_id long, score double"


def beam_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``beam`` nearest nodes that greedy search finds for each query, nearest first, and their squared distances.

    ``edges`` has one row per node, filled up with -1. All queries take their
    steps together: each expands its nearest node not yet expanded.
    """
    count, nodes = len(queries), len(edges)
    ids = np.full((count, beam), -1)
    distances = np.full((count, beam), np.inf, np.float32)
    expanded = np.ones((count, beam), bool)
    seen = np.zeros((count, nodes + 1), bool)
    seen[:, [0, nodes]] = True  # the last entry stands for missing edges, written -1
    ids[:, 0], expanded[:, 0] = 0, False
    distances[:, 0] = ((queries - vectors[0]) ** 2).sum(axis=1)
    active = np.arange(count)
    while len(active):
        place = np.argmin(expanded[active], axis=1)
        expanded[active, place] = True
        near = edges[ids[active, place]]
        new = ~seen[active[:, None], near]
        seen[active[:, None], near] = True
        steps = vectors[near] - queries[active, None]
        far = np.where(new, np.einsum("qed,qed->qe", steps, steps), np.inf).astype(np.float32)
        all_far = np.concatenate([distances[active], far], axis=1)
        best = np.argpartition(all_far, beam - 1, axis=1)[:, :beam]
        best = np.take_along_axis(best, np.argsort(np.take_along_axis(all_far, best, 1), axis=1), 1)
        distances[active] = np.take_along_axis(all_far, best, 1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], near], axis=1), best, 1)
        done = np.concatenate([expanded[active], ~new], axis=1)
        expanded[active] = np.take_along_axis(done, best, 1) | np.isinf(distances[active])
        active = active[~expanded[active].all(axis=1)]
    return ids, distances


def prune(vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """For each node, up to ``DEGREE`` diverse candidates, nearest first; -1 where there are fewer."""
    own = vectors[candidates]
    steps = own - vectors[nodes][:, None]
    far = np.einsum("ncd,ncd->nc", steps, steps)
    far[(candidates < 0) | (candidates == nodes[:, None])] = np.inf
    order = np.argsort(far, axis=1)
    candidates, far = np.take_along_axis(candidates, order, 1), np.take_along_axis(far, order, 1)
    own = np.take_along_axis(own, order[..., None], 1)
    squares = np.einsum("ncd,ncd->nc", own, own)
    between = squares[:, :, None] + squares[:, None] - 2 * own @ own.transpose(0, 2, 1)
    alive = np.isfinite(far)
    kept = np.full((len(nodes), DEGREE), -1)
    rows = np.arange(len(nodes))
    for k in range(DEGREE):
        chosen = np.argmax(alive, axis=1)
        some = alive[rows, chosen]
        if not some.any():
            break
        kept[some, k] = candidates[rows, chosen][some]
        alive &= RELAX**2 * between[rows, chosen] > far
        alive[rows, chosen] = False
    return kept


def build_graph(vectors: np.ndarray) -> np.ndarray:
    """Edges of the search graph over ``vectors`` (two or more components a row), entered at node 0."""
    total, width = len(vectors), DEGREE * 3 // 2
    edges = np.full((total, width), -1)
    size = 1
    while size < total:
        new = np.arange(size, min(size + min(size, BATCH), total))
        found, _ = beam_search(vectors, edges[:size], vectors[new], min(BUILD_BEAM, size))
        peers = np.broadcast_to(new, (len(new), len(new))) if len(new) <= DEGREE else np.zeros((len(new), 0), int)
        edges[new, :DEGREE] = prune(vectors, new, np.concatenate([found, peers], axis=1))
        back = np.repeat(new, DEGREE), edges[new, :DEGREE].ravel()
        sources, targets = back[0][back[1] >= 0], back[1][back[1] >= 0]
        size = new[-1] + 1
        order = np.argsort(targets, kind="stable")
        sources, targets = sources[order], targets[order]
        while len(targets):
            nodes, first, counts = np.unique(targets, return_index=True, return_counts=True)
            place = np.arange(len(targets)) - np.repeat(first, counts)
            now = place < DEGREE
            incoming = np.full((len(nodes), DEGREE), -1)
            incoming[np.repeat(np.arange(len(nodes)), counts)[now], place[now]] = sources[now]
            _link(vectors, edges, nodes, incoming)
            sources, targets = sources[~now], targets[~now]
    return edges


def _link(vectors: np.ndarray, edges: np.ndarray, nodes: np.ndarray, incoming: np.ndarray) -> None:
    """Add edges from ``nodes`` to ``incoming``; where there's no room for all, prune old and new together."""
    together = np.concatenate([edges[nodes], incoming], axis=1)
    together = -np.sort(-together, axis=1)
    together[:, 1:][together[:, 1:] == together[:, :-1]] = -1
    together = -np.sort(-together, axis=1)
    width = edges.shape[1]
    full = together[:, width] >= 0
    edges[nodes[~full]] = together[~full, :width]
    edges[nodes[full]] = -1
    for part in np.array_split(np.flatnonzero(full), full.sum() // BATCH + 1):
        edges[nodes[part], :DEGREE] = prune(vectors, nodes[part], together[part])


def _rows(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def _index(shard: pa.Table) -> pa.Table:
    """A shard's nodes with their edges, in an order that doesn't depend on how rows arrive."""
    shard = shard.sort_by([("order", "ascending"), ("first_id", "ascending")])
    vectors = _rows(shard["vector"]).astype(np.float32)
    squares = (vectors.astype(float) ** 2).sum(axis=1)
    level = np.sqrt(np.maximum(squares.max() - squares, 0)).astype(np.float32)
    edges = build_graph(np.column_stack([vectors, level]))
    edges = pa.FixedSizeListArray.from_arrays(pa.array(edges.astype(np.int32).ravel()), edges.shape[1])
    edges = edges.cast(pa.list_(pa.int32()))
    return pa.table(
        [shard["shard"], shard["vector"], shard["ids"], np.arange(len(shard)), edges],
        pa.schema(
            [
                ("shard", pa.int32()),
                ("vector", pa.list_(pa.float64())),
                ("ids", pa.list_(pa.int64())),
                ("node", pa.int32()),
                ("edges", pa.list_(pa.int32())),
            ]
        ),
    )


def _search(nearest: int):
    def search(index: pa.Table, queries: pa.Table) -> pa.Table:
        """The nearest ids of one shard for one block of queries."""
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(index) and len(queries):
            index = index.sort_by("node")
            exact = _rows(index["vector"]).astype(float)
            squares = (exact**2).sum(axis=1)
            level = np.sqrt(np.maximum(squares.max() - squares, 0))
            vectors = np.column_stack([exact, level]).astype(np.float32)
            edges, ids = _rows(index["edges"]).astype(np.int64), index["ids"].to_pylist()
            for start in range(0, len(queries), BATCH):
                some = queries.slice(start, BATCH)
                wanted = _rows(some["vector"]).astype(float)
                extended = np.column_stack([wanted, np.zeros(len(some))]).astype(np.float32)
                found, _ = beam_search(vectors, edges, extended, min(SEARCH_BEAM, len(index)))
                scores = np.einsum("qbd,qd->qb", exact[found], wanted)
                scores[found < 0] = -np.inf
                for query, nodes, own in zip(some["query_id"].to_pylist(), found, scores, strict=True):
                    best = np.argsort(-own, kind="stable")
                    last = own[best[min(nearest, len(best) - 1)]]
                    rows = [(-own[k], i) for k in best if own[k] >= last and nodes[k] >= 0 for i in ids[nodes[k]]]
                    for score, i in sorted(r for r in rows if r[1] != query)[:nearest]:
                        out["query_id"].append(query)
                        out["vec_id"].append(i)
                        out["score"].append(-score)
        return pa.table(out, pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]))

    return search


def usable(vectors: DataFrame) -> DataFrame:
    """vec_id and vector of the rows that take part."""
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (
        vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
        .where(F.col("vec_id").isNotNull() & sound & F.exists("vector", lambda x: x != 0))
        .distinct()
    )


def build_index(vectors: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """The search graphs: one row per distinct vector with its shard, node number, edges and smallest ids."""
    by_vector = Window.partitionBy("vector").orderBy("vec_id")
    distinct = (
        vectors.withColumn("place", F.row_number().over(by_vector))
        .where(F.col("place") <= nearest + 1)
        .groupBy("vector")
        .agg(F.array_sort(F.collect_list("vec_id")).alias("ids"))
        .withColumn("first_id", F.col("ids")[0])
        .withColumn("order", F.xxhash64("first_id"))
        .checkpoint()
    )
    shards = -(-distinct.count() // SHARD_VECTORS) or 1
    dealt = distinct.withColumn("shard", F.pmod("order", F.lit(shards)).cast("int"))
    return dealt.groupBy("shard").applyInArrow(
        _index, "shard int, vector array<double>, ids array<long>, node int, edges array<int>"
    )


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, nearest: int = NEAREST) -> DataFrame:
    """query_id, rank, vec_id and score of the ``nearest`` vectors found for each query but itself."""
    checkpoint_dir(vectors.sparkSession)
    index = build_index(usable(vectors), nearest).checkpoint()
    shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    blocks = -(-queries.count() // QUERY_BLOCK) or 1

    def to_each(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    placed = index.withColumn("block", to_each(blocks))
    asked = usable(queries).withColumnRenamed("vec_id", "query_id")
    asked = asked.withColumn("block", F.pmod(F.xxhash64("query_id"), F.lit(blocks)).cast("int"))
    everywhere = asked.withColumn("shard", to_each(shards))
    found = placed.groupBy("shard", "block").cogroup(everywhere.groupBy("shard", "block")).applyInArrow(
        _search(nearest), FOUND
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= nearest)
        .select("query_id", "rank", "vec_id", "score")
    )


def search_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every 20th vector of ``embeddings``."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % QUERY_SHARE == 0))
