"""Merkle manifest of a document table, and proofs that received rows belong to it.

Each row is a leaf: a SHA-256 digest over its fields. The leaves of one source,
in order of ``doc_id``, are hashed upwards in runs of three until one node is
left, the source's subroot; the subroots, in order of source, are hashed the
same way into one root. A row and its siblings on the way up are enough to
recompute that root, so a changed row is found without reading any other.

1. ``leaves`` digests the rows. Their places in their source come from a range
   partitioning and the counts of the ranges before, so a source may hold any
   share of the rows.
2. ``build`` stores the levels as rows that link a node to its ancestor
   ``LEVELS`` levels above, with the siblings in between. One task handles a
   block of at most 729 nodes. The number of jobs grows with the logarithm of
   the largest source.
3. ``verify`` climbs from every leaf with a recursive query: each turn follows the
   link to a higher node, appends the siblings on the way to the proof and folds
   them into the digest of the received row. Above the first block there are few
   nodes, so the rows that climb needn't be dealt out anew to find theirs.

NULL fields are told apart from empty ones; a NULL source is a source of its own
and comes first, as do NULL ids. Rows that share source and id are ordered by
digest. An empty table has no rows to verify. Extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlens.session import scratch_path

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
RUN = 3
LEVELS = 6
BLOCK = RUN**LEVELS
ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

#: Hashes a block's nodes ``up`` levels upwards, all levels lowest first. Gives the top's hash and, for each
#: node, its siblings on each level: those before and those after it or its ancestor.
_RAISED = f"""aggregate(
    slice(sequence(1, {LEVELS}), 1, up),
    array(own.hash),
    (levels, k) -> concat(levels, array(
        transform(sequence(0, (size(element_at(levels, -1)) - 1) div {RUN}),
            i -> sha2(array_join(slice(element_at(levels, -1), int({RUN} * i + 1), {RUN}), ''), 256)))),
    levels -> struct(
        element_at(levels, -1)[0] as hash,
        transform(own, (one, place) -> struct(one.node, one.hash, transform(slice(sequence(0, {LEVELS - 1}), 1, up), k ->
            transform(array(int(place / power({RUN}, k))), i -> struct(
                unhex(array_join(slice(levels[k], i - i % {RUN} + 1, i % {RUN}), '')) as before,
                unhex(array_join(slice(levels[k], i + 2, {RUN - 1} - i % {RUN}), '')) as after))[0]) as path)) as links))"""

#: Siblings along a path from end to end, and the digest that a node's digest leads to there.
_SIBLINGS = "aggregate({of}.path, X'', (all, s) -> concat(all, s.before, s.after))"
_FOLDED = "aggregate({of}.path, {digest}, (h, s) -> sha2(concat(lower(hex(s.before)), h, lower(hex(s.after))), 256))"

_CLIMB = f"""
WITH RECURSIVE climb(doc_id, leaf, node, subroot, siblings, folded) AS (
    SELECT l.node.doc_id, l.hash, l.parent, l.top, {_SIBLINGS.format(of="l")},
        {_FOLDED.format(of="l", digest="coalesce(l.node.received, l.hash)")}
    FROM {{leaves}} l
    UNION ALL
    SELECT c.doc_id, c.leaf, n.parent, coalesce(c.subroot, n.top), concat(c.siblings, {_SIBLINGS.format(of="n")}),
        {_FOLDED.format(of="n", digest="c.folded")}
    FROM climb c JOIN {{nodes}} n ON c.node = n.node
)
SELECT doc_id, leaf, subroot, sha2(lower(hex(siblings)), 256) AS proof_sha256, folded AS folded_root
FROM climb WHERE node = 'root'
"""


def row_digest(*fields: Column) -> Column:
    """SHA-256 over the fields' UTF-8 lengths and values; a NULL field counts as ``-``."""
    parts = []
    for field in fields:
        value = field.cast("string")
        parts.append(F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-")))
    return F.sha2(F.concat(*parts), 256)


def leaves(docs: DataFrame, received: Column | None = None) -> DataFrame:
    """source, doc_id, ``leaf`` and ``received``: the digest of the row as it arrived, NULL if that is the leaf.

    By default all rows arrived as they are.
    """
    leaf = row_digest(*(F.col(name) for name in FIELDS))
    changed = F.lit(None).cast("string") if received is None else F.nullif(received, leaf)
    return docs.select("source", "doc_id", leaf.alias("leaf"), changed.alias("received"))


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def _placed(rows: DataFrame, order: list[str], path: str) -> DataFrame:
    """``rows`` with their place by ``order`` within their ``tree``, from 0, and the tree's total."""
    ranged = rows.repartitionByRange("tree", *order).withColumn("part", F.spark_partition_id())
    within = Window.partitionBy("part", "tree").orderBy(*order)
    ranged = _stored(ranged.withColumn("place", F.row_number().over(within) - 1), path)
    parts = ranged.groupBy(F.col("tree").alias("of_tree"), F.col("part").alias("of_part")).agg(F.count("*").alias("n"))
    tree = Window.partitionBy("of_tree")
    before = F.sum("n").over(tree.orderBy("of_part")) - F.col("n")
    parts = parts.select("of_tree", "of_part", before.alias("before"), F.sum("n").over(tree).alias("total"))
    joined = ranged.join(parts, (F.col("tree") == F.col("of_tree")) & (F.col("part") == F.col("of_part")))
    return joined.withColumn("place", F.col("place") + F.col("before")).drop("part", "of_tree", "of_part", "before")


def _raise(level: DataFrame, folder: str, end: Column) -> tuple[DataFrame, list[DataFrame]]:
    """The top of each tree over the nodes of ``level`` (tree, node, place, total, hash), and the links to it by step.

    ``end`` names the node that a finished tree's top is linked to.
    """
    tops, links = [], []
    up = sum((F.col("total") > RUN**k).cast("int") for k in range(LEVELS))
    finished = F.col("total") <= BLOCK
    while not links or not level.isEmpty():
        own = F.sort_array(F.collect_list(F.struct("place", "hash", "node"))).alias("own")
        blocks = level.groupBy("tree", "total", F.expr(f"place div {BLOCK}").alias("place")).agg(own)
        higher = F.concat_ws(":", F.lit(len(links) + 1), "place", "tree")
        raised = blocks.withColumn("up", up).select(
            "tree", "total", "place", F.when(finished, end).otherwise(higher).alias("parent"), F.expr(_RAISED).alias("raised")
        )
        raised = _stored(raised, f"{folder}-{len(links)}").select("*", "raised.*")
        links.append(raised.select("parent", F.when(finished, F.col("hash")).alias("top"), F.inline("links")))
        tops.append(raised.where(finished).select("tree", F.col("parent").alias("node"), "hash"))
        total = F.expr(f"(total + {BLOCK - 1}) div {BLOCK}").alias("total")
        level = raised.where(~finished).select("tree", F.col("parent").alias("node"), "place", total, "hash")
    return reduce(DataFrame.union, tops), links


def build(rows: DataFrame, folder: str) -> tuple[DataFrame, DataFrame, str | None]:
    """Links of the leaves and of all nodes above, and the root (None without rows).

    ``rows`` comes from ``leaves``; ``folder`` is a new folder for the manifest's tables.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    rows = _stored(rows.withColumn("tree", tree), f"{folder}/leaves")
    placed = _placed(rows, ["doc_id", "leaf", "received"], f"{folder}/placed")
    level = placed.select("tree", F.struct("doc_id", "received").alias("node"), "place", "total", F.col("leaf").alias("hash"))
    subroots, (leaf_links, *links) = _raise(level, f"{folder}/sources", F.concat(F.lit("source"), "tree"))
    ordered = _placed(subroots.select(F.lit("").alias("tree"), "node", "hash"), ["node"], f"{folder}/subroots")
    top, higher = _raise(ordered, f"{folder}/top", F.lit("root"))
    root = top.first()
    return leaf_links, reduce(DataFrame.union, links + higher), root and root.hash


def verify(rows: DataFrame) -> DataFrame:
    """For each row of ``leaves``: subroot, root, digest of its proof, and the root that the received row leads to."""
    spark = rows.sparkSession
    folder = scratch_path(spark, "manifest")
    leaf_links, links, root = build(rows, folder)
    limit = spark.conf.get(ROW_LIMIT)
    spark.conf.set(ROW_LIMIT, "-1")  # the default stops a query at a million rows
    try:
        climbed = _stored(spark.sql(_CLIMB, leaves=leaf_links, nodes=links), f"{folder}/climbed")
    finally:
        spark.conf.set(ROW_LIMIT, limit)
    root = F.lit(root).cast("string")
    verified = F.coalesce(F.col("folded_root") == root, F.lit(False)).alias("verified")
    return climbed.select("doc_id", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", verified)
