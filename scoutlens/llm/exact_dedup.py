"""Exact duplicates: texts that are equal once runs of white space are read as one space.

1. Rows are grouped by a 128-bit hash of the text and, within it, by the text's
   bytes, so texts whose hashes collide are never taken for copies. Copies are
   merged before the shuffle: a text that a third of all rows repeat is sent once
   per task.
2. Each row finds its group by the hash alone; no text is sent for that. Only if
   different texts collided, the rows with their hashes are matched by the text.

Of equal texts the row with the smallest ``doc_id`` stays. NULL texts are empty
ones and copies of each other. Rows without an id are copies like any other, but
stay only where no row of the group has one. Rows that share an id stay or go
together. Extra columns are kept.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.session import checkpoint_dir


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; NULL is empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[ \\t-\\r]+", " ")


def mark_copies(docs: DataFrame, content_hash: Callable[[Column], Column] = F.md5) -> DataFrame:
    """``docs`` with a column ``_copy``: ``keep_id`` (the row that stays), ``group_size``, ``kept`` and ``text_sha256``."""
    checkpoint_dir(docs.sparkSession)
    body = normalised(F.col("text"))
    texts = docs.select("doc_id", content_hash(body).alias("_hash"), body.alias("_body"))
    merged = [F.min("doc_id").alias("_keep_id"), F.count("*").alias("_size")]
    groups = texts.groupBy("_hash", "_body").agg(*merged).drop("_body").checkpoint()
    collided = groups.groupBy("_hash").count().where("count > 1").select("_hash").checkpoint()

    rows = docs.withColumns({"_hash": content_hash(body), "_sha256": F.sha2(body, 256)})
    if collided.isEmpty():
        marked = rows.join(groups, "_hash")
    else:
        alone = rows.join(groups.join(collided, "_hash", "left_anti"), "_hash")
        told_apart = texts.join(collided, "_hash").groupBy("_hash", "_body").agg(*merged)
        others = rows.withColumn("_body", body).join(told_apart, ["_hash", "_body"]).drop("_body")
        marked = alone.unionByName(others)
    copy = F.struct(
        F.col("_keep_id").alias("keep_id"), F.col("_size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("_keep_id")).alias("kept"), F.col("_sha256").alias("text_sha256"),
    )
    return marked.select(*docs.columns, copy.alias("_copy"))


def keep_first(docs: DataFrame) -> DataFrame:
    """``docs`` without the copies of rows with a smaller id; all columns stay."""
    return mark_copies(docs).where("_copy.kept").select(docs.columns)


def dedup_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays for it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return mark_copies(docs).select("doc_id", "_copy.*")


#: The same result for a table ``documents`` of DuckDB.
EXACT_COPIES_SQL = r"""
WITH texts AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body FROM documents
)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = min(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM texts WINDOW same AS (PARTITION BY body)
"""
