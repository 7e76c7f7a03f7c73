"""Exact copies against DuckDB and against plain grouping, also with a hash that collides."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from frames import assert_same_rows, collect_frame, duck_frame
from scoutlens.llm import exact_dedup


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_documents(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{path}/documents.parquet')")
    assert_same_rows(collect_frame(exact_dedup.dedup_corpus(spark, path)), duck_frame(con, exact_dedup.EXACT_COPIES_SQL))


@pytest.mark.parametrize("content_hash", [F.md5, F.length], ids=["hash", "colliding hash"])
def test_odd_rows(spark, content_hash):
    rows = [(9, "a b"), (4, "a \t\n b"), (7, "a\vb"), (5, "b a"), (2, None), (3, ""), (6, " "), (None, "a b"), (None, "x y")]
    rows += [(8, "a b"), (10, "z" * 400_000), (11, "z" * 400_000), (12, "twice"), (12, "twice")]
    docs = spark.createDataFrame([(*r, "k", 1) for r in rows], "doc_id long, text string, keep_id string, group_size int")
    marked = exact_dedup.mark_copies(docs, content_hash)
    got = sorted((r.doc_id or -1, r._copy.keep_id, r._copy.group_size, r._copy.kept) for r in marked.collect() if r.text != "x y")
    assert got == [
        (-1, 4, 4, False), (2, 2, 2, True), (3, 2, 2, False), (4, 4, 4, True), (5, 5, 1, True), (6, 6, 1, True), (7, 4, 4, False),
        (8, 8, 1, True), (9, 4, 4, False), (10, 10, 2, True), (11, 10, 2, False), (12, 12, 2, True), (12, 12, 2, True),
    ]
    kept = exact_dedup.keep_first(docs)
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text) for r in kept.collect() if r.doc_id is None} == {(None, "x y")}


def test_empty_table(spark):
    assert exact_dedup.mark_copies(spark.createDataFrame([], "doc_id long, text string")).count() == 0
