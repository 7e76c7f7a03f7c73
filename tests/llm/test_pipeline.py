"""All stages in a row over made-up documents: bad texts, copies and shared passages among clean ones."""

import random
import tempfile

import corpus_pipeline


def test_stages(spark):
    rng = random.Random(12)
    words = [f"{a}{b}" for a in "bcdfghjklm" for b in ("ane", "orth", "ill", "und", "esk")]

    def text(count):
        return " ".join(rng.choices(words, k=count))

    passage = text(60)
    rows = [(i, text(120), "en", "s") for i in range(120)]
    rows += [(200 + i, " ".join(w + "%%%" for w in text(80).split()), "en", "s") for i in range(60)]
    rows += [(300, rows[5][1], "en", "s"), (301, rows[6][1] + " more", "en", "s")]  # copies
    rows += [(400 + i, f"{text(70)} {passage} {text(70)}", None, None) for i in range(3)]
    lines = "\n".join(text(30) for _ in range(4))
    rows += [(500 + i, lines, "en", "s") for i in range(3)]  # copies of several lines
    folder = tempfile.mkdtemp(prefix="scoutlens-corpus-")
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    docs.write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 0 if 200 <= i < 300 else 1, 0) for i, *_ in rows]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        kept.write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    left = {r.doc_id: r.text for r in docs.collect()}
    assert left.keys() == {*range(120), 400, 401, 402, 500}
    assert all(left[i] == text for i, text, *_ in rows[:120])
    assert passage in left[400] and len(left[401].split()) == len(left[402].split()) == 140
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()
    assert {p.doc_id for p in pieces} == left.keys()


def test_copies_leave_no_empty_documents(spark):
    text = "\n".join(f"line {k} of a text with several lines" for k in range(6))
    docs = spark.createDataFrame([(i, text) for i in range(1, 6)], "doc_id long, text string")
    for stage in (corpus_pipeline.cut_repeated_lines, corpus_pipeline.drop_near_duplicates):
        docs = stage(spark, docs, "")
    assert [tuple(r) for r in docs.collect()] == [(1, text)]


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
