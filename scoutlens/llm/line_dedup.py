"""Remove runs of two or more lines that repeat across a corpus.

1. A text's lines are cut into chunks where a rolling hash over the last three
   line hashes divides by four. The cuts depend on these lines alone, so a
   passage is cut alike wherever it stands, and a line added above it shifts
   nothing. Chunks that stood before go as a whole.
2. What is left of a repeated passage are its edges, where chunks reach into
   other text, and runs too short to fill a chunk. There each line and the next
   one are a pair, and pairs that stood before go.

A passage thus goes from its first line to its last whatever surrounds it. "Stood
before" means in a document with a smaller id, or earlier in the same one without
overlap. The first place of each line stays. Hashes only find the candidates; the
bytes of each are compared with those of its first place.

Blank lines are in no chunk or pair; they go or stay with the line before them.

Everything is DataFrame expressions. Chunks and pairs travel as hashes first, and
with their text only if their hash repeats. First places are minima, gathered on
the map side, so a passage that a third of all documents share is one row per task
there; in the joins adaptive execution splits its rows.

NULL texts and documents with a NULL id stay as they are. Rows that share an id
and a text are one document. A text that only repeats others becomes empty; its
row stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def _split(docs: DataFrame) -> DataFrame:
    """``docs`` with its lines in ``_lines`` and the places of those that aren't blank in ``_full``."""
    return docs.withColumn("_lines", F.split("text", "\n", -1)).withColumn(
        "_full", F.expr(r"filter(sequence(0, size(_lines) - 1), i -> _lines[i] rlike '\\S')")
    )


def _places(docs: DataFrame) -> DataFrame:
    """Where each chunk of three lines or more and each pair of lines stands, and its hash.

    ``chunk`` is the first line of the chunk that a pair lies in; a pair across two
    chunks has a negative number of its own.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        "doc_id",
        F.xxhash64("text").alias("version"),
        F.expr(r"transform(filter(split(text, '\n', -1), line -> line rlike '\\S'), line -> xxhash64(line))").alias("lines"),
    )
    ends = """filter(sequence(1, size(lines)), i -> i = size(lines)
        or (i >= 3 and xxhash64(slice(lines, greatest(i - 2, 1), 3)) % 4 = 0))"""
    chunks = "transform(ends, (end, k) -> struct(coalesce(get(ends, k - 1), 0) as start, end))"
    runs = """flatten(transform(chunks, c -> concat(
        if(c.end - c.start > 2, array(struct(c.start as start, c.end - c.start as length, c.start as chunk)), array()),
        transform(sequence(c.start, c.end - 1), i -> struct(i as start, 2 as length, if(i + 2 <= c.end, c.start, -1 - i) as chunk)))))"""
    hashed = f"""transform(filter({runs}, r -> r.start + r.length <= size(lines)),
        r -> struct(r.start, r.length, r.chunk, xxhash64(slice(lines, r.start + 1, r.length)) as hash))"""
    return (
        texts.where("size(lines) > 1")
        .withColumn("ends", F.expr(ends))
        .withColumn("chunks", F.expr(chunks))
        .select("doc_id", "version", F.explode(F.expr(hashed)).alias("run"))
        .select(F.struct("doc_id", "version", "run.start", "run.length").alias("place"), "run.chunk", "run.hash")
    )


def _with(docs: DataFrame, found: DataFrame) -> DataFrame:
    """``docs`` with the one column that ``found`` has for a ``place``'s document."""
    per_document = found.groupBy(F.col("place.doc_id").alias("_of_doc"), F.col("place.version").alias("_of_version"))
    gathered = per_document.agg(F.collect_set("mark").alias("_marks"))
    of_document = (F.col("doc_id") == F.col("_of_doc")) & (F.col("_version") == F.col("_of_version"))
    return docs.withColumn("_version", F.xxhash64("text")).join(gathered, of_document, "left")


def mark_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_cut``: the text without repeated lines, its lines, and how many were removed."""
    places = _places(docs)
    first = places.groupBy("hash").agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1")
    overlaps = """place.doc_id = first.doc_id and place.version = first.version
        and place.start > first.start and place.start < first.start + first.length"""
    repeated = places.join(first, "hash").where(f"not ({overlaps})").withColumn("is_first", F.expr("place = first"))
    own_chunk = Window.partitionBy("place.doc_id", "place.version", "chunk")
    left = repeated.withColumn("gone", F.max(F.expr("place.length > 2 and not is_first")).over(own_chunk))
    marks = left.where("place.length > 2 or not gone").select(
        "place", F.struct("place.start", "place.length", "hash", "is_first").alias("mark")
    )
    with_body = """transform(_marks, m -> struct(
        struct(doc_id, _version as version, m.start, m.length) as place, m.hash, m.is_first,
        array_join(transform(slice(_full, m.start + 1, m.length), i -> _lines[i]), '\n') as body))"""
    bodies = (
        _split(_with(docs, marks))
        .select(F.explode_outer(F.expr(with_body)).alias("mark"))
        .where("mark is not null")
        .select("mark.*")
    )
    originals = bodies.where("is_first").select("hash", F.col("body").alias("first_body")).dropDuplicates(["hash"])
    removed = bodies.where("not is_first").join(originals, "hash").where("body = first_body")
    joined = _with(docs, removed.select("place", F.struct("place.start", "place.length").alias("mark"))).withColumnRenamed("_marks", "_removed")
    kept = _split(joined).withColumn(
        "_kept",
        F.expr(
            """if(_removed is null, _lines, flatten(transform(
                array_except(sequence(0, size(_full) - 1),
                    flatten(transform(_removed, r -> sequence(r.start, r.start + r.length - 1)))),
                k -> slice(_lines, if(k = 0, 0, _full[k]) + 1,
                    coalesce(get(_full, k + 1), size(_lines)) - if(k = 0, 0, _full[k])))))"""
        ),
    )
    lines = F.coalesce(F.size("_lines"), F.lit(0))
    cut = F.struct(
        F.when(F.col("_removed").isNull(), F.col("text")).otherwise(F.array_join("_kept", "\n")).alias("text"),
        F.greatest(lines, F.lit(0)).alias("n_lines"),
        F.when(F.col("text").isNull(), 0).otherwise(lines - F.size("_kept")).alias("n_removed"),
    )
    return kept.select(*docs.columns, cut.alias("_cut"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated runs of lines cut out of ``text``; all rows and columns stay."""
    return mark_repeats(docs).withColumn("text", F.col("_cut.text")).select(docs.columns)


def dedup_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without its repeated lines."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return mark_repeats(docs).select("doc_id", "_cut.n_lines", "_cut.n_removed", "_cut.text")
