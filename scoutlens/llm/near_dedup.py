"""Classes of near-duplicate documents from DartMinHash signatures.

A document is the set of its runs of five words. Hashed darts fall on the region
that each run spans (its weight wide, time high); the dart's hash says which of
the signature's coordinates it counts for, and each coordinate keeps its
earliest dart. Two documents keep the same dart with a probability equal to
their weighted Jaccard similarity. Only about ``COORDINATES * log(COORDINATES)``
darts are thrown for a document, however long it is.

1. Documents with equal sets are copies; the one with the smallest id stands for
   all of them from here on.
2. Bands of coordinates are bucket keys. In each bucket every document is
   compared with one of them, the hub, by exact similarity; links build
   components. The hub is the document that shares most of its runs with others,
   the least edited of a group of near copies, so most of a group takes one
   comparison each.
3. Where a bucket still holds several components, every document outside the
   hub's is compared with those of all other components. No other pair can
   change a class, so the classes are those of comparing all pairs.

A class is what hangs together by such links.

A pair is left out only if it can't be similar: two documents have at most those
runs in common that each shares with any other, which rules out pairs that have
been edited in different places, and texts that quote the same passage. Counts of
runs per cell, a fixed part of all hashes, bound the common ones more closely. A
128-bit sketch rules out the rest.

``duplicate_classes`` returns one row per document id with its class, the
smallest id in it. With the defaults a pair at similarity 0.8 shares a bucket
with probability 1 - 5e-8. Shorter texts than five words are one run; documents
without words, and NULL ids, are in no class but their own. Rows that share an
id are one document.

Both sides of every join grow with the documents, so all are sort-merge joins:
a broadcast would gather millions of ids on the driver first.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from scoutlens.llm.packed import RETURNED, dealt, from_planes, to_documents
from scoutlens.llm.words import Words, mix, read_words, text_blocks, window_hashes
from scoutlens.operators.graph import components
from scoutlens.session import checkpoint_dir

RUN_WORDS = 5
SIMILARITY = 0.8
COORDINATES, BANDS = 128, 32
SPARE = 3.0  # darts beyond those that fill all coordinates on average, as a logarithm
#: Differing bits of two 128-bit sketches: 12.8 are expected at similarity 0.8, with a deviation of 3.4.
SKETCH_BITS = 36
CELLS = 128
#: Documents outside the hub's component that one task compares with a bucket, on average.
TASK_ROWS = 4096

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def runs(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct runs of five words as sorted hashes, and where each text's begin."""
    hashes, whole = window_hashes(words, RUN_WORDS)
    counts = np.diff(words.begins)
    text = np.repeat(np.arange(len(counts)), counts)
    for length in range(1, RUN_WORDS):
        short = np.flatnonzero(counts == length)
        if len(short):
            first = words.begins[short]
            hashes[first] = window_hashes(words, length)[0][first]
            whole[first] = True
    hashes, text = hashes[whole], text[whole]
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], np.searchsorted(text[new], np.arange(len(counts) + 1))


def signatures(elements: np.ndarray, weights: np.ndarray, begins: np.ndarray, size: int = COORDINATES) -> np.ndarray:
    """Earliest dart per coordinate for weighted sets that stand end to end; an empty set's row is zero.

    Weights from 0 to 1 are one region, from 1 to 2, 2 to 4 and so on the next.
    In each that an element reaches, its darts arrive at random times, one per
    unit of time and weight; those beyond its own weight miss. They depend on
    element and region alone, so sets that share it see the same darts.
    """
    sets = len(begins) - 1
    owner = np.repeat(np.arange(sets), np.diff(begins))
    totals = np.bincount(owner, weights, sets)
    regions = np.maximum(np.ceil(np.log2(weights)), 0).astype(np.int64) + 1
    region = np.arange(regions.sum()) - np.repeat(np.cumsum(regions) - regions, regions)
    elements, weights, owner = (np.repeat(x, regions) for x in (elements, weights, owner))
    low = np.where(region == 0, 0.0, np.exp2(region - 1))
    width = np.maximum(low, 1)
    limits = size * (np.log(size) + SPARE) / np.maximum(totals, 1e-300)
    best, darts = np.full(sets * size, np.inf), np.zeros(sets * size, np.uint64)
    todo = totals > 0
    while todo.any():
        alive = np.flatnonzero(todo[owner])
        state = mix(elements[alive] ^ mix(region[alive].astype(np.uint64)))
        times = np.zeros(len(alive))
        while len(alive):
            state = mix(state + _GOLDEN)
            times = times - np.log(((state >> np.uint64(11)).astype(float) + 1) / 2**53) / width[alive]
            arrived = times < limits[owner[alive]]
            alive, state, times = alive[arrived], state[arrived], times[arrived]
            places = mix(state ^ _GOLDEN)
            hit = low[alive] + (places >> np.uint64(11)).astype(float) / 2**53 * width[alive] < weights[alive]
            slots = owner[alive[hit]] * size + (places[hit] % np.uint64(size)).astype(np.int64)
            np.minimum.at(best, slots, times[hit])
            kept = times[hit] == best[slots]
            darts[slots[kept]] = state[hit][kept]
        todo &= np.isinf(best.reshape(sets, size)).any(axis=1)
        limits[todo] *= 2
    return darts.reshape(sets, size)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each document with words: a hash of its set, the set's size, bucket keys and a sketch."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            elements, begins = runs(read_words(block))
            sizes = np.diff(begins)
            found = signatures(elements, np.ones(len(elements)), begins)
            upto = np.append(np.zeros(1, np.uint64), np.cumsum(mix(elements)))
            content = mix(upto[begins[1:]] - upto[begins[:-1]] + sizes.astype(np.uint64))
            keys = np.zeros((len(sizes), BANDS), np.uint64)
            for column in found.reshape(len(sizes), BANDS, -1).transpose(2, 0, 1):
                keys = mix(keys * _GOLDEN + column)
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64))
            sketch = np.packbits((found & np.uint64(1)).astype(np.uint8), axis=1).view(np.int64)
            some = np.flatnonzero(sizes)
            bands = pa.ListArray.from_arrays(
                np.arange(0, len(some) * BANDS + 1, BANDS, dtype=np.int32), pa.array(keys[some].view(np.int64).ravel())
            )
            ids = batch.column("doc_id").slice(block.first, len(sizes)).take(pa.array(some))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(content[some].view(np.int64)), pa.array(sizes[some]), bands,
                 pa.array(sketch[some, 0]), pa.array(sketch[some, 1])],
                ["doc_id", "content", "size", "bands", "sketch_a", "sketch_b"],
            )


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's elements, and how many of them lie in each cell."""
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            elements, begins = runs(read_words(block))
            count = len(begins) - 1
            packed = [elements[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
            place = np.repeat(np.arange(count), np.diff(begins)) * CELLS + (elements % np.uint64(CELLS)).astype(np.int64)
            cells = pa.ListArray.from_arrays(
                np.arange(0, count * CELLS + 1, CELLS, dtype=np.int32),
                pa.array(np.bincount(place, minlength=count * CELLS).astype(np.int32)),
            )
            ids = batch.column("doc_id").slice(block.first, count)
            yield pa.RecordBatch.from_arrays([ids, pa.array(packed, pa.binary()), cells], ["doc_id", "elements", "cells"])


def _shared_counts(sets: DataFrame) -> DataFrame:
    """of_doc and ``lone``: how many elements of a document no other one has.

    Elements travel as 32 bits; two that look alike only make a count too small.
    """
    parts = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def send(batches):
        for batch in batches:
            packed = batch.column("elements").to_pylist()
            elements = np.frombuffer(b"".join(packed), np.uint64)
            ids = np.repeat(batch.column("doc_id").to_numpy(), [len(p) // 8 for p in packed])
            rows = [(k, h, d) for k, (h, d) in enumerate(dealt(elements, elements, ids, parts, np.uint32)) if h]
            arrays = [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int32(), pa.binary(), pa.binary()])]
            yield pa.RecordBatch.from_arrays(arrays, ["part", "hashes", "docs"])

    def received(batches, kind):
        batches = list(batches)
        table = pa.Table.from_batches(batches) if batches else pa.table({"hashes": [], "docs": []})
        return from_planes(table["hashes"].to_pylist(), kind), from_planes(table["docs"].to_pylist(), np.int64)

    def tally(batches):
        elements, docs = received(batches, np.uint32)
        _, first, times = np.unique(elements, return_index=True, return_counts=True)
        own, lone = np.unique(docs[first[times == 1]], return_counts=True)
        if len(own):
            yield to_documents(own, lone.astype(np.uint32), parts)

    def add(batches):
        lone, docs = received(batches, np.uint32)
        own, places = np.unique(docs, return_inverse=True)
        sums = np.bincount(places, lone, len(own)).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), pa.array(sums)], ["doc_id", "lone"])

    sent = sets.select("doc_id", "elements").mapInArrow(send, RETURNED)
    counted = sent.repartitionById(parts, F.col("part")).mapInArrow(tally, RETURNED)
    return counted.repartitionById(parts, F.col("part")).mapInArrow(add, "doc_id long, lone long")


@F.arrow_udf(DoubleType())
def _jaccard(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left, right, strict=True):
        a, b = np.frombuffer(a.as_py(), np.uint64), np.frombuffer(b.as_py(), np.uint64)
        both = len(np.intersect1d(a, b, assume_unique=True))
        out.append(both / max(len(a) + len(b) - both, 1))
    return pa.array(out, pa.float64())


def duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """doc_id and class_id of every document id."""
    checkpoint_dir(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    described = texts.where("doc_id is not null").mapInArrow(
        _describe, "doc_id long, content long, size long, bands array<long>, sketch_a long, sketch_b long"
    )
    described = described.checkpoint()
    copies = described.groupBy("content").agg(F.min("doc_id").alias("doc_id"))
    single = described.join(copies.hint("merge"), ["content", "doc_id"], "left_semi").dropDuplicates(["content"])
    members = single.select("doc_id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").count().where("count > 1").select("bucket")
    together = members.join(shared.hint("merge"), "bucket").checkpoint()

    needed = together.select("doc_id").distinct()
    sets = texts.join(needed.hint("merge"), "doc_id").mapInArrow(_sets, "doc_id long, elements binary, cells array<int>").checkpoint()
    elements = sets.select("doc_id", "elements")
    known = single.join(_shared_counts(sets).hint("merge"), "doc_id", "left").withColumn("common", F.expr("size - coalesce(lone, 0)"))
    known = known.join(sets.select("doc_id", "cells").hint("merge"), "doc_id").select(
        "doc_id", F.struct("doc_id", "size", "common", "sketch_a", "sketch_b", "cells").alias("one")
    )
    known = known.checkpoint()
    share = (F.col("one.common") / F.col("one.size")).alias("share")

    def could_match(a: str, b: str) -> str:
        differ = f"bit_count({a}.sketch_a ^ {b}.sketch_a) + bit_count({a}.sketch_b ^ {b}.sketch_b)"
        in_cells = f"aggregate(zip_with({a}.cells, {b}.cells, (x, y) -> least(x, y)), 0, (total, x) -> total + x)"
        enough = [f"{c} >= {similarity} * ({a}.size + {b}.size - {c}) - 1e-6" for c in (f"least({a}.common, {b}.common)", in_cells)]
        return f"{differ} <= {SKETCH_BITS} and {' and '.join(enough)}"

    def similar(pairs: DataFrame) -> DataFrame:
        both = pairs.join(elements.toDF("a", "left").hint("merge"), "a").join(elements.toDF("b", "right").hint("merge"), "b")
        return both.where(_jaccard("left", "right") >= similarity).select("a", "b")

    shares = together.join(known.select("doc_id", share).hint("merge"), "doc_id")
    hubs = shares.groupBy("bucket").agg(F.max(F.struct("share", "doc_id")).alias("hub")).select("bucket", "hub.doc_id").toDF("bucket", "b")
    starred = together.join(hubs.hint("merge"), "bucket").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()
    starred = starred.join(known.toDF("a", "one").hint("merge"), "a").join(known.toDF("b", "hub").hint("merge"), "b")
    starred = starred.where(could_match("one", "hub"))
    links = similar(starred.select("a", "b")).checkpoint()
    rooted = components(links)

    roots = known.join(rooted.hint("merge"), F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", share, F.coalesce("root", "doc_id").alias("root")
    )
    grouped = together.join(roots.hint("merge"), "doc_id")
    mixed = grouped.groupBy("bucket").agg(
        F.max(F.struct("share", "doc_id", "root")).alias("hub"), F.min("root").alias("low"), F.max("root").alias("high"), F.count("*").alias("n")
    )
    mixed = mixed.where("low != high").select("bucket", F.col("hub.root").alias("main"), F.expr(f"cast(n div {TASK_ROWS} as int)").alias("last"))
    open_ = grouped.join(mixed.hint("merge"), "bucket").join(known.hint("merge"), "doc_id").select("bucket", "one", "root", "main", "last").checkpoint()
    outside = open_.where("root != main").select(
        "bucket", F.expr("cast(pmod(xxhash64(one.doc_id), last + 1) as int)").alias("part"), "one", "root", "main"
    )
    others = open_.select("bucket", F.explode(F.expr("sequence(0, last)")).alias("part"), F.col("one").alias("other"), F.col("root").alias("other_root"))
    met = outside.join(others.hint("merge"), ["bucket", "part"]).where(
        f"root != other_root and (other_root = main or one.doc_id < other.doc_id) and {could_match('one', 'other')}"
    )
    more = similar(met.select(F.col("one.doc_id").alias("a"), F.col("other.doc_id").alias("b")).distinct()).checkpoint()
    if not more.isEmpty():
        rooted = components(links.union(more))

    held = described.select("doc_id", "content").join(copies.toDF("content", "first").hint("merge"), "content")
    held = held.join(rooted.hint("merge"), F.col("first") == F.col("node"), "left")
    classes = held.groupBy("doc_id").agg(F.min(F.coalesce("root", "first")).alias("class_id"))
    wordless = texts.select("doc_id").distinct().join(classes.hint("merge"), "doc_id", "left")
    return wordless.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))


def classes_of_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate class of every document."""
    return duplicate_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` without those whose class has a document with a smaller id; all columns stay."""
    others = duplicate_classes(docs).where("doc_id != class_id").select("doc_id")
    return docs.join(others.hint("merge"), "doc_id", "left_anti").select(docs.columns)
