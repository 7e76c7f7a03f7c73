"""Remove passages that repeat an earlier document, word for word.

A window of 13 words that also stands in a document with a smaller id is a
repeat, and every word that such a window covers is removed. Repeats are found
from fixed-block anchors:

1. Each document indexes its consecutive blocks of 7 words, which don't overlap.
   Any 13 words in a row hold one whole block, so a repeat can't miss them all.
2. Every rolling window of 7 words of every document probes that index. What
   travels is 4 bytes of a hash for each probe and its document's id, packed
   into one row per block of texts and hash range.
3. Hits are extended to maximal repeats: the 13-word windows around blocks and
   probes that met are compared by 64-bit hashes, and adjoining windows that
   repeat an earlier document together cover the whole repeat.

Each step works on all hashes of a range at once and keeps, for each hash, only
the smallest and largest document, so a passage that a third of all documents
share costs no more than any other and no pairs of documents are ever formed.

A NULL text is left as it is and has no words; documents with a NULL id are
kept unchanged. Rows that share an id are one document. Extra columns stay.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from scoutlens.llm.packed import RETURNED, dealt, from_planes, to_documents
from scoutlens.llm.words import Words, read_words, text_blocks, window_hashes

WINDOW_WORDS = 13
ANCHOR_WORDS = (WINDOW_WORDS + 1) // 2

CUT = StructType().add("text", StringType()).add("n_words", LongType()).add("n_removed", LongType())


def _by_document(found: DataFrame, parts: int, kind: type) -> DataFrame:
    """of_doc and hashes, one row per document that got any."""

    def gather(batches):
        batches = list(batches)
        if batches:
            table = pa.Table.from_batches(batches)
            docs = from_planes(table["docs"].to_pylist(), np.int64)
            hashes = from_planes(table["hashes"].to_pylist(), kind)
            order = np.lexsort((hashes, docs))
            own, begins = np.unique(docs[order], return_index=True)
            packed = [h.tobytes() for h in np.split(hashes[order], begins[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(packed, pa.binary())], ["_of_doc", "_hashes"])

    return found.repartitionById(parts, F.col("part")).mapInArrow(gather, "_of_doc long, _hashes binary")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Words]]:
    for batch in batches:
        batch = batch.filter(batch.column("doc_id").is_valid())
        for block in text_blocks(batch.column("text")):
            yield batch.slice(block.first, len(block.offsets) - 1), read_words(block)


def _anchors_and_probes(docs: DataFrame, parts: int) -> DataFrame:
    """Packed 7-word blocks and rolling 7-word windows, one row per block of texts and hash range."""

    def pack(batches):
        for rows, words in _blocks(batches):
            hashes, whole = window_hashes(words, ANCHOR_WORDS)
            counts = np.diff(words.begins)
            ids = np.repeat(rows.column("doc_id").to_numpy(), counts)
            place = np.arange(len(hashes)) - np.repeat(words.begins[:-1], counts)
            anchors = whole & (place % ANCHOR_WORDS == 0)
            packed = [
                (k, *a, *p)
                for k, (a, p) in enumerate(
                    zip(
                        dealt(hashes[anchors], hashes[anchors], ids[anchors], parts, np.uint32),
                        dealt(hashes[whole], hashes[whole], ids[whole], parts, np.uint32),
                        strict=True,
                    )
                )
                if p[0]
            ]
            names = ["part", "anchors", "anchor_docs", "probes", "probe_docs"]
            kinds = [pa.int32(), *[pa.binary()] * 4]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in packed], kind) for i, kind in enumerate(kinds)], names
            )

    return docs.select("doc_id", "text").mapInArrow(
        pack, "part int, anchors binary, anchor_docs binary, probes binary, probe_docs binary"
    )


def _meet(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Blocks and probes of one hash range that met between different documents, the block in the earlier one."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    anchors, probes = (from_planes(table[c].to_pylist(), np.uint32) for c in ("anchors", "probes"))
    anchor_docs, probe_docs = (from_planes(table[c].to_pylist(), np.int64) for c in ("anchor_docs", "probe_docs"))
    if not len(anchors):
        return
    keys, slot_of_anchor = np.unique(anchors, return_inverse=True)
    earliest = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(earliest, slot_of_anchor, anchor_docs)
    slots = np.minimum(np.searchsorted(keys, probes), len(keys) - 1)
    hit = np.flatnonzero((keys[slots] == probes) & (earliest[slots] < probe_docs))
    latest = np.full(len(keys), np.iinfo(np.int64).min)
    np.maximum.at(latest, slots[hit], probe_docs[hit])
    met = latest[slot_of_anchor] > anchor_docs
    docs, hashes = np.concatenate([anchor_docs[met], probe_docs[hit]]), np.concatenate([anchors[met], probes[hit]])
    yield to_documents(docs, hashes, parts)


def _around(words: Words, text: int, met: np.ndarray, anchor_hashes: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """Word positions in a block where a 13-word window begins that holds one of the 7-word windows that met."""
    a, b = words.begins[text], words.begins[text + 1]
    found = np.flatnonzero(np.isin(anchor_hashes[a:b].astype(np.uint32), met))
    begins = np.zeros(b - a + 1, bool)
    for k in range(WINDOW_WORDS - ANCHOR_WORDS + 1):
        begins[np.maximum(found - k, -1)] = True  # the last entry takes what begins before the text
    return a + np.flatnonzero(begins[:-1] & whole[a:b])


def _windows(docs: DataFrame, parts: int) -> DataFrame:
    """Packed hashes of the 13-word windows around blocks and probes that met."""

    def pack(batches):
        for rows, words in _blocks(batches):
            anchor_hashes, _ = window_hashes(words, ANCHOR_WORDS)
            hashes, whole = window_hashes(words, WINDOW_WORDS)
            places, ids = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            own = zip(rows.column("doc_id").to_pylist(), rows.column("_hashes").to_pylist(), strict=True)
            for text, (doc_id, met) in enumerate(own):
                if met:
                    places.append(_around(words, text, np.frombuffer(met, np.uint32), anchor_hashes, whole))
                    ids.append(np.full(len(places[-1]), doc_id))
            own = hashes[np.concatenate(places)]
            packed = dealt(own, own, np.concatenate(ids), parts, np.uint64)
            packed = [(k, h, d) for k, (h, d) in enumerate(packed) if h]
            arrays = [pa.array([r[i] for r in packed], t) for i, t in enumerate([pa.int32(), pa.binary(), pa.binary()])]
            yield pa.RecordBatch.from_arrays(arrays, ["part", "windows", "docs"])

    return docs.mapInArrow(pack, "part int, windows binary, docs binary")


def _repeat(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """Windows of one hash range that also stand in an earlier document."""
    batches = list(batches)
    if not batches:
        return
    table = pa.Table.from_batches(batches)
    windows, docs = from_planes(table["windows"].to_pylist(), np.uint64), from_planes(table["docs"].to_pylist(), np.int64)
    keys, slots = np.unique(windows, return_inverse=True)
    earliest = np.full(len(keys), np.iinfo(np.int64).max)
    np.minimum.at(earliest, slots, docs)
    later = docs > earliest[slots]
    yield to_documents(docs[later], windows[later], parts)


@F.arrow_udf(CUT)
def _cut(texts: pa.Array, repeats: pa.Array) -> pa.Array:
    """Texts without the words that repeated windows cover; what lies between the other words stays."""
    kept, totals, removed = [], [], []
    for block in text_blocks(texts):
        words = read_words(block)
        hashes, whole = window_hashes(words, WINDOW_WORDS)
        counts = np.diff(words.begins)
        totals.append(counts)
        for text, repeated in enumerate(repeats.slice(block.first, len(counts)).to_pylist()):
            a, b = words.begins[text], words.begins[text + 1]
            if not repeated:
                kept.append(None)
                removed.append(0)
                continue
            found = np.flatnonzero(np.isin(hashes[a:b], np.frombuffer(repeated, np.uint64)) & whole[a:b])
            edges = np.bincount(found, minlength=b - a + 1) - np.bincount(found + WINDOW_WORDS, minlength=b - a + 1)
            covered = np.cumsum(edges)[:-1] > 0
            removed.append(int(covered.sum()))
            turns = np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]])))
            starts = np.append(words.starts[a:b], block.offsets[text + 1])
            places = [block.offsets[text], *starts[turns], block.offsets[text + 1]]
            kept.append(b"".join(block.data[x:y].tobytes() for x, y in zip(places[::2], places[1::2], strict=True)))
    changed = pa.array(kept, pa.binary()).cast(pa.string())
    texts = pc.coalesce(changed, texts.cast(pa.string()))
    counts = [pa.array(np.concatenate([np.zeros(0, np.int64), *totals])), pa.array(removed, pa.int64())]
    return pa.StructArray.from_arrays([texts, *counts], ["text", "n_words", "n_removed"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``_cut``: the text without its repeats, its words, and how many of them were removed."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def together(packed: DataFrame, step) -> DataFrame:
        return packed.repartitionById(parts, F.col("part")).mapInArrow(lambda batches: step(batches, parts), RETURNED)

    def joined(found: DataFrame) -> DataFrame:
        return docs.join(found, F.col("doc_id") == F.col("_of_doc"), "left").drop("_of_doc")

    met = _by_document(together(_anchors_and_probes(docs, parts), _meet), parts, np.uint32)
    repeats = _by_document(together(_windows(joined(met), parts), _repeat), parts, np.uint64)
    return joined(repeats).withColumn("_cut", _cut("text", "_hashes")).drop("_hashes")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out of ``text``; all rows and columns stay."""
    return cut_repeats(docs).withColumn("text", F.col("_cut.text")).select(docs.columns)


def digests(docs: DataFrame) -> DataFrame:
    """Words, removed words and a digest of what is left (joined by single blanks) of each document."""
    words = F.trim(F.regexp_replace(F.coalesce("_cut.text", F.lit("")), "[ \\t-\\r]+", " "))
    return cut_repeats(docs.select("doc_id", "text")).select(
        "doc_id",
        F.col("_cut.n_words").alias("n_words"),
        F.col("_cut.n_removed").alias("n_removed"),
        F.sha2(words, 256).alias("kept_sha256"),
    )


def dedup_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every document of ``documents`` without its repeated passages."""
    return digests(spark.read.parquet(f"{data_dir}/documents.parquet"))
