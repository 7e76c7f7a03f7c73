"""How the words of each source differ from those of other sources in the same language.

1. A task points at the first byte of every word in its Arrow buffers and sorts
   the pointers by the bytes behind them, eight bytes a turn; only pointers that
   are still tied go on to the next turn. Equal words then stand in runs, and a
   run's length and owners give how often each source uses the word and in how
   many documents. No word becomes a Python object.
2. Spark deals the counts by word and sorts them, and their sums follow from runs
   again. A language keeps the words of at least ``MIN_DOCS`` of its documents.
3. With smoothed shares per thousand million, p of a source and q of what it is
   compared with, a word diverges by (p - q)^2 / q, rounded down. Summed over all
   kept words this compares two sources; word by word it shows what a source
   uses more than its language does.

Words are runs of letters and of anything beyond ASCII; only A to Z are folded.
NULL texts, languages and sources are empty ones. Repeated rows count as
documents of their own. A language without kept words has divergences of 0.
The result has a row for every two sources of a language; the table of sources,
which is far smaller, is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scoutlens.llm.words import LOWER, text_blocks
from scoutlens.session import checkpoint_dir

MIN_DOCS = 3
TOP_TERMS = 200
SCALE = 1_000_000_000
HELD = 2_000_000  # counts that a task holds and merges before it sends them
LANES = 16  # turns of eight bytes; the few pointers tied beyond them are compared as a whole
COUNTED = ["lang", "source", "term", "n", "docs"]
BY_WORD = ["lang", "term", "docs", "n", "uses"]
PAIRS = ["lang", "source", "item", "value"]

NON_LETTER = np.array([c < 128 and not chr(c).isalpha() for c in range(256)])
_KEEP = np.array([(0xFFFFFFFFFFFFFFFF << (64 - 8 * n)) & 0xFFFFFFFFFFFFFFFF for n in range(9)], np.uint64)


def point_at_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each word of a block of texts starts and ends."""
    size = int(offsets[-1])
    edge = np.zeros(size + 1, bool)  # no word reaches over the border of two texts
    edge[offsets] = True
    inside = np.concatenate([[False], ~NON_LETTER[data[:size]], [False]])
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return starts, ends


def sort_pointers(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the words by their bytes, and whether each one in that order differs from the one before.

    ``data`` has 8 spare bytes at its end. Words hold no zero bytes.
    """
    lanes = np.ndarray((len(data) - 7,), ">u8", data, strides=(1,))
    left = ends - starts
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    tied = np.arange(len(starts))
    for lane in range(LANES):
        rest = left[order[tied]] - 8 * lane
        keys = lanes[starts[order[tied]] + 8 * lane].astype(np.uint64) & _KEEP[np.minimum(rest, 8)]
        runs = np.cumsum(new)[tied]
        by_key = np.lexsort((keys, runs)) if lane else np.argsort(keys)
        order[tied], keys = order[tied][by_key], keys[by_key]
        new[tied[1:]] |= (keys[1:] != keys[:-1]) & (runs[1:] == runs[:-1])
        alone = new & np.append(new[1:], True)
        tied = tied[(rest[by_key] >= 8) & ~alone[tied]]
        if not len(tied):
            return order, new
    runs = np.cumsum(new)[tied]
    whole = [(run, data[starts[i] : ends[i]].tobytes(), i) for run, i in zip(runs.tolist(), order[tied].tolist(), strict=True)]
    whole.sort()
    order[tied] = [i for *_, i in whole]
    new[tied[1:]] |= [a[:2] != b[:2] for a, b in zip(whole[:-1], whole[1:], strict=True)]
    return order, new


def _gather(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The given spans end to end, and where each begins (one entry more than spans)."""
    begins = np.concatenate([[0], np.cumsum(ends - starts)])
    places = np.repeat(starts - begins[:-1], ends - starts) + np.arange(begins[-1])
    return data[places], begins


class Counts(NamedTuple):
    """Distinct words of each owner: ``data`` from one of ``begins`` to the next, how often it stands, in how many texts."""

    owner: np.ndarray
    data: np.ndarray
    begins: np.ndarray
    n: np.ndarray
    docs: np.ndarray

    def rows(self, groups: list[tuple[str, str]]) -> pa.RecordBatch:
        owners = pa.array(self.owner)
        langs, sources = (pa.array([g[i] for g in groups], pa.string()).take(owners) for i in range(2))
        buffers = [None, pa.py_buffer(self.begins.astype(np.int64)), pa.py_buffer(self.data)]
        terms = pa.Array.from_buffers(pa.large_string(), len(self.owner), buffers).cast(pa.string())
        return pa.RecordBatch.from_arrays([langs, sources, terms, pa.array(self.n), pa.array(self.docs)], COUNTED)


def _runs(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, owner: np.ndarray, owners: int) -> tuple:
    """For each distinct word of each owner a pointer, the word's number and the owner; for each given pointer its place there."""
    order, new = sort_pointers(data, starts, ends)
    run = np.empty(len(order), np.int64)
    run[order] = np.cumsum(new) - 1
    keys, place = np.unique(run * owners + owner, return_inverse=True)
    word = keys // owners
    return order[np.flatnonzero(new)][word], word, keys % owners, place


def count_block(data: np.ndarray, offsets: np.ndarray, owner: np.ndarray) -> Counts:
    """Words of a block of texts; ``owner`` numbers the group of each text."""
    data = LOWER[data]
    starts, ends = point_at_words(data, offsets)
    text = np.repeat(np.arange(len(owner)), np.diff(np.searchsorted(starts, offsets)))
    first, word, in_text, place = _runs(data, starts, ends, text, len(owner))
    times = np.bincount(place, minlength=len(first))
    owners = int(owner.max()) + 1
    keys, place = np.unique(word * owners + owner[in_text], return_inverse=True)
    shown = np.zeros(len(keys), np.int64)
    shown[place] = first
    spans, begins = _gather(data, starts[shown], ends[shown])
    n = np.bincount(place, times, len(keys)).astype(np.int64)
    return Counts(keys % owners, spans, begins, n, np.bincount(place, minlength=len(keys)))


def merge(parts: list[Counts]) -> Counts:
    """Counts of several blocks as one."""
    data = np.concatenate([*(p.data for p in parts), np.zeros(8, np.uint8)])
    before = np.concatenate([[0], np.cumsum([len(p.data) for p in parts])])
    starts = np.concatenate([p.begins[:-1] + b for p, b in zip(parts, before, strict=False)])
    ends = np.concatenate([p.begins[1:] + b for p, b in zip(parts, before, strict=False)])
    owner, n, docs = (np.concatenate([getattr(p, name) for p in parts]) for name in ("owner", "n", "docs"))
    first, _, owner, place = _runs(data, starts, ends, owner, int(owner.max(initial=0)) + 1)
    spans, begins = _gather(data, starts[first], ends[first])
    n, docs = (np.bincount(place, x, len(first)).astype(np.int64) for x in (n, docs))
    return Counts(owner, spans, begins, n, docs)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts per language, source and word; merged as long as they fit in ``HELD`` rows."""
    groups: dict[tuple[str, str], int] = {}
    held: list[Counts] = []
    for batch in batches:
        names = zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), strict=True)
        owner = np.array([groups.setdefault(name, len(groups)) for name in names], np.int64)
        for block in text_blocks(batch.column("text")):
            held.append(count_block(block.data, block.offsets, owner[block.first : block.first + len(block.offsets) - 1]))
            if sum(len(part.n) for part in held) > HELD:
                held = [merge(held)]
                if len(held[0].n) > HELD // 2:
                    yield held.pop().rows(list(groups))
    if held:
        yield merge(held).rows(list(groups))


def _by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per language and word, with its uses per source, from rows sorted by word, language and source."""

    def gathered(rows: pa.Table) -> pa.RecordBatch:
        changes = [np.ones(1, bool)] * 3
        for i, name in enumerate(("lang", "term", "source")):
            column = rows.column(name).combine_chunks()
            changes[i] = np.append(True, pc.not_equal(column[1:], column[:-1]).to_numpy(zero_copy_only=False))
        word = changes[0] | changes[1]
        use = np.flatnonzero(word | changes[2])
        words = np.flatnonzero(word)
        n, docs = (rows.column(name).to_numpy() for name in ("n", "docs"))
        uses = pa.StructArray.from_arrays(
            [rows.column("source").combine_chunks().take(pa.array(use)), pa.array(np.add.reduceat(n, use))], ["source", "n"]
        )
        begins = pa.array(np.append(np.searchsorted(use, words), len(use)).astype(np.int32))
        named = [rows.column(name).combine_chunks().take(pa.array(words)) for name in ("lang", "term")]
        sums = [pa.array(np.add.reduceat(x, words)) for x in (docs, n)]
        return pa.RecordBatch.from_arrays([*named, *sums, pa.ListArray.from_arrays(begins, uses)], BY_WORD)

    held: list[pa.RecordBatch] = []  # the last word may go on in the next batch
    for batch in batches:
        rows = pa.Table.from_batches([*held, batch])
        last = pc.and_(pc.equal(rows["lang"], rows["lang"][-1]), pc.equal(rows["term"], rows["term"][-1]))
        done = rows.num_rows - pc.sum(last).as_py()
        if done:
            yield gathered(rows.slice(0, done))
        held = rows.slice(done).to_batches()
    if held:
        yield gathered(pa.Table.from_batches(held))


def _share(n, total):
    """Smoothed share per ``SCALE`` of a word with ``n`` of ``total`` (words and distinct words), rounded down.

    Long division, three digits a turn, so that no step leaves 64 bits.
    """
    share, rest = 0, n + 1
    for _ in range(3):
        rest = rest * 1000
        digits = F.call_function("div", rest, total) if isinstance(rest, Column) else rest // total
        share, rest = share * 1000 + digits, rest % total
    return share + 1


def _compare(totals: dict[str, dict[str, int]]):
    """Divergence of every source from every other of its language, summed over the words of each task."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {lang: np.zeros((len(own), len(own)), np.int64) for lang, own in totals.items()}
        for batch in batches:
            langs = batch.column("lang").dictionary_encode()
            for code, lang in enumerate(langs.dictionary.to_pylist()):
                rows = batch.column("uses").filter(pc.equal(langs.indices, code))
                uses, own = rows.flatten(), totals[lang]
                counts = np.zeros((len(rows), len(own)), np.int64)
                places = pc.index_in(uses.field("source"), pa.array(list(own), pa.string())).to_numpy()
                counts[np.repeat(np.arange(len(rows)), rows.value_lengths().to_numpy()), places] = uses.field("n").to_numpy()
                shares = _share(counts, np.array(list(own.values())))
                for one in range(len(own)):
                    apart = shares[:, one : one + 1] - shares
                    sums[lang][one] += (apart * apart // shares).sum(axis=0)
        for lang, own in totals.items():
            for source, values in zip(own, sums[lang], strict=True):
                names = [pa.array([x] * len(own), pa.string()) for x in (lang, source)]
                yield pa.RecordBatch.from_arrays([*names, pa.array(list(own), pa.string()), pa.array(values)], PAIRS)

    return compare


def divergences(docs: DataFrame, min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank.

    Part ``pair`` compares a source with each other one (``item``) of its
    language; part ``term`` has the ``top_terms`` words that it uses more than
    its language does, by divergence.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counted = docs.mapInArrow(_count_words, "lang string, source string, term string, n long, docs long")
    ordered = counted.repartition("lang", "term").sortWithinPartitions("term", "lang", "source")
    terms = ordered.mapInArrow(_by_word, "lang string, term string, docs long, n long, uses array<struct<source string, n long>>")
    terms = terms.where(F.col("docs") >= min_docs).checkpoint()

    uses = terms.select("lang", "term", F.col("n").alias("n_lang"), F.inline("uses"))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("kept"), (F.sum("n") + F.count("*")).alias("lang_total"))
    words = uses.groupBy("lang", "source").agg(F.sum("n").alias("words"))
    groups = docs.select("lang", "source").distinct().join(words, ["lang", "source"], "left").join(sizes, "lang", "left")
    total = F.coalesce("words", F.lit(0)) + F.coalesce("kept", F.lit(0))
    groups = groups.select("lang", "source", total.alias("total"), "lang_total").checkpoint()

    totals: dict[str, dict[str, int]] = {}
    for row in groups.collect():
        totals.setdefault(row.lang, {})[row.source] = row.total
    sums = terms.select("lang", "uses").mapInArrow(_compare(totals), "lang string, source string, item string, value long")
    others = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang")
    pairs = others.where("source != item").join(
        sums.groupBy("lang", "source", "item").agg(F.sum("value").alias("value")), ["lang", "source", "item"], "left"
    ).select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    own, wide = _share(F.col("n"), F.col("total")), _share(F.col("n_lang"), F.col("lang_total"))
    telling = uses.join(groups, ["lang", "source"]).select("lang", "source", "term", own.alias("p"), wide.alias("q"))
    telling = telling.where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(p - q) * (p - q) div q").alias("value")
    )
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return pairs.select("*", rank).union(telling.select("*", rank).where(F.col("rank") <= top_terms))


def audit_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divergence of every source of ``documents`` from the others and from its language."""
    return divergences(spark.read.parquet(f"{data_dir}/documents.parquet"))
