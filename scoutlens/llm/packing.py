"""Pack token ids of documents into training sequences of one length with next to no padding.

Each document's ids, closed by id 0, are cut into full sequences first; only the
rests meet other documents. A group of rests that adds up to a fixed number of
sequences is spread by Karmarkar-Karp multiway differencing: of all partial
partitions the two with the largest imbalance are merged, the fullest window of
one with the emptiest of the other, until one partition with near-equal windows
is left. What still stands over the capacity is cut off and moved to windows
with room. A group that doesn't fill its windows gets as many as its tokens
need, so the count rises whenever the capacity is exceeded.

Groups are formed within a task as it reads its documents, so nothing is
shuffled and memory holds one group and one block of texts. Each task leaves at
most one sequence that isn't full.

``pack_documents`` returns one row per piece. NULL and empty texts are a single
id 0. Repeated rows are packed each on its own. Sequence ids depend on the input's
partitions: for the same ids in every run, read the documents from files.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.llm.bpe import encoded_batches, read_vocabulary

SEQUENCE_TOKENS = 1024
GROUP_SEQUENCES = 64  # windows that are balanced together
END_OF_DOCUMENT = 0
TASK_SEQUENCES = 1 << 40  # room for the sequence numbers of one task

PIECES = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    ids: np.ndarray
    doc_tokens: int

    def cut(self, at: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:at]), self._replace(start=self.start + at, ids=self.ids[at:])


def balanced_windows(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` in near-equal windows, by multiway differencing."""
    heap = []
    for i, size in enumerate(sizes):
        sums = np.zeros(windows, np.int64)
        sums[0] = size
        heap.append((-size, i, sums, [[i], *([] for _ in range(windows - 1))]))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, i, sums, members = heapq.heappop(heap)
        _, _, other_sums, other_members = heapq.heappop(heap)
        sums = sums + other_sums[::-1]
        order = np.argsort(-sums, kind="stable")
        members = [a + b if a and b else a or b for a, b in zip(members, reversed(other_members), strict=True)]
        sums = sums[order] - sums.min()
        heapq.heappush(heap, (-int(sums[0]), i, sums, [members[k] for k in order]))
    return heap[0][3] if heap else []


def fill_windows(pieces: list[Piece], capacity: int) -> list[list[Piece]]:
    """Near-equal windows of ``pieces``, none over ``capacity``."""
    total = sum(len(p.ids) for p in pieces)
    chosen = balanced_windows([len(p.ids) for p in pieces], -(-total // capacity))
    windows, over = [], []
    for members in chosen:
        window, room = [], capacity
        for piece in (pieces[i] for i in members):
            if len(piece.ids) > room:
                kept, rest = piece.cut(room)
                over.append(rest)
                piece = kept
            if len(piece.ids):
                window.append(piece)
                room -= len(piece.ids)
        windows.append((room, window))
    for room, window in windows:
        while room and over:
            piece = over.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                over.append(rest)
            window.append(piece)
            room -= len(piece.ids)
    return [window for _, window in windows]


def sequences(documents: Iterator[tuple[int | None, np.ndarray]], capacity: int, group: int) -> Iterator[list[Piece]]:
    """Sequences of pieces from (doc_id, ids) pairs, read once and in order."""
    waiting, tokens = [], 0
    for doc_id, ids in documents:
        full = len(ids) - len(ids) % capacity
        for start in range(0, full, capacity):
            yield [Piece(doc_id, start, ids[start : start + capacity], len(ids))]
        if full == len(ids):
            continue
        piece = Piece(doc_id, full, ids[full:].copy(), len(ids))
        tokens += len(piece.ids)
        over = tokens - group * capacity
        if over < 0:
            waiting.append(piece)
            continue
        last, rest = piece.cut(len(piece.ids) - over)
        yield from fill_windows([*waiting, last], capacity)
        waiting, tokens = ([rest], over) if over else ([], 0)
    if waiting:
        yield from fill_windows(waiting, capacity)


def _piece_batch(rows: list[tuple[int, list[Piece]]]) -> pa.RecordBatch:
    flat = [(p, number, offset) for number, window in rows for p, offset in _offsets(window)]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([p.doc_id for p, _, _ in flat], pa.int64()),
            pa.array([p.start for p, _, _ in flat], pa.int64()),
            pa.array([len(p.ids) for p, _, _ in flat], pa.int64()),
            pa.array([p.ids.tobytes() for p, _, _ in flat], pa.binary()),
            pa.array([p.doc_tokens for p, _, _ in flat], pa.int64()),
            pa.array([number for _, number, _ in flat], pa.int64()),
            pa.array([offset for _, _, offset in flat], pa.int64()),
        ],
        [c.split()[0] for c in PIECES.split(", ")],
    )


def _offsets(window: list[Piece]) -> Iterator[tuple[Piece, int]]:
    offset = 0
    for piece in window:
        yield piece, offset
        offset += len(piece.ids)


def pack_documents(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group: int = GROUP_SEQUENCES,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """One row per piece: doc_id, start, length, ids (little-endian 32-bit), doc_tokens, sequence_id and offset there."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def documents(batches):
        for rows, _, ids, begins in encoded_batches(vocabulary, batches):
            closed = np.insert(ids.astype("<u4"), begins[1:], END_OF_DOCUMENT)
            begins = begins + np.arange(len(begins))
            for doc_id, a, b in zip(rows.column("doc_id").to_pylist(), begins[:-1], begins[1:], strict=True):
                yield doc_id, closed[a:b]

    def pack(batches):
        number, rows = TaskContext.get().partitionId() * TASK_SEQUENCES, []
        for window in sequences(documents(batches), capacity, group):
            rows.append((number, window))
            number += 1
            if len(rows) == 1024:
                yield _piece_batch(rows)
                rows = []
        if rows:
            yield _piece_batch(rows)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def with_digests(pieces: DataFrame) -> DataFrame:
    """Pieces with a checksum of their ids in place of the ids."""
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def pack_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack every text of ``documents``."""
    return with_digests(pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet")))
