"""Hashes on their way between tasks, packed into a few binary values.

A task that looks up millions of hashes sends one row to each other task instead
of one per hash: the hashes end to end, and beside them their documents' ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from scoutlens.llm.words import mix

#: Rows on their way back to the tasks that hold their documents.
RETURNED = "part int, hashes binary, docs binary"


def planes(values: np.ndarray) -> bytes:
    """Bytes of an array, all first bytes first: what changes seldom lies together and compresses well."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(parts: list[bytes], kind: type) -> np.ndarray:
    size = np.dtype(kind).itemsize
    arrays = [np.frombuffer(p, np.uint8).reshape(size, -1).T.copy().view(kind)[:, 0] for p in parts if p]
    return np.concatenate([np.zeros(0, kind), *arrays])


def dealt(keys: np.ndarray, hashes: np.ndarray, docs: np.ndarray, parts: int, kind: type) -> list[tuple[bytes, bytes]]:
    """Packed hashes and ids for each of ``parts`` tasks, dealt by the high bits of ``keys``."""
    which = (keys >> np.uint64(32)) % np.uint64(parts)
    order = np.argsort(which.astype(np.uint16 if parts < 65536 else np.int64), kind="stable")
    edges = np.searchsorted(which[order], np.arange(parts + 1))
    hashes, docs = hashes[order].astype(kind), docs[order]
    return [(planes(hashes[a:b]), planes(docs[a:b])) for a, b in zip(edges[:-1], edges[1:], strict=True)]


def to_documents(docs: np.ndarray, hashes: np.ndarray, parts: int) -> pa.RecordBatch:
    """Hashes on their way back to their documents, one row per receiving task."""
    packed = dealt(mix(docs.view(np.uint64)), hashes, docs, parts, hashes.dtype.type)
    packed = [(k, h, d) for k, (h, d) in enumerate(packed) if h]
    arrays = [pa.array([r[i] for r in packed], kind) for i, kind in enumerate([pa.int32(), pa.binary(), pa.binary()])]
    return pa.RecordBatch.from_arrays(arrays, ["part", "hashes", "docs"])
