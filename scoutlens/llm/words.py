"""Whole-batch text reading for Arrow tasks: words, their hashes and windows of words.

A task sees its texts as the byte buffer that Arrow hands over and works on all
words of a block at once, so a block of some megabytes costs a few array
operations instead of a Python loop over words. Blocks are cut between texts,
which keeps memory bounded whatever the number of rows in a batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 4 << 20
LANE_LIMIT = 32  # words of up to 8 times this many bytes are hashed in lockstep

#: Word separators: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Separators for bare words: everything in ASCII that is neither letter nor digit.
NON_WORD = np.array([c < 128 and not chr(c).isalnum() for c in range(256)])
#: ASCII capitals to small letters, all other bytes as they are.
LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)

_KEEP = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Block(NamedTuple):
    """Texts ``first`` to ``first + len(offsets) - 1`` of a batch: text i is data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Words of a block: hashes, byte spans, and where each text's words begin (one entry more than texts)."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    begins: np.ndarray


def text_blocks(texts: pa.Array, max_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of about ``max_bytes``; a longer text is a block of its own. NULL reads as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        part = np.zeros(int(offsets[last] - offsets[first]) + 8, np.uint8)  # room for the last word's 8-byte lane
        part[:-8] = data[offsets[first] : offsets[last]]
        yield Block(first, part, offsets[first : last + 1] - offsets[first])
        first = last


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit moves every output bit."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; ``data`` has 8 spare bytes at its end."""
    lanes = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    left = ends - starts
    hashes = mix(left.astype(np.uint64) * _STEP ^ (lanes[starts] & _KEEP[np.minimum(left, 8)]))
    more = np.flatnonzero(left > 8)
    for lane in range(1, LANE_LIMIT):
        if not len(more):
            return hashes
        rest = left[more] - 8 * lane
        part = lanes[starts[more] + 8 * lane] & _KEEP[np.minimum(rest, 8)]
        hashes[more] = mix(hashes[more] * _STEP ^ part)
        more = more[rest > 8]
    for i in more:
        digest = hashlib.blake2b(data[starts[i] : ends[i]].tobytes(), digest_size=8).digest()
        hashes[i] = int.from_bytes(digest, "little")
    return hashes


def read_words(block: Block, separators: np.ndarray = SPACES, fold: np.ndarray | None = None) -> Words:
    """Split every text of a block at ``separators``; ``fold`` maps bytes before hashing (say, to small letters)."""
    data, offsets = block.data, block.offsets
    size = int(offsets[-1])
    inside = ~separators[data[:size]]
    filled = offsets[:-1] < offsets[1:]
    opens = np.ones(size, bool)
    opens[1:] = ~inside[:-1]
    opens[offsets[:-1][filled]] = True
    closes = np.ones(size, bool)
    closes[:-1] = ~inside[1:]
    closes[offsets[1:][filled] - 1] = True
    starts = np.flatnonzero(inside & opens)
    ends = np.flatnonzero(inside & closes) + 1
    folded = data if fold is None else fold[data]
    return Words(hash_spans(folded, starts, ends), starts, ends, np.searchsorted(starts, offsets))


def window_hashes(words: Words, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``length`` consecutive words, and which of them lie within one text.

    Entry i belongs to the window that begins at word i; both arrays have one
    entry for each word, those of windows that run past their text are False.
    """
    hashes = words.hashes.copy()
    for k in range(1, length):
        hashes *= _STEP
        hashes[: len(hashes) - k] += words.hashes[k:]
    last = np.repeat(words.begins[1:], np.diff(words.begins))
    return mix(hashes), np.arange(len(hashes)) + length <= last
