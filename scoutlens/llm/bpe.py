"""Byte-level BPE as a streaming transducer: text to token ids and back.

A merge never crosses the end of a token that is part of the final result, so a
text's tokens up to any such end are exactly the tokens of that prefix alone.
No token is longer than ``reach`` bytes, the longest string that the merge list
can build. So whatever follows a prefix, some token of the final result ends in
the prefix's last ``reach`` bytes, and a token is stable, and can be emitted,
once all prefixes that end there begin with it. ``Encoder`` reads a text piece
by piece under that rule: short pieces (words) are closed by the split pattern
and need no lookahead; pieces of any greater length pass through a window of a
few times ``reach`` bytes. What it keeps does not grow with the text.

Within a block of texts each distinct word is merged once, all words in
lockstep, and its ids are copied to every place where the word stands.

``encode_documents`` gives each document's ids, ``decode_documents`` the text of
ids. NULL and empty texts have no tokens, and decode to an empty text.
"""

from __future__ import annotations

import codecs
import json
import os
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.llm.words import Block, hash_spans, text_blocks

VOCABULARY = "byte_bpe_50k.json"
DECODE_IDS, DECODE_ROWS = 65_536, 1_024  # decoded at a time

LETTER, NUMBER, SPACE, OTHER = range(4)
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
#: Endings that the split pattern takes as words of their own.
CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
_NEVER = np.int64(1 << 40)


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number, white space or other, for every code point."""
    kinds = {"L": LETTER, "N": NUMBER}
    table = np.array([kinds.get(unicodedata.category(chr(c))[0], OTHER) for c in range(0x110000)], np.uint8)
    table[WHITE_SPACE] = SPACE
    return table


def split_points(text: str, offsets: np.ndarray) -> np.ndarray:
    """True where a word begins, for the characters of texts that stand end to end.

    ``offsets``: where each text begins, in characters, and the end. Runs of
    letters, of numbers and of other signs are words and take one blank before
    them along; further white space before a word stays together.
    """
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    kinds = character_classes()[codes]
    begins = np.ones(len(codes) + 4, bool)
    begins[1 : len(codes)] = kinds[1:] != kinds[:-1]
    edges = np.zeros(len(codes) + 4, bool)
    edges[offsets] = True
    last = np.flatnonzero((kinds == SPACE) & np.append(kinds[1:] != SPACE, True) & ~edges[1 : len(codes) + 1])
    begins[last] = True
    begins[last[codes[last] == 0x20] + 1] = False
    begins |= edges
    quotes = np.flatnonzero((codes == ord("'")) & begins[: len(codes)])
    padded = np.append(codes, np.zeros(4, np.uint32))
    for ending in CONTRACTIONS:
        size = len(ending)
        hit = quotes
        for k in range(1, size):
            hit = hit[(padded[hit + k] == ord(ending[k])) & ~edges[hit + k]]
        begins[hit + 1] = False
        begins[hit + size] = True
    return begins[: len(codes)]


class PairTable:
    """Rank of each merge by its pair of ids, looked up for whole arrays."""

    def __init__(self, pairs: np.ndarray):
        self.bits = int(len(pairs) * 4).bit_length()
        self.keys = np.full(1 << self.bits, -1, np.int64)
        self.ranks = np.full(1 << self.bits, _NEVER, np.int64)
        ranks, slots = np.arange(len(pairs)), self._slots(pairs)
        while len(ranks):
            _, chosen = np.unique(slots, return_index=True)
            chosen = chosen[self.keys[slots[chosen]] < 0]
            self.keys[slots[chosen]], self.ranks[slots[chosen]] = pairs[ranks[chosen]], ranks[chosen]
            left = np.ones(len(ranks), bool)
            left[chosen] = False
            ranks, slots = ranks[left], (slots[left] + 1) % len(self.keys)

    def _slots(self, pairs: np.ndarray) -> np.ndarray:
        return (pairs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - self.bits)).astype(np.int64)

    def __call__(self, pairs: np.ndarray) -> np.ndarray:
        slots = self._slots(pairs)
        keys = self.keys[slots]
        ranks = np.where(keys == pairs, self.ranks[slots], _NEVER)
        open_ = np.flatnonzero((keys != pairs) & (keys >= 0))
        while len(open_):
            slots[open_] = (slots[open_] + 1) % len(self.keys)
            keys = self.keys[slots[open_]]
            hit = keys == pairs[open_]
            ranks[open_[hit]] = self.ranks[slots[open_[hit]]]
            open_ = open_[~hit & (keys >= 0)]
        return ranks


def byte_letters() -> dict[str, int]:
    """The vocabulary files write each byte as one printable letter: itself, or the next free one from 256 on."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Token ids of texts under a vocabulary file with a merge list, and texts of token ids."""

    def __init__(self, vocabulary_json: str):
        stored = json.loads(vocabulary_json)
        vocab, letters = stored["model"]["vocab"], byte_letters()
        merges = [m.split(" ") if isinstance(m, str) else m for m in stored["model"]["merges"]]
        self.special = {t["content"]: t["id"] for t in stored["added_tokens"]}
        self.strings = [b""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for word, i in vocab.items():
            self.strings[i] = bytes(letters[c] for c in word)
        for word, i in self.special.items():
            self.strings[i] = word.encode()
        self.size = len(self.strings)
        self.of_byte = np.zeros(256, np.int64)
        for letter, b in letters.items():
            self.of_byte[b] = vocab[letter]
        self.pairs = PairTable(np.array([vocab[a] * self.size + vocab[b] for a, b in merges], np.int64))
        self.merged = np.array([vocab[a + b] for a, b in merges], np.int64)
        self.reach = max(len(self.strings[i]) for i in self.merged)
        self.window = 4 * self.reach

    def merge(self, data: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of words that stand end to end in ``data``, and how many each has.

        Each turn applies every word's earliest merge wherever it fits, from the left.
        """
        ids, word, place = self.of_byte[data], np.repeat(np.arange(len(sizes)), sizes), np.arange(len(data))
        final = np.full(len(data), -1)  # each token's id where its first byte stands
        while len(ids):
            new = np.append(True, word[1:] != word[:-1])
            ranks = np.full(len(ids), _NEVER)
            ranks[:-1] = self.pairs(ids[:-1] * self.size + ids[1:])
            ranks[:-1][new[1:]] = _NEVER
            first = np.flatnonzero(new)
            counts = np.diff(np.append(first, len(ids)))
            least = np.repeat(np.minimum.reduceat(ranks, first), counts)
            closed = least == _NEVER
            final[place[closed]] = ids[closed]
            hit = np.flatnonzero((ranks == least) & ~closed)
            if len(hit) > 1 and (np.diff(hit) == 1).any():  # a run such as aaa: every second place from its left
                runs = np.append(True, np.diff(hit) != 1)
                hit = hit[(hit - hit[runs][np.cumsum(runs) - 1]) % 2 == 0]
            ids[hit] = self.merged[ranks[hit]]
            closed[hit + 1] = True
            ids, word, place = ids[~closed], word[~closed], place[~closed]
        upto = np.append(0, np.cumsum(final >= 0))
        ends = np.cumsum(sizes)
        return final[final >= 0], upto[ends] - upto[ends - sizes]

    def stream(self, piece: bytes) -> Iterator[np.ndarray]:
        """Ids of one long word, in parts, from a window that moves along it."""
        at, window = 0, self.window
        while at + window < len(piece):
            buffer = np.frombuffer(piece[at : at + window], np.uint8)
            ends = np.arange(window - self.reach + 1, window + 1)
            ids, counts = self.merge(np.concatenate([buffer[:e] for e in ends]), ends)
            parts = np.split(ids, np.cumsum(counts)[:-1])
            shortest = min(map(len, parts))
            same = np.all([p[:shortest] == parts[0][:shortest] for p in parts], axis=0)
            stable = int(np.argmin(np.append(same, False)))
            if not stable:
                window *= 2
                continue
            yield parts[0][:stable]
            at += sum(len(self.strings[i]) for i in parts[0][:stable])
            window = self.window
        yield self.merge(np.frombuffer(piece[at:], np.uint8), np.array([len(piece) - at]))[0]

    def encode_block(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts of a block, end to end, and where each text's ids begin (one entry more than texts)."""
        size = int(block.offsets[-1])
        raw = block.data[:size].tobytes()
        if any(s.encode() in raw for s in self.special):
            return self._encode_special(block, raw)
        if not size:
            return np.zeros(0, np.int64), np.zeros(len(block.offsets), np.int64)
        leads = np.flatnonzero((block.data[:size] & 0xC0) != 0x80)
        starts = leads[split_points(raw.decode(), np.searchsorted(leads, block.offsets))]
        ends = np.append(starts[1:], size)
        _, example, place = np.unique(hash_spans(block.data, starts, ends), return_index=True, return_inverse=True)
        sizes = (ends - starts)[example]
        short = sizes <= self.window
        spans = np.repeat(starts[example][short] - np.cumsum(sizes[short]) + sizes[short], sizes[short])
        ids, counts = self.merge(block.data[spans + np.arange(len(spans))], sizes[short])
        if not short.all():
            long = [np.concatenate([*self.stream(raw[starts[e] : ends[e]])]) for e in example[~short]]
            ids = np.concatenate([ids, *long])
            all_counts = np.zeros(len(sizes), np.int64)
            all_counts[short], all_counts[~short] = counts, [*map(len, long)]
            order = np.concatenate([np.flatnonzero(short), np.flatnonzero(~short)])
            begins = np.empty(len(sizes), np.int64)
            begins[order] = np.cumsum(all_counts[order]) - all_counts[order]
            counts = all_counts
        else:
            begins = np.cumsum(counts) - counts
        lengths = counts[place]
        upto = np.append(0, np.cumsum(lengths))
        out = ids[np.repeat(begins[place] - upto[:-1], lengths) + np.arange(upto[-1])]
        return out, upto[np.searchsorted(starts, block.offsets)]

    def _encode_special(self, block: Block, raw: bytes) -> tuple[np.ndarray, np.ndarray]:
        """As ``encode_block``, for texts that hold strings of special tokens: these are single ids, what lies between is text."""
        parts, begins = [], [0]
        for a, b in zip(block.offsets[:-1], block.offsets[1:], strict=True):
            count = 0
            for ids in self._between(raw[a:b].decode()):
                parts.append(ids)
                count += len(ids)
            begins.append(begins[-1] + count)
        return np.concatenate([np.zeros(0, np.int64), *parts]), np.array(begins)

    def _between(self, text: str) -> Iterator[np.ndarray]:
        found = min(((text.find(s), s) for s in self.special if s in text), default=None)
        while found:
            at, special = found
            if at:
                yield self.encode(text[:at])
            yield np.array([self.special[special]])
            text = text[at + len(special) :]
            found = min(((text.find(s), s) for s in self.special if s in text), default=None)
        if text:
            yield self.encode(text)

    def encode(self, text: str) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.int64), *(self.encode_block(b)[0] for b in text_blocks(pa.array([text])))])

    def decode(self, ids: np.ndarray) -> Iterator[str]:
        """The text of ``ids``, part by part: a character cut between tokens waits for its last byte."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for k in range(0, len(ids), DECODE_IDS):
            yield state.decode(b"".join(map(self.strings.__getitem__, ids[k : k + DECODE_IDS].tolist())))
        yield state.decode(b"", final=True)


@lru_cache(maxsize=2)
def _encoder(vocabulary_json: str) -> Encoder:
    return Encoder(vocabulary_json)


def read_vocabulary(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    """The vocabulary file's text, read where the job is submitted and sent to the tasks (about 1.5 MB)."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def encoded_batches(vocabulary, batches: Iterator[pa.RecordBatch], text: str = "text") -> Iterator[tuple]:
    """For each block of texts in a task: the batch, its rows, the encoder, the ids and where each text's begin."""
    encoder = _encoder(vocabulary.value)
    for batch in batches:
        for block in text_blocks(batch.column(text)):
            ids, begins = encoder.encode_block(block)
            yield batch.slice(block.first, len(begins) - 1), encoder, ids, begins


def encode_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """doc_id, n_tokens and ids (little-endian 32-bit integers) of each document."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def encode(batches):
        for rows, _, ids, begins in encoded_batches(vocabulary, batches):
            packed = [own.tobytes() for own in np.split(ids.astype("<u4"), begins[1:-1])]
            columns = [rows.column("doc_id"), pa.array(np.diff(begins)), pa.array(packed, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_tokens", "ids"])

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return texts.mapInArrow(encode, "doc_id long, n_tokens long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, n_tokens, ids) with the text that the ids stand for."""
    vocabulary = encoded.sparkSession.sparkContext.broadcast(read_vocabulary(tokenizer_dir))

    def decode(batches):
        encoder = _encoder(vocabulary.value)
        for batch in batches:
            for start in range(0, batch.num_rows, DECODE_ROWS):
                rows = batch.slice(start, DECODE_ROWS)
                texts = ["".join(encoder.decode(np.frombuffer(i.as_buffer(), "<u4"))) for i in rows.column("ids")]
                yield rows.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "n_tokens", "ids").mapInArrow(
        decode, "doc_id long, n_tokens long, ids binary, text string"
    )


def with_digests(decoded: DataFrame) -> DataFrame:
    """doc_id and n_tokens with digests of the ids and of the decoded text."""
    return decoded.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256")
    )


def encode_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every text of ``documents`` and decode it again."""
    return with_digests(decode_documents(encode_documents(spark.read.parquet(f"{data_dir}/documents.parquet"))))
