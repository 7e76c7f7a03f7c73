"""Packed pieces put each document together again, and windows are full."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from scoutlens.llm import packing


def test_differencing_balances():
    windows = packing.balanced_windows([8, 7, 6, 5, 4], 2)
    assert sorted(i for w in windows for i in w) == [0, 1, 2, 3, 4]
    random.seed(1)
    sizes = [random.randint(1, 900) for _ in range(300)]
    sums = [sum(sizes[i] for i in w) for w in packing.balanced_windows(sizes, 20)]
    assert sum(sums) == sum(sizes)
    assert max(sums) - min(sums) < 30


def test_every_id_lies_in_one_piece_and_little_is_padded(spark):
    random.seed(2)
    rows = [(i, " ".join(random.choice(["alpha", "be", "gamma's", "\n"]) for _ in range(random.randint(0, 900))), i) for i in range(200)]
    rows += [(1000, None, 0), (1001, "", 0), (1002, "word " * 9000, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, offset int").coalesce(2)
    pieces = packing.pack_documents(docs)
    digests = {(r.doc_id, r.start): r.ids_crc32 for r in packing.with_digests(pieces).collect()}
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces.collect():
        assert digests[p.doc_id, p.start] == zlib.crc32(p.ids)
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert by_doc.keys() == {r[0] for r in rows}
    for doc_id, text, _ in rows:
        own = sorted(by_doc[doc_id], key=lambda p: p.start)
        ids = np.concatenate([np.frombuffer(p.ids, "<u4") for p in own]).tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
        assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
        assert {p.doc_tokens for p in own} == {len(ids)}
    for own in by_sequence.values():
        own.sort(key=lambda p: p.offset)
        assert [p.offset for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
    lengths = [sum(p.length for p in own) for own in by_sequence.values()]
    assert max(lengths) == 1024
    assert len(lengths) * 1024 - sum(lengths) < 2 * 1024  # one open sequence for each of two tasks


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack_documents(docs).count() == 0
