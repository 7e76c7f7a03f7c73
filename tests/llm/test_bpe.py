"""The encoder against the tokenizers library, with texts made up to be awkward."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from scoutlens.llm import bpe
from scoutlens.llm.words import text_blocks

ODD = [
    "", "a", "  a b  c\n\n d ", "it's 'single' ''s x's's we'll I'd've \n's 's", "\t 's", "a b 　c", "x" * 3000,
    "ab" * 2000 + " " + "é" * 900, " " * 1500 + "x", "\n" * 700, "日本語 テスト１２３ ½ Ⅷ", "\x1c\x1d a\x85b", "'", "'ll",
    "<|endoftext|>hi<|endoftext|><|endoftext|> there", "👩‍👩‍👧 ﻿",
]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))


@pytest.fixture(scope="module")
def encoder():
    return bpe.Encoder(bpe.read_vocabulary())


def test_ids_equal_the_library_and_decode_back(library, encoder):
    random.seed(3)
    texts = ODD + ["".join(random.choice("ab's tl re1 2\n\t.,é 😀'dm ") for _ in range(30)) for _ in range(3000)]
    texts += ["".join(chr(random.randrange(1, 0xD7FF)) for _ in range(20)) for _ in range(500)]
    for block in text_blocks(pa.array(texts), 10_000):
        ids, begins = encoder.encode_block(block)
        for k, (a, b) in enumerate(zip(begins[:-1], begins[1:], strict=True)):
            text = texts[block.first + k]
            assert ids[a:b].tolist() == library.encode(text, add_special_tokens=False).ids
            assert "".join(encoder.decode(ids[a:b])) == text


def test_long_word_is_emitted_in_parts(library, encoder):
    random.seed(4)
    word = "".join(random.choice("abcdetionsh") for _ in range(5000))
    parts = list(encoder.stream(word.encode()))
    assert len(parts) > 5
    assert np.concatenate(parts).tolist() == library.encode(word, add_special_tokens=False).ids


def test_documents(spark, library):
    rows = [(1, "Hello there", 5), (2, None, 6), (3, "", 7), (3, "", 7), (None, "x", 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int")
    result = bpe.with_digests(bpe.decode_documents(bpe.encode_documents(docs)))
    got = {(r.doc_id, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in result.collect()}
    expected = set()
    for i, text, _ in rows:
        ids = library.encode(text or "", add_special_tokens=False).ids
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        expected.add((i, len(ids), digest, hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == expected
    assert bpe.encode_documents(docs.limit(0)).count() == 0
