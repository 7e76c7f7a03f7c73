"""Divergences against plain counting in Python, and the pointer sort against Python's own."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from scoutlens.llm import source_divergence
from scoutlens.llm.words import text_blocks

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans({chr(c): chr(c + 32) for c in range(0x41, 0x5B)})


def words_of(text):
    return [word.translate(FOLD) for word in WORD.findall(text or "")]


def expected(rows):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source, *_ in rows:
        counts[lang or "", source or ""].update(words_of(text))
        docs[lang or ""].update(set(words_of(text)))
    out = set()
    for lang, seen in docs.items():
        kept = [word for word, times in seen.items() if times >= 3]
        own = {source: c for (of, source), c in counts.items() if of == lang}

        def shares(count):
            total = sum(count[word] for word in kept) + len(kept)
            return {word: 1 + 10**9 * (count[word] + 1) // total for word in kept}

        wide = shares(sum(own.values(), Counter()))
        own_shares = {source: shares(count) for source, count in own.items()}
        for source, p in own_shares.items():
            pairs = [(-sum((p[w] - q[w]) ** 2 // q[w] for w in kept), o.encode()) for o, q in own_shares.items() if o != source]
            terms = [(-((p[w] - wide[w]) ** 2 // wide[w]), w.encode()) for w in kept if own[source][w] and p[w] > wide[w]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out |= {(lang, source, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)}
    return out


def compared(spark, rows):
    docs = spark.createDataFrame(rows, "text string, lang string, source string, term string, n int").repartition(3)
    got = [tuple(r) for r in source_divergence.divergences(docs).collect()]
    assert set(got) == expected(rows) and len(set(got)) == len(got)


def test_against_plain_counts(spark):
    rng = random.Random(13)
    long_words = ["ab" * 70 + end for end in ("", "a", "b")]  # longer than all turns of the sort
    words = [*long_words, "Straße", "STRASSE", "abcdefgh", "abcdefghi", "ÉCOLE", "école", *(f"w{chr(97 + k % 26)}{'x' * (k // 26)}" for k in range(300))]
    rows = [
        (rng.choice([" ", "-", "1"]).join(rng.choices(words, k=rng.randint(0, 80))), rng.choice("ab"), rng.choice(["hot", "hot", "t", "u"]), "x", 1)
        for _ in range(200)
    ]
    rows += [(None, "a", "silent", None, None), ("only here", None, None, None, None), ("", "c", "x", None, None), ("q", "c", "y", None, None)]
    rows += [(" ".join(rng.choices(words, k=60_000)), "a", "long", None, None)]
    compared(spark, rows)
    assert source_divergence.divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0


def test_counts_merge():
    parts = [source_divergence.count_block(b.data, b.offsets, np.array([0, 1])) for b in text_blocks(pa.array(["b a a", "a c"]))]
    merged = source_divergence.merge(parts * 3)
    rows = merged.rows([("x", "s"), ("x", "t")]).to_pylist()
    assert {(r["source"], r["term"]): (r["n"], r["docs"]) for r in rows} == {
        ("s", "a"): (6, 3), ("s", "b"): (3, 3), ("t", "a"): (3, 3), ("t", "c"): (3, 3)
    }


def test_pointer_sort():
    rng = random.Random(3)
    words = ["".join(rng.choices("ab", k=rng.choice([1, 7, 8, 9, 16, 17, 130, 131]))) for _ in range(3000)]
    data = np.frombuffer("".join(words).encode() + bytes(8), np.uint8)
    ends = np.cumsum([len(w) for w in words])
    starts = ends - [len(w) for w in words]
    order, new = source_divergence.sort_pointers(data, starts, ends)
    ordered = [words[i] for i in order]
    assert ordered == sorted(words)
    assert new.tolist() == [True, *(a != b for a, b in zip(ordered[:-1], ordered[1:], strict=True))]
