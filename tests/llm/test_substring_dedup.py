"""Repeated passages against a brute-force search, over made-up texts that share parts."""

import hashlib
import random
import re

from scoutlens.llm import substring_dedup

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(rows):
    """doc_id, words, removed words and digest of the rest, straight from the definition."""
    split = [(i, WORD.findall(text or "")) for i, text in rows]
    first = {}
    for i, words in split:
        for k in range(len(words) - 12):
            window = tuple(words[k : k + 13])
            if i is not None:
                first[window] = min(first.get(window, i), i)
    for i, words in split:
        gone = set()
        for k in range(len(words) - 12):
            if i is not None and first[tuple(words[k : k + 13])] < i:
                gone.update(range(k, k + 13))
        left = " ".join(w for k, w in enumerate(words) if k not in gone)
        yield i, len(words), len(gone), hashlib.sha256(left.encode()).hexdigest()


def made_up(seed, documents):
    rng = random.Random(seed)
    vocabulary = ["é", "b", "cc", "dd,", "the", "longer-word-of-some-length", "x y", "z"]
    passages = [[rng.choice(vocabulary) for _ in range(rng.randint(9, 40))] for _ in range(12)]
    rows = []
    for i in range(documents):
        words = []
        for _ in range(rng.randint(0, 5)):
            words += rng.choice(passages) if rng.random() < 0.6 else [rng.choice(vocabulary) for _ in range(rng.randint(1, 20))]
        rows.append((i * 3 - 50, "".join(w + rng.choice([" ", "\n", " \t", "\r\n"]) for w in words)))
    rng.shuffle(rows)
    return rows


def test_equals_brute_force(spark):
    rows = made_up(1, 250)
    rows += [(9001, None), (9002, ""), (9003, " "), (9004, rows[3][1]), (9004, rows[3][1]), (None, rows[3][1])]
    rows += [(9005, "same " * 3000), (9006, "same " * 13), (9007, "same " * 12), (9004, rows[8][1] + " other")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert sorted(map(tuple, substring_dedup.digests(docs).collect()), key=str) == sorted(brute_force(rows), key=str)


def test_columns_stay_and_empty_table(spark):
    rows = [(1, "a b c " * 9, "en", 5), (2, "new\n" + "a b c " * 9 + "end", None, 6), (3, None, "de", 7)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_words string, hashes int")
    got = substring_dedup.remove_repeats(docs)
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect())) == [rows[0], (2, "new\nend", None, 6), rows[2]]
    assert substring_dedup.remove_repeats(docs.limit(0)).count() == 0
