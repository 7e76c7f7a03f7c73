"""Manifest and proofs against a plain tree in Python, over made-up documents; some arrive damaged."""

import hashlib

from pyspark.sql import functions as F

from scoutlens.llm import dataset_manifest
from scoutlens.llm.dataset_manifest import FIELDS, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, leaf string, node string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def levels_of(hashes):
    levels = [hashes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i : i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


def expected(rows, received):
    """(leaf, subroot, root, proof, folded root) of each row; ``received`` has the digests of damaged ones by id."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0], leaf_of(r))):
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: levels_of([leaf_of(r) for r in by_source[s]]) for s in sources}
    top = levels_of([trees[s][-1][0] for s in sources])
    out = []
    for number, source in enumerate(sources):
        for place, row in enumerate(by_source[source]):
            leaf = leaf_of(row)
            folded, proof = received.get(row[0], leaf), []
            for levels, at in ((trees[source], place), (top, number)):
                for level in levels[:-1]:
                    before, after = level[at - at % 3 : at], level[at + 1 : at - at % 3 + 3]
                    proof += before + after
                    folded, at = digest(*before, folded, *after), at // 3
            out.append((row[0], leaf, trees[source][-1][0], top[-1][0], digest(*proof), folded, folded == top[-1][0]))
    return sorted(out, key=str)


def verified(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    damaged = row_digest(*(F.lit("changed") if name == "text" else F.col(name) for name in FIELDS))
    received = F.when(F.col("doc_id") % 7 == 0, damaged).otherwise(row_digest(*map(F.col, FIELDS)))
    got = dataset_manifest.verify(dataset_manifest.leaves(docs, received)).collect()
    changed = {r[0]: leaf_of((*r[:4], "changed")) for r in rows if r[0] is not None and r[0] % 7 == 0}
    assert sorted(map(tuple, got), key=str) == expected(rows, changed)


def test_proofs_of_all_rows(spark):
    rows = [(i, "hot", "en", i, f"text {i}", "x", "y") for i in range(800)]  # more than one block of nodes
    rows += [(1000 + i, f"s{i % 5}", None, None, None if i % 3 else "é\n" * i, None, None) for i in range(40)]
    rows += [(2000, None, "de", 0, "", "x", "y"), (2001, "", "de", 0, "", "x", "y"), (2002, "lone", "de", 1, "a" * 300_000, "x", "y")]
    rows += [(None, "s1", None, None, "no id", "x", "y"), (3, "hot", "en", 3, "same id", "x", "y"), (4, "hot", "en", 4, "text 4", "x", "y")]
    verified(spark, rows)


def test_one_row_and_none(spark):
    verified(spark, [(5, "a", "en", 1, "x", None, None)])
    assert dataset_manifest.verify(dataset_manifest.leaves(spark.createDataFrame([], SCHEMA))).count() == 0


def test_row_limit_of_the_session_stays(spark):
    before = spark.conf.get(dataset_manifest.ROW_LIMIT)
    verified(spark, [(1, "a", "en", 1, "x", None, None), (2, "a", "en", 1, "x", None, None)])
    assert spark.conf.get(dataset_manifest.ROW_LIMIT) == before
