"""Near-duplicate classes against all pairs by brute force, and signatures against weighted similarity."""

import random

import numpy as np

from scoutlens.llm import near_dedup


def runs_of_five(text):
    words = text.split()
    return {tuple(words[k : k + 5]) for k in range(max(len(words) - 4, 1))} if words else set()


def brute_force(rows):
    """Smallest id of everything linked to a document at similarity 0.8 or more."""
    sets = [(i, runs_of_five(text or "")) for i, text in rows]
    root = {i: i for i, _ in rows}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if i < j and a and b and len(a & b) >= 0.8 * len(a | b):
                low, high = sorted((find(i), find(j)))
                root[high] = low
    return {i: find(i) for i in root}


def made_up(documents):
    rng = random.Random(8)
    words = [f"w{k}" for k in range(300)]
    originals = [[rng.choice(words) for _ in range(rng.randint(1, 150))] for _ in range(25)]
    common = [rng.choice(words) for _ in range(40)]  # a passage in many texts that aren't alike
    rows = []
    for i in range(documents):
        text = list(rng.choice(originals))
        for _ in range(rng.choice([0, 0, 1, 2, 5])):
            text[rng.randrange(len(text))] = rng.choice(words)
        rows.append((i, " ".join(text)))
    rows += [(1000 + k, " ".join([*common, *rng.choices(words, k=40)])) for k in range(60)]
    return rows


def test_classes_equal_brute_force(spark):
    rows = made_up(300) + [(5000, None), (5001, ""), (5002, ""), (5003, "a b"), (5004, "a  b"), (5005, "a b c")]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, size int").repartition(4)
    got = near_dedup.duplicate_classes(docs).collect()
    assert {r.doc_id: r.class_id for r in got} == brute_force(rows)
    assert len(got) == len(rows)


def test_keeping_one_of_each(spark):
    rows = [(3, "a b c d e f", "x"), (1, "a b c d e f", "y"), (None, "a b c d e f", "z"), (4, None, "x"), (5, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, class_id string")
    assert {r.doc_id for r in near_dedup.keep_one_of_each(docs).collect()} == {1, None, 4, 5}
    assert near_dedup.keep_one_of_each(docs.limit(0)).count() == 0


def test_signatures_follow_weighted_similarity():
    rng = np.random.default_rng(9)
    elements = rng.integers(0, 2**63, 200).astype(np.uint64)
    one, other = rng.uniform(0.2, 5, 200), rng.uniform(0.2, 5, 200)
    other[:120] = one[:120]
    found = near_dedup.signatures(np.tile(elements, 2), np.concatenate([one, other]), np.array([0, 200, 400]), 4096)
    expected = np.minimum(one, other).sum() / np.maximum(one, other).sum()
    assert abs((found[0] == found[1]).mean() - expected) < 0.03


def test_many_copies_edited_apart(spark):
    """Copies whose similarity to each other lies around the limit: nearly every similar pair shares a class."""
    rng = random.Random(4)
    original = [f"v{k}" for k in range(220)]
    rows = []
    for i in range(400):
        text = list(original)
        for k in rng.sample(range(220), rng.randint(1, 7)):
            text[k] = f"own{i}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_dedup.duplicate_classes(docs).collect()}
    sets = [runs_of_five(text) for _, text in rows]
    similar = [(i, j) for i in range(400) for j in range(i) if len(sets[i] & sets[j]) >= 0.8 * len(sets[i] | sets[j])]
    assert 10_000 < len(similar) < 79_000
    assert sum(found[i] == found[j] for i, j in similar) >= 0.99 * len(similar)


def test_no_link_is_lost_beside_copies_that_share_more(spark):
    """Made-up texts: two are alike, and in each of their buckets others, unlike both, share more of their runs."""
    original = [f"v{k}" for k in range(220)]
    rows = []
    for i in range(120):
        text, start = list(original), i % 6 * 30
        text[start : start + 55] = [f"passage{i // 6}-{k}" for k in range(min(55, 220 - start))]
        rows.append((i, " ".join(text)))
    for i, places in [(2106, (50, 130)), (8288, (90, 170))]:
        text = list(original)
        for k in places:
            text[k] = f"own{i}"
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    expected = brute_force(rows)
    assert expected[8288] == 2106
    assert {r.doc_id: r.class_id for r in near_dedup.duplicate_classes(docs).collect()} == expected


def test_joins_do_not_pass_through_the_driver(spark, capsys):
    """Small tables would be broadcast if joins were left to the planner."""
    docs = spark.createDataFrame(made_up(60), "doc_id long, text string")
    for result in (near_dedup.duplicate_classes(docs), near_dedup.keep_one_of_each(docs)):
        assert result.collect()
        result.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
