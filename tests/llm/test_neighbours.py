"""Graph search against brute force, with copies, ties and unusable vectors."""

import numpy as np

from scoutlens.llm import neighbours


def brute_force(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    order = sorted((-scores[i], ids[i]) for i in range(len(ids)) if ids[i] != ids[query])
    return [i for _, i in order[:k]]


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(2)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(40, size=3000)] + rng.normal(size=(3000, 24)) * 0.6
    vectors *= rng.uniform(0.5, 2, (3000, 1))  # the largest inner product isn't the smallest angle
    vectors = vectors.astype(np.float32)
    vectors[100:400] = vectors[7]  # many copies of one vector
    ids = list(range(3000))
    rows = [(i, v.tolist(), 1) for i, v in zip(ids, vectors, strict=True)]
    rows += [(5000, None, 1), (5020, [0.0] * 24, 1), (5040, [float("nan")] * 24, 1), (5060, [None] + [1.0] * 23, 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest_neighbours(table, table.where("vec_id % 20 = 0"), 20).collect()
    by_query = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r)
    assert by_query.keys() == set(range(0, 3000, 20))
    exact, hits = vectors.astype(float), 0
    for query, own in by_query.items():
        assert [r.rank for r in own] == list(range(1, 21))
        assert all(abs(r.score - exact[r.vec_id] @ exact[query]) < 1e-9 for r in own)
        assert own == sorted(own, key=lambda r: (-r.score, r.vec_id))
        hits += len({r.vec_id for r in own} & set(brute_force(ids, exact, query, 20)))
    assert hits / (20 * len(by_query)) > 0.95


def test_few_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    got = neighbours.nearest_neighbours(table, table, 20).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(0, 1, 2), (0, 2, 1), (1, 1, 2), (1, 2, 0), (2, 1, 0), (2, 2, 1)]
    assert neighbours.nearest_neighbours(table.limit(0), table).count() == 0
