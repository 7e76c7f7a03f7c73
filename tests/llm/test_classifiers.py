"""Both text classifiers on made-up texts: a planted signal, odd rows, and the segment scan against brute force."""

import numpy as np
import pytest

from scoutlens.llm import quality_classifier, toxicity

WORDS = ["river", "stone", "green", "walks", "under", "light", "seven", "quiet"]


def made_up_docs(spark, bad):
    """Ordinary word salad; every third text is spoilt by ``bad``."""
    rng = np.random.default_rng(5)
    rows = []
    for i in range(400):
        words = [str(w) for w in rng.choice(WORDS, 40)]
        rows.append((i, bad(words) if i % 3 == 0 else " ".join(words), int(i % 3 == 0), "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, spoilt int, score string")


ODD = [(1001, None), (1002, ""), (1003, " \n\t "), (1004, "river " * 50_000), (1004, "river"), (None, "river stone")]


def test_quality(spark):
    docs = made_up_docs(spark, lambda words: " ".join(w + "$$$" for w in words))
    labels = docs.selectExpr("doc_id", "1 - spoilt as quality")
    model = quality_classifier.fit_on_labels(docs, labels, 300)
    score = quality_classifier.quality_score(model, docs.text)
    wrong = docs.where((score >= 0.5) != (docs.spoilt == 0))
    assert wrong.count() == 0
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    scores = [r.s for r in odd.select(quality_classifier.quality_score(model, odd.text).alias("s")).collect()]
    assert len(scores) == len(ODD) and all(0 <= s <= 1 for s in scores)
    assert scores[0] == scores[1] == scores[2]
    kept = quality_classifier.keep_good(docs, labels)
    assert kept.columns == docs.columns
    assert kept.where("spoilt = 1").count() == 0 and kept.count() == docs.where("spoilt = 0").count()
    with pytest.raises(ValueError):
        quality_classifier.fit_on_labels(docs, labels.limit(0), 300)


def test_toxicity(spark):
    def insult(words):
        return " ".join([*words[:20], "lowbrow", "nitwit", *words[20:]])  # made-up insults of the test

    docs = made_up_docs(spark, insult)
    model = toxicity.fit(docs.selectExpr("text", "spoilt as label"))
    found = docs.select("doc_id", "spoilt", toxicity.toxicity(model, docs.text).alias("t")).collect()
    for r in found:
        assert (r.t.score >= 0.3) == (r.spoilt == 1)
        if r.spoilt:
            assert [(p.start, p.end) for p in r.t.passages] == [(20, 22)]
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    scores = [r.s for r in odd.select(toxicity.toxicity(model, odd.text).getField("score").alias("s")).collect()]
    assert len(scores) == len(ODD) and all(0 <= s < 0.3 for s in scores)


@pytest.mark.parametrize("job", [quality_classifier.score_corpus, toxicity.score_corpus])
def test_empty_tables(spark, tmp_path, job):
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert job(spark, str(tmp_path)).count() == 0


def test_segments_match_brute_force():
    """A maximal segment: every proper part of it scores less, and no longer segment has that property."""
    rng = np.random.default_rng(6)
    for _ in range(200):
        scores = rng.integers(-4, 5, 14).astype(float)
        upto = np.append(0, np.cumsum(scores))

        def rises(a, b, upto=upto):
            return all(upto[a] < upto[k] for k in range(a + 1, b + 1)) and all(upto[k] < upto[b] for k in range(a, b))

        good = [(a, b) for a in range(14) for b in range(a + 1, 15) if rises(a, b)]
        maximal = [(a, b) for a, b in good if not any(c <= a and b <= d and (a, b) != (c, d) for c, d in good)]
        assert [(a, b) for a, b, _ in toxicity.maximal_segments(scores)] == maximal
