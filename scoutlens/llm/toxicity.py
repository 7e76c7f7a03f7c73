"""Toxic passages by maximum-scoring segments.

Every token has a score: how much likelier it is in toxic than in other texts,
as a log odds ratio under a Dirichlet prior (the sample's own word frequencies),
less its standard error and a fixed drift. Insults come with many endings, so a
word counts as the most telling of itself and its stems (its first few bytes).
Ordinary words are thus slightly negative, and a passage is toxic where the sum
rises. One linear scan of a text finds all its maximal segments. How high a
segment gets by chance in an ordinary text of that length follows an
extreme-value law; its two parameters come from the sample's ordinary texts, and
a segment is significant if fewer than
``EXPECTED`` of its height are due by chance. The expected number for the best
segment, on a log scale, together with the sum over the significant ones, is
turned into the probability that the text is toxic.

The model is fitted on at most ``FIT_ROWS`` labelled texts and is a vector of
fixed size; scoring is one pass without a shuffle. NULL and empty texts have no
tokens and get the score of a text without any segment. An empty table gives an
empty result; documents without labels of both kinds are an error.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.llm.labelled import fit_sigmoid, fold_of, sigmoid, training_sample
from scoutlens.llm.words import LOWER, NON_WORD, Block, hash_spans, mix, read_words, text_blocks

FIT_ROWS = 8_000
TOKEN_BITS = 20
STEMS = (5, 6, 7)  # in bytes
TOKENS = 1 << TOKEN_BITS
PRIOR_TEXTS = 200  # weight of the prior, in texts
DRIFT = 0.7
EXPECTED = 0.05
FOLDS, HELD_OUT_FOLD = 4, 2
THRESHOLD = 0.3


class Model(NamedTuple):
    scores: np.ndarray
    decay: float  # of the extreme-value law, per unit of segment score
    rate: float  # segments that begin by chance, per token
    slope: float
    shift: float


class Segment(NamedTuple):
    """Tokens ``start`` up to ``end`` of a text, their summed score, and how many such are due by chance."""

    start: int
    end: int
    score: float
    expected: float


def tokens(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Hashed lower-case words of a block, a row each with the word and its stems, and where each text's begin."""
    words = read_words(block, NON_WORD, LOWER)
    data = LOWER[block.data]
    stems = [mix(hash_spans(data, words.starts, np.minimum(words.ends, words.starts + k)) + np.uint64(k)) for k in STEMS]
    forms = np.stack([words.hashes, *stems], axis=1)
    return (forms >> np.uint64(64 - TOKEN_BITS)).astype(np.int32), words.begins


def word_scores(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    return scores[own].max(axis=1)


def maximal_segments(scores: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a sequence, in linear time (Ruzzo and Tompa's scan).

    Only positive scores open segments. Each open segment knows the sums before
    and after it and the nearest earlier one with a smaller sum before it.
    """
    upto = np.cumsum(scores)
    found: list[tuple[int, int, float, float, int]] = []  # start, end, sum before, sum after, nearest with less before
    for i in np.flatnonzero(scores > 0).tolist():
        start, before, after = i, float(upto[i] - scores[i]), float(upto[i])
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= before:
                k = found[k][4]
            if k < 0 or found[k][3] >= after:
                break
            start, before = found[k][0], found[k][2]
            del found[k:]
        found.append((start, i + 1, before, after, k))
    return [(start, end, after - before) for start, end, before, after, _ in found]


def token_scores(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log odds of each token between toxic and other texts, shrunk by a Dirichlet prior and its own error."""
    counts = np.zeros((2, TOKENS))
    for own, label in zip(texts, labels, strict=True):
        counts[int(label), np.unique(own)] += 1
    together = counts.sum(axis=0)
    prior = PRIOR_TEXTS * (together + 0.5) / len(texts)
    smooth = counts + prior
    size = np.bincount(labels, minlength=2)[:, None] + PRIOR_TEXTS * 2
    odds = np.log(smooth / np.maximum(size - smooth, 1))
    gain, error = odds[1] - odds[0], np.sqrt((1 / smooth).sum(axis=0))
    return (np.where(gain > 0, np.maximum(gain - error, 0), np.minimum(gain + error, 0)) - DRIFT).astype(np.float32)


def chance_law(scores: np.ndarray, texts: list[np.ndarray]) -> tuple[float, float]:
    """Decay and rate of chance segments, from ordinary texts: the decay solves mean(exp(decay * score)) = 1."""
    values, counts = np.unique(word_scores(scores, np.concatenate(texts)), return_counts=True)
    shares = counts / counts.sum()
    low, high = 1e-3, 50.0
    for _ in range(60):
        middle = (low + high) / 2
        grows = np.log(shares) + middle * values
        low, high = (low, middle) if np.logaddexp.reduce(grows) > 0 else (middle, high)
    best = np.array([max((s for *_, s in maximal_segments(word_scores(scores, own))), default=0.0) for own in texts])
    lengths = np.array([len(own) for own in texts])
    return low, float((len(texts) + 1) / ((lengths * np.exp(-low * best)).sum() + 1))


def segments(model: Model, scores: np.ndarray) -> list[Segment]:
    """The maximal segments of one text's word scores, with the number expected by chance."""
    return [
        Segment(start, end, total, float(model.rate * len(scores) * np.exp(-model.decay * total)))
        for start, end, total in maximal_segments(scores)
    ]


def evidence(found: list[Segment]) -> float:
    """Log of the odds against chance: of the best segment, or of all significant ones together."""
    logs = [-np.log(max(s.expected, 1e-300)) for s in found]
    return float(max([-5.0, *logs, sum(x for x in logs if x > -np.log(EXPECTED))]))


def fit(sample: DataFrame) -> Model:
    """Fit on ``text`` and ``label`` (1: toxic) of a bounded sample."""

    def hashed(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text")):
                own, begins = tokens(block)
                rows = batch.slice(block.first, len(begins) - 1)
                ids = [own[a:b].tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(ids, pa.binary()), rows.column("label")], ["tokens", "label"])

    rows = sample.mapInArrow(hashed, "tokens binary, label int").toArrow()
    rows = sorted(zip(rows["tokens"].to_pylist(), rows["label"].to_pylist(), strict=True))  # whatever order tasks end in
    labels = np.array([label for _, label in rows])
    texts = [np.frombuffer(ids, np.int32).reshape(-1, len(STEMS) + 1) for ids, _ in rows]
    if len(set(labels.tolist())) < 2:
        raise ValueError("a toxicity model needs texts of both labels")
    tuning = np.arange(len(texts)) % 4 == 0 if len(texts) >= 50 else np.ones(len(texts), bool)
    fitting = ~tuning if len(texts) >= 50 else tuning
    scores = token_scores([t for t, use in zip(texts, fitting, strict=True) if use], labels[fitting])
    ordinary = [t for t, use, label in zip(texts, tuning, labels, strict=True) if use and not label and len(t)]
    model = Model(scores, *chance_law(scores, ordinary or texts[:1]), 1.0, 0.0)
    tuned = [t for t, use in zip(texts, tuning, strict=True) if use]
    found = np.array([evidence(segments(model, word_scores(scores, t))) for t in tuned])
    slope, shift = fit_sigmoid(found, labels[tuning])
    return model._replace(slope=slope, shift=shift)


RESULT = "struct<score: double, passages: array<struct<start: int, end: int, score: double, expected: double>>>"


def toxicity(model: Model, text: Column) -> Column:
    """Probability that a text is toxic, and its significant passages as ranges of words."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf(RESULT)
    def score(texts: pa.Array) -> pa.Array:
        model, odds, passages = sent.value, [], []
        for block in text_blocks(texts):
            own, begins = tokens(block)
            scores = word_scores(model.scores, own)
            rising = np.append(0, np.cumsum(scores > 0))[begins]
            for a, b, some in zip(begins[:-1].tolist(), begins[1:].tolist(), np.diff(rising).tolist(), strict=True):
                found = segments(model, scores[a:b]) if some else []
                odds.append(evidence(found))
                passages.append([s._asdict() for s in found if s.expected < EXPECTED])
        chances = sigmoid(model.slope * np.array(odds, float) + model.shift)
        kind = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64()), ("expected", pa.float64())])
        return pa.StructArray.from_arrays(
            [pa.array(chances, pa.float64()), pa.array(passages, pa.list_(kind))], ["score", "passages"]
        )

    return score(text.cast("string"))


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Fit on the labelled documents outside the held-out fold; an empty table has nothing to fit on or to score."""
    if docs.isEmpty():
        return Model(np.zeros(TOKENS), 1.0, 1.0, 1.0, 0.0)
    usable = labels.where(fold_of(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    return fit(training_sample(docs, usable, "toxic", rows))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; ``held_out`` marks those whose labels the model never saw."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", toxicity(model, F.col("text")).alias("found"))
    return scored.select(
        "doc_id",
        F.coalesce(fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        F.col("found.score").alias("score"),
        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
        F.col("found.passages").alias("passages"),
    )
