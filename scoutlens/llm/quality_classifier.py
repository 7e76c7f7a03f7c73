"""Text quality classifier: a linear support vector machine on Naive Bayes features.

A text is the set of its n-grams: one and two words in a row, and one to three
word shapes in a row (capitals, closing sign, whether the word repeats the one
before). Each indicator is scaled by how much more often it occurs in good than
in bad texts (the log ratio of smoothed counts), each text to unit length, and a
hinge-loss model is fitted by dual coordinate descent. Part of the sample only
serves to turn margins into probabilities.

The model is fitted on at most ``FIT_ROWS`` labelled texts, gathered on the
driver as hashed n-grams (some tens of megabytes). It is a vector of fixed size,
so scoring any number of texts is one pass without a shuffle.

NULL and empty texts have no n-grams and get the score of the offset alone. An
empty table gives an empty result; documents without labels of both kinds are an
error.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scoutlens.llm.labelled import fit_sigmoid, fold_of, sigmoid, training_sample
from scoutlens.llm.words import Block, mix, read_words, text_blocks, window_hashes

FIT_ROWS = 8_000
BLOCK_BYTES = 1 << 20  # a block's n-grams take some 45 times its size
FEATURE_BITS = 18
FEATURES = 1 << FEATURE_BITS
COST = 1.0
PASSES = 12
FOLDS, HELD_OUT_FOLD = 3, 1


class Model(NamedTuple):
    weights: np.ndarray
    offset: float
    slope: float
    shift: float


def _byte_kinds() -> np.ndarray:
    """Capital, small letter, digit, beyond ASCII; other signs stand for themselves."""
    kinds = np.arange(256, dtype=np.uint64)
    for kind, members in enumerate((range(0x41, 0x5B), range(0x61, 0x7B), range(0x30, 0x3A), range(0x80, 0x100)), 1):
        kinds[list(members)] = kind
    return kinds


BYTE_KINDS = _byte_kinds()


def ngrams(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct hashed n-grams, end to end, and where each text's begin (one entry more than texts)."""
    words = read_words(block)
    texts = len(block.offsets) - 1
    first, last = BYTE_KINDS[block.data[words.starts]], BYTE_KINDS[block.data[words.ends - 1]]
    second = BYTE_KINDS[block.data[np.minimum(words.starts + 1, words.ends - 1)]]
    again = np.zeros(len(first), np.uint64)
    again[1:] = words.hashes[1:] == words.hashes[:-1]
    again[words.begins[:-1][words.begins[:-1] < len(again)]] = 0
    shapes = words._replace(hashes=mix(first | second << np.uint64(8) | last << np.uint64(16) | again << np.uint64(24)))
    text = np.repeat(np.arange(texts), np.diff(words.begins)) << FEATURE_BITS
    keys = []
    for stream, length in ((words, 1), (words, 2), (shapes, 1), (shapes, 2), (shapes, 3)):
        hashes, whole = window_hashes(stream, length)
        keys.append(text[whole] | (hashes[whole] >> np.uint64(64 - FEATURE_BITS)).astype(np.int64))
    keys = np.unique(np.concatenate(keys))
    return keys & (FEATURES - 1), np.searchsorted(keys, np.arange(texts + 1) << FEATURE_BITS)


def count_ratios(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Log ratio of an n-gram's smoothed share among good and among bad texts."""
    counts = np.ones((2, FEATURES))
    for own, label in zip(texts, labels, strict=True):
        counts[int(label), own] += 1
    shares = counts / counts.sum(axis=1, keepdims=True)
    return np.log(shares[1] / shares[0])


def descend(texts: list[np.ndarray], ratios: np.ndarray, signs: np.ndarray) -> tuple[np.ndarray, float]:
    """Hinge-loss weights and offset by dual coordinate descent over the texts."""
    weights, offset = np.zeros(FEATURES), 0.0
    values = [ratios[own] / max(np.sqrt(len(own)), 1) for own in texts]
    norms = np.array([v @ v + 1 for v in values])
    duals, order = np.zeros(len(texts)), np.random.default_rng(7)
    for _ in range(PASSES):
        for i in order.permutation(len(texts)):
            own, value, sign = texts[i], values[i], signs[i]
            slope = sign * (weights[own] @ value + offset) - 1
            dual = min(max(duals[i] - slope / norms[i], 0.0), COST)
            if dual != duals[i]:
                change = (dual - duals[i]) * sign
                weights[own] += change * value
                offset += change
                duals[i] = dual
    return weights, offset


def fit(sample: DataFrame) -> Model:
    """Fit on ``text`` and ``label`` (1: good) of a bounded sample."""

    def hashed(batches):
        for batch in batches:
            for block in text_blocks(batch.column("text"), BLOCK_BYTES):
                own, begins = ngrams(block)
                rows = batch.slice(block.first, len(begins) - 1)
                grams = [own[a:b].astype("<i4").tobytes() for a, b in zip(begins[:-1], begins[1:], strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(grams, pa.binary()), rows.column("label")], ["grams", "label"])

    rows = sample.mapInArrow(hashed, "grams binary, label int").toArrow()
    texts = sorted(zip(rows["grams"].to_pylist(), rows["label"].to_pylist(), strict=True))  # whatever order tasks end in
    labels = np.array([label for _, label in texts])
    texts = [np.frombuffer(grams, "<i4") for grams, _ in texts]
    if len(set(labels.tolist())) < 2:
        raise ValueError("a quality model needs texts of both labels")
    tuning = np.arange(len(texts)) % 5 == 0 if len(texts) >= 50 else np.ones(len(texts), bool)
    fitting = np.flatnonzero(~tuning if len(texts) >= 50 else tuning)
    own = [texts[i] for i in fitting]
    ratios = count_ratios(own, labels[fitting])
    weights, offset = descend(own, ratios, labels[fitting] * 2 - 1)
    weights = (weights * ratios).astype(np.float32)
    margins = np.array([weights[t].sum() / max(np.sqrt(len(t)), 1) + offset for t in texts])
    return Model(weights, offset, *fit_sigmoid(margins[tuning], labels[tuning]))


def quality_score(model: Model, text: Column) -> Column:
    """Probability that a text is good, 0 to 1."""
    sent = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        model, out = sent.value, []
        for block in text_blocks(texts, BLOCK_BYTES):
            own, begins = ngrams(block)
            counts = np.diff(begins)
            sums = np.bincount(np.repeat(np.arange(len(counts)), counts), model.weights[own], len(counts))
            margins = sums / np.sqrt(np.maximum(counts, 1)) + model.offset
            out.append(sigmoid(model.slope * margins + model.shift))
        return pa.array(np.concatenate([np.zeros(0), *out]))

    return score(text.cast("string"))


def fit_on_labels(docs: DataFrame, labels: DataFrame, rows: int = FIT_ROWS) -> Model:
    """Fit on the labelled documents outside the held-out fold; an empty table has nothing to fit on or to score."""
    if docs.isEmpty():
        return Model(np.zeros(FEATURES, np.float32), 0.0, 1.0, 0.0)
    usable = labels.where(fold_of(F.col("doc_id"), FOLDS) != HELD_OUT_FOLD)
    return fit(training_sample(docs, usable, "quality", rows))


def score_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document; ``held_out`` marks those whose labels the model never saw."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit_on_labels(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    scored = docs.select("doc_id", quality_score(model, F.col("text")).alias("score"))
    return scored.select(
        "doc_id",
        F.coalesce(fold_of(F.col("doc_id"), FOLDS) == HELD_OUT_FOLD, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents that the classifier accepts, with all their columns."""
    return docs.where(quality_score(fit_on_labels(docs, labels), F.col("text")) >= 0.5)
