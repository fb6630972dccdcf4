"""Quality classifier: logistic regression on hashed word n-grams, trained by follow the regularised leader.

Features are the shares of a text's words, runs of symbols and pairs of these,
hashed into a fixed number of weights. A pair of equal words is one feature,
whatever the word, so that babble is known in any language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm import hashing
from sprintlake.llm.common import documents_of, held_out, read, training_texts

#: Labelled documents that the classifier learns from, at most.
TRAINING_ROWS = 12_000
PASSES = 2
WEIGHTS = 1 << 18
#: Weight of the features against the bias; shares of words are small numbers.
_SCALE = 20.0
_STEP, _SMOOTH, _L1, _L2 = 0.5, 1.0, 0.002, 0.01
GOOD_FROM = 0.3


def features(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, features, offsets) for consecutive rows; a text's features lie between its offsets."""
    for at, data, offsets in hashing.slices(texts):
        words, first = hashing.word_hashes(data, offsets, hashing.WORDS_AND_SYMBOLS)
        pairs = np.zeros(len(words), np.uint64)
        if len(words):
            pairs[1:] = np.where(words[1:] == words[:-1], np.uint64(1), words[:-1] * np.uint64(3) + words[1:])
            pairs[first[:-1][np.diff(first) > 0]] = 2
        both = np.stack([words, hashing.mix(pairs)], 1).ravel() & np.uint64(WEIGHTS - 1)
        yield at, both.astype(np.int64), 2 * first


class Leader:
    """Logistic regression with per-weight learning rates and a penalty that keeps rare features at zero."""

    def __init__(self, size: int) -> None:
        self.z, self.n = np.zeros(size + 1), np.zeros(size + 1)

    def weights(self, at: np.ndarray | slice) -> np.ndarray:
        z = self.z[at]
        return np.where(np.abs(z) <= _L1, 0, (np.sign(z) * _L1 - z) / ((_SMOOTH + np.sqrt(self.n[at])) / _STEP + _L2))

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights = self.weights(at)
        gradient = (1 / (1 + np.exp(-np.clip(weights @ values, -30, 30))) - label) * values
        rate = (np.sqrt(self.n[at] + gradient**2) - np.sqrt(self.n[at])) / _STEP
        self.z[at] += gradient - rate * weights
        self.n[at] += gradient**2


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = []
    for batch in batches:
        labels = batch["label"].to_numpy()
        for at, found, first in features(batch["text"]):
            for i, (a, b) in enumerate(zip(first[:-1], first[1:], strict=True)):
                own, counts = np.unique(found[a:b], return_counts=True)
                rows.append((np.append(own, WEIGHTS).astype(np.int32),
                             np.append(_SCALE * counts / max(1, b - a), 1).astype(np.float32), labels[at + i]))
    model = Leader(WEIGHTS)
    for _ in range(PASSES):
        for row in rows:
            model.learn(*row)
    weights = model.weights(slice(None)).astype(np.float32)
    yield pa.RecordBatch.from_arrays([pa.array([weights.tobytes()], pa.binary())], ["weights"])


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> np.ndarray:
    """Weights of a classifier for labels.quality; the last is the bias. Without labels, all are zero."""
    fitted = training_texts(documents, labels, "quality", most).mapInArrow(_train, "weights binary").collect()
    return np.frombuffer(fitted[0].weights, np.float32) if fitted else np.zeros(WEIGHTS + 1, np.float32)


def quality_scores(documents: DataFrame, weights: np.ndarray) -> DataFrame:
    """(doc_id, score): the probability of good quality. A null or empty text has the score of the bias alone."""
    sent = documents.sparkSession.sparkContext.broadcast(weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found, first in features(batch["text"]):
                sums = np.concatenate([[0], np.cumsum(sent.value[found], dtype=np.float64)])[first]
                margin = _SCALE * np.diff(sums) / np.maximum(1, np.diff(first)) + sent.value[-1]
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(margin)),
                                                  pa.array(1 / (1 + np.exp(-np.clip(margin, -30, 30))))], ["doc_id", "score"])

    return documents_of(documents).mapInArrow(score, "doc_id long, score double")


def quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labelled documents that are not held out."""
    documents = read(spark, source_dir, "documents")
    weights = train(documents, read(spark, source_dir, "labels"))
    return quality_scores(documents, weights).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
