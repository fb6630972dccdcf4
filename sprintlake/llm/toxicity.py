"""Toxicity: a linear-chain conditional random field that tags toxic spans.

Labels are given per document. Tokens are labelled from them first: in toxic
documents, a word counts as toxic if there is enough evidence that it, or its
beginning, belongs to toxic documents. How much is enough is tried on a part of
the labelled documents. The field is trained on these tags.
Marginal probabilities from a forward and a backward pass give each document's
score and the offsets of its toxic spans.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm import hashing
from sprintlake.llm.common import documents_of, held_out, read, training_texts

#: Labelled documents that the field learns from, at most.
TRAINING_ROWS = 8_000
PASSES = 4
WEIGHTS = 1 << 18
TOXIC_FROM = 0.5
#: Bytes at a word's beginning that are features of their own, beside the whole word.
BEGINNINGS = (4, 5, 6)
#: A word or beginning can mark toxic words if it is in so many toxic documents, and so many times as frequent there as in others.
LEAST_DOCUMENTS, LEAST_RATIO = 3, 15
#: Levels of evidence that are tried, as logarithms of likelihood ratios. They ask for numbers of documents, not for a
#: share of all, so that a small language's words can reach them too.
LEVELS = (10, 20, 40, 80)
#: One labelled document in so many judges the levels.
JUDGES = 3


class Field(NamedTuple):
    """emission: weights of features, the last one for every word; links: log weights from clean/toxic to clean/toxic."""

    emission: np.ndarray
    links: np.ndarray


class Tokens(NamedTuple):
    features: np.ndarray
    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tokens(texts: pa.Array) -> Iterator[tuple[int, Tokens]]:
    for at, data, offsets in hashing.slices(texts):
        starts, ends, first = hashing.word_bounds(data, offsets, hashing.ALPHANUMERIC)
        sums = hashing.prefix_sums(hashing.LOWER[data])
        parts = [hashing.stretch(sums, starts, ends)]
        parts += [hashing.mix(hashing.stretch(sums, starts, np.minimum(starts + n, ends)) + np.uint64(n)) for n in BEGINNINGS]
        own = np.repeat(offsets[:-1], np.diff(first))
        yield at, Tokens((np.stack(parts) & np.uint64(WEIGHTS - 1)).astype(np.int32), first, starts - own, ends - own)


def _odds(emission: np.ndarray, links: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """Odds of toxic against clean at each word, given it and the words before it in its document.

    Each word maps the odds before it to its own by (a x + b) / (c x + d).
    The sequence is cut into rows: the maps of each row are joined, which
    gives the odds before every row; then all rows advance together.
    """
    width = int(len(emission) ** 0.5) + 1
    padded = np.ones(width * (-(-len(emission) // width)))
    padded[: len(emission)] = emission
    new = np.zeros(len(padded), bool)
    new[: len(begins)] = begins
    a, b = np.where(new, 0, padded * links[1, 1]), np.where(new, padded, padded * links[0, 1])
    c, d = np.where(new, 0, links[1, 0]), np.where(new, 1, links[0, 0])
    a, b, c, d = (x.reshape(-1, width).T.copy() for x in (a, b, c, d))
    rows = a.shape[1]
    p, q, r, s = np.ones(rows), np.zeros(rows), np.zeros(rows), np.ones(rows)
    for i in range(width):
        p, q, r, s = a[i] * p + b[i] * r, a[i] * q + b[i] * s, c[i] * p + d[i] * r, c[i] * q + d[i] * s
        size = p + q + r + s
        p, q, r, s = p / size, q / size, r / size, s / size
    before = np.ones(rows)
    for i in range(1, rows):
        before[i] = (p[i - 1] * before[i - 1] + q[i - 1]) / (r[i - 1] * before[i - 1] + s[i - 1])
    out = np.empty((width, rows))
    for i in range(width):
        before = out[i] = (a[i] * before + b[i]) / (c[i] * before + d[i])
    return out.T.ravel()[: len(emission)]


def marginals(found: Tokens, field: Field) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The probability that each word is toxic; the odds before and after each word, of which it consists."""
    weight = np.exp(np.clip(field.emission[found.features].sum(0) + field.emission[-1], -25, 25)).astype(np.float64)
    links = np.exp(field.links)
    first = found.first[:-1][np.diff(found.first) > 0]
    last = found.first[1:][np.diff(found.first) > 0] - 1
    begins, stops = np.zeros(len(weight), bool), np.zeros(len(weight), bool)
    begins[first] = stops[last] = True
    ahead = _odds(weight, links, begins)
    behind = _odds(weight[::-1], links.T, stops[::-1])[::-1]
    odds = ahead * behind / weight
    return odds / (1 + odds), ahead, behind


def scores(found: Tokens, toxic: np.ndarray) -> np.ndarray:
    """The largest probability of each document's words, 0 without words. Some document must have words."""
    out = np.zeros(len(found.first) - 1)
    some = np.flatnonzero(np.diff(found.first))
    out[some] = np.maximum.reduceat(toxic, found.first[some])
    return out


def _evidence(rows: list[tuple[Tokens, np.ndarray]]) -> np.ndarray:
    """For each word and beginning, how much likelier its documents' labels are if it has a toxic share of its own (a logarithm)."""
    counts = np.zeros((2, len(BEGINNINGS) + 1, WEIGHTS))
    sizes = np.ones(2)
    for found, labels in rows:
        text = np.repeat(np.arange(len(labels)), np.diff(found.first))
        for k in range(len(BEGINNINGS) + 1):
            own = np.unique(text * WEIGHTS + found.features[k])
            np.add.at(counts, (labels[own // WEIGHTS], k, own % WEIGHTS), 1)
        sizes += np.bincount(labels, minlength=2)
    expected = counts.sum(0) * (sizes / sizes.sum())[:, None, None]
    evidence = (counts * np.log(np.maximum(counts, 1) / np.where(counts > 0, expected, 1))).sum(0)
    able = (counts[1] >= LEAST_DOCUMENTS) & (counts[1] / sizes[1] >= LEAST_RATIO * (counts[0] + 0.5) / sizes[0])
    return np.where(able, evidence, 0)


def _tags(rows: list[tuple[Tokens, np.ndarray]], marks: np.ndarray) -> list[np.ndarray]:
    """Toxic words of the labelled documents: see the module's description."""
    return [np.any([marks[k][found.features[k]] for k in range(len(marks))], 0) & (np.repeat(labels, np.diff(found.first)) == 1)
            for found, labels in rows]


def _fit(rows: list[tuple[Tokens, np.ndarray]], marks: np.ndarray, passes: int = PASSES) -> Field:
    """Gradient ascent on the likelihood of the tags, with a step size per weight."""
    field = Field(np.zeros(WEIGHTS + 1), np.zeros((2, 2)))
    field.emission[-1] = -3
    squares, link_squares = np.full(WEIGHTS + 1, 1e-2), np.full((2, 2), 1e-2)
    tagged = list(zip(rows, _tags(rows, marks), strict=True))
    for _ in range(passes):
        for (found, _labels), tags in tagged:
            if not len(tags):
                continue
            toxic, ahead, behind = marginals(found, field)
            miss = tags - toxic
            gradient = np.zeros(WEIGHTS + 1)
            for own in found.features:
                gradient += np.bincount(own, miss, WEIGHTS + 1)
            gradient[-1] = miss.sum()
            inner = np.ones(len(tags), bool)
            inner[found.first[:-1][np.diff(found.first) > 0]] = False
            at = np.flatnonzero(inner)
            pair = np.exp(field.links)[:, :, None] * np.stack([np.ones(len(at)), ahead[at - 1]])[:, None] * np.stack(
                [np.ones(len(at)), behind[at]])[None]
            pair /= pair.sum((0, 1))
            seen = np.zeros((2, 2))
            np.add.at(seen, (tags[at - 1].astype(int), tags[at].astype(int)), 1)
            change = seen - pair.sum(2)
            squares += gradient**2
            link_squares += change**2
            field.emission[:] += 0.8 * gradient / np.sqrt(squares)
            field.links[:] += 0.2 * change / np.sqrt(link_squares)
    return field


def _level(learnt: list[tuple[Tokens, np.ndarray]], judges: list[tuple[Tokens, np.ndarray]]) -> int:
    """The level of evidence with the smallest sum of two shares: toxic judges that are missed, and clean ones taken for toxic."""
    evidence, errors = _evidence(learnt), []
    for level in LEVELS:
        field, wrong, sizes = _fit(learnt, evidence >= level, 1), np.zeros(2), np.ones(2)
        for found, labels in judges:
            if not found.first[-1]:
                continue
            toxic = scores(found, marginals(found, field)[0]) >= TOXIC_FROM
            wrong += np.bincount(labels[toxic != labels], minlength=2)
            sizes += np.bincount(labels, minlength=2)
        errors.append((wrong / sizes).sum())
    return LEVELS[int(np.argmin(errors))]


def _train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    learnt, judges = [], []
    for batch in batches:
        judging = np.arange(batch.num_rows) % JUDGES == JUDGES - 1
        for rows, own in ((learnt, ~judging), (judges, judging)):
            part = batch.filter(pa.array(own))
            labels = part["label"].to_numpy()
            rows += [(found, labels[at : at + len(found.first) - 1]) for at, found in tokens(part["text"])]
    rows = learnt + judges
    field = _fit(rows, _evidence(rows) >= _level(learnt, judges))
    yield pa.RecordBatch.from_arrays([pa.array([field.emission.astype(np.float32).tobytes()], pa.binary()),
                                      pa.array([field.links.tobytes()], pa.binary())], ["emission", "links"])


def train(documents: DataFrame, labels: DataFrame, most: int = TRAINING_ROWS) -> Field:
    """A field for labels.toxic. Without labels, every word is taken for clean."""
    fitted = training_texts(documents, labels, "toxic", most).mapInArrow(_train, "emission binary, links binary").collect()
    if not fitted:
        return Field(np.append(np.zeros(WEIGHTS), -10).astype(np.float32), np.zeros((2, 2)))
    return Field(np.frombuffer(fitted[0].emission, np.float32), np.frombuffer(fitted[0].links).reshape(2, 2))


def toxic_spans(documents: DataFrame, field: Field, toxic_from: float = TOXIC_FROM) -> DataFrame:
    """(doc_id, score, spans): the largest marginal of a document's words, and the toxic words' offsets in UTF-8 bytes.

    Null, empty and wordless texts have score 0 and no spans.
    """
    sent = documents.sparkSession.sparkContext.broadcast(field)
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def tag(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, found in tokens(batch["text"]):
                score = np.zeros(len(found.first) - 1)
                size = np.zeros(len(found.first), np.int32)
                places = np.zeros(0, np.int64)
                if found.first[-1]:
                    toxic = marginals(found, sent.value)[0]
                    score = scores(found, toxic)
                    places = np.flatnonzero(toxic >= toxic_from)
                    size = np.searchsorted(places, found.first).astype(np.int32)
                spans = pa.StructArray.from_arrays([pa.array(found.starts[places]), pa.array(found.ends[places])], fields=list(kind.value_type))
                yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(at, len(score)), pa.array(score),
                                                  pa.ListArray.from_arrays(pa.array(size), spans, type=kind)], ["doc_id", "score", "spans"])

    return documents_of(documents).mapInArrow(tag, "doc_id long, score double, spans array<struct<start:long,end:long>>")


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from the labelled documents that are not held out."""
    documents = read(spark, source_dir, "documents")
    field = train(documents, read(spark, source_dir, "labels"))
    return toxic_spans(documents, field).select(
        "doc_id", held_out("doc_id").alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), F.size("spans").alias("n_spans"))
