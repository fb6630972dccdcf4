"""Exact ranked search for texts by words, over ball trees of documents.

Documents are sparse vectors of term weights, and near ones are put together in a
tree. A ball of documents has a centre and, for each term, a radius: how far a
document's weight lies above the centre's at most. The score of centre plus
radii bounds all scores in the ball, so a query opens the most promising ball
first and stops when none left can beat its k-th document. Whole numbers decide
the scores.

One radius for all terms would bound scores as well, but texts are so unlike each
other that it excludes next to none of them.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlake.llm import hashing
from sprintlake.llm.common import documents_of, read
from sprintlake.llm.files import open_folder
from sprintlake.session import saved, shared_dir

#: Query terms per file, and documents and words per tree.
FILE_TERMS, TREE_DOCUMENTS, TREE_WORDS = 8192, 16_384, 8_000_000
#: Documents in a smallest ball, balls in a larger one, and numbers that the balls of one level may take.
LEAF, FANOUT, LEVEL_CELLS = 8, 16, 1 << 24
#: Numbers that stand for a document while documents are put together.
_SKETCH = 16


def _terms(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, hashes of terms, number of terms before each text)."""
    for at, data, offsets in hashing.slices(texts):
        words, first = hashing.word_hashes(data, offsets, hashing.ALPHANUMERIC)
        yield at, words.view(np.int64), first


def _counted(texts: np.ndarray, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, term) in this order, and how often each occurs."""
    order = np.lexsort((terms, texts))
    texts, terms = texts[order], terms[order]
    first = np.flatnonzero(np.append(True, (np.diff(texts) != 0) | (np.diff(terms) != 0))) if len(texts) else order
    return texts[first], terms[first], np.diff(np.append(first, len(texts)))


def term_statistics(documents: DataFrame) -> DataFrame:
    """(term, documents, words): in how many documents each term occurs, in parts to be summed.

    In rows without a term, the number of documents that have any, and of all their words.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, words, first in _terms(batch["text"]):
                _, terms, _ = _counted(np.repeat(np.arange(len(first) - 1), np.diff(first)), words)
                terms, n = np.unique(terms, return_counts=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array([None, *terms.tolist()], pa.int64()), pa.array(np.append(np.count_nonzero(np.diff(first)), n)),
                    pa.array(np.append(len(words), np.zeros(len(n), np.int64)))], ["term", "documents", "words"])

    return documents_of(documents).mapInArrow(count, "term long, documents long, words long")


def weighted_queries(items: DataFrame, statistics: DataFrame, documents: int, key: str) -> DataFrame:
    """(key, terms, weights): the terms of each item that documents have; repeats add up."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, words, first in _terms(batch["text"]):
                text, terms, n = _counted(np.repeat(np.arange(len(first) - 1), np.diff(first)), words)
                yield pa.RecordBatch.from_arrays([batch[key].take(pa.array(text + at)), pa.array(terms), pa.array(n)], [key, "term", "n"])

    # Where rows share an id, the largest text counts.
    items = items.where(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.col("text").cast("string")).alias("text"))
    terms = items.mapInArrow(count, f"{key} {items.schema[key].dataType.simpleString()}, term long, n long")
    frequency = statistics.where("term is not null").groupBy("term").agg(F.sum("documents").alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    return (terms.join(frequency, "term").select(key, F.struct("term", (F.col("n") * weight).alias("weight")).alias("t"))
            .groupBy(key).agg(F.sort_array(F.collect_list("t")).alias("t"))
            .select(key, F.col("t.term").alias("terms"), F.col("t.weight").alias("weights")))


class BallTree:
    """Documents as (document, term, weight), sorted; terms are numbered from 0."""

    def __init__(self, documents: np.ndarray, terms: np.ndarray, weights: np.ndarray, n_terms: int) -> None:
        names, document = np.unique(documents, return_inverse=True)
        order = self._near_together(document, terms, weights, len(names), n_terms)
        self.documents, place = names[order], np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        document = place[document]
        order = np.argsort(document, kind="stable")
        document, self.terms, self.weights = document[order], terms[order], weights[order]
        self.starts = np.searchsorted(document, np.arange(len(names) + 1))
        # With very many terms the smallest balls grow, so that a level stays within its share of memory.
        self.leaf = max(LEAF, -(-len(names) * n_terms // LEVEL_CELLS))
        balls = -(-len(names) // self.leaf)
        cell = document // self.leaf * n_terms + self.terms
        order = np.argsort(cell, kind="stable")
        first = np.flatnonzero(np.diff(cell[order], prepend=-1))
        # Centre plus radius of a term is the largest weight in the ball. Weights below 2**24 are exact in 32 bits.
        reach = np.zeros(balls * n_terms, np.float32)
        reach[cell[order][first]] = np.nextafter(np.maximum.reduceat(self.weights[order], first).astype(np.float32), np.float32(np.inf))
        self.levels = [reach.reshape(balls, n_terms)]
        while len(self.levels[-1]) > FANOUT:
            self.levels.append(np.maximum.reduceat(self.levels[-1], np.arange(0, len(self.levels[-1]), FANOUT)))
        self.scored = 0

    @staticmethod
    def _near_together(document: np.ndarray, terms: np.ndarray, weights: np.ndarray, n: int, n_terms: int) -> np.ndarray:
        """An order of documents in which near ones stand together: halves that lie apart, and so on."""
        directions = np.random.default_rng(7).standard_normal((_SKETCH, n_terms))
        sketch = np.stack([np.bincount(document, weights * x[terms], n) for x in directions], axis=1)
        order, open_parts = np.arange(n), [(0, n)]
        while open_parts:
            start, end = open_parts.pop()
            if end - start <= LEAF:
                continue
            own = order[start:end]
            points = sketch[own]
            far = points[((points - points.mean(0)) ** 2).sum(1).argmax()]
            other = points[((points - far) ** 2).sum(1).argmax()]
            order[start:end] = own[np.argsort(points @ (other - far), kind="stable")]
            half = start + max(LEAF, (end - start) // 2 // LEAF * LEAF)
            open_parts += [(start, half), (half, end)]
        return order

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The k documents of highest score, at least ``least``, and more if they tie with the last."""
        query = np.zeros(self.levels[0].shape[1], np.int64)
        query[terms] = weights
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        top = len(self.levels) - 1
        balls = [(-x, top, i) for i, x in enumerate((self.levels[top][:, terms] @ weights.astype(float)).tolist())]
        heapify(balls)
        while balls and -balls[0][0] >= least:
            _, level, i = heappop(balls)
            if level:
                inside = self.levels[level - 1][i * FANOUT : (i + 1) * FANOUT, terms] @ weights.astype(float)
                for j in np.flatnonzero(inside >= least).tolist():
                    heappush(balls, (-inside[j], level - 1, i * FANOUT + j))
                continue
            start, end = i * self.leaf, min((i + 1) * self.leaf, len(self.documents))
            entries = slice(self.starts[start], self.starts[end])
            own = np.add.reduceat(query[self.terms[entries]] * self.weights[entries], self.starts[start:end] - self.starts[start])
            self.scored += end - start
            good = np.flatnonzero(own >= least)
            if len(good):
                found, scores = np.append(found, self.documents[start + good]), np.append(scores, own[good])
                if len(scores) >= k:
                    least = max(least, int(np.partition(scores, -k)[-k]))
                    found, scores = found[scores >= least], scores[scores >= least]
        return found, scores


def rank(documents: DataFrame, items: DataFrame, k: int = 10, key: str = "item_id") -> DataFrame:
    """(key, rank, doc_id, score): for each item, the k documents that score highest with its text, above 0.

    A rare term weighs more, further occurrences in a document add less and
    less, and so do those in long documents. Equal scores are ranked by the
    smaller doc_id. Items without known terms have no rows; items without an id
    take no part, and of those that share one, the largest text counts. Null
    and empty documents are never found.

    Queries are written as files, which every task reads one after another for
    its own documents.
    """
    spark = documents.sparkSession
    statistics = saved(term_statistics(documents))
    total = statistics.where("term is null").agg(*[F.coalesce(F.sum(x), F.lit(0)).alias(x) for x in ("documents", "words")]).first()
    queries = saved(weighted_queries(items, statistics, total.documents, key))
    files = (queries.agg(F.coalesce(F.sum(F.size("terms")), F.lit(0))).first()[0]) // FILE_TERMS + 1
    folder = f"{shared_dir(spark)}/sprintlake/queries/{uuid.uuid4().hex}"
    file = F.pmod(F.xxhash64(key), F.lit(files))
    queries.withColumn("file", file).repartition("file").write.partitionBy("file").parquet(folder)
    kind = queries.schema[key].dataType.simpleString()

    def trees(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(ids, terms of all documents, number of terms before each) of documents enough for a tree."""
        ids, words, sizes = [], [], []
        for batch in batches:
            for at, own, first in _terms(batch["text"]):
                ids.append(batch["doc_id"].slice(at, len(first) - 1).to_numpy())
                words.append(own)
                sizes.append(np.diff(first))
                if sum(map(len, ids)) >= TREE_DOCUMENTS or sum(map(len, words)) >= TREE_WORDS:
                    yield np.concatenate(ids), np.concatenate(words), np.concatenate(sizes)
                    ids, words, sizes = [], [], []
        if ids:
            yield np.concatenate(ids), np.concatenate(words), np.concatenate(sizes)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        paths = sorted(x.path for x in system.get_file_info(fs.FileSelector(path, recursive=True)) if x.path.endswith(".parquet"))
        reached: dict[str, np.ndarray] = {}
        for ids, words, sizes in trees(batches):
            # Weight 100 stands for a document of average length.
            length = 25 + 75 * sizes * total.documents // max(total.words, 1)
            text = np.repeat(np.arange(len(ids)), sizes)
            for name in paths:
                with system.open_input_file(name) as source:
                    asked = pq.read_table(source).combine_chunks()
                vocabulary = np.unique(asked["terms"].combine_chunks().flatten().to_numpy())
                known = np.minimum(np.searchsorted(vocabulary, words), len(vocabulary) - 1)
                known = np.flatnonzero(vocabulary[known] == words)
                document, term, n = _counted(text[known], np.searchsorted(vocabulary, words[known]))
                if not len(document):
                    continue
                tree = BallTree(document, term, 10**9 * n // (1000 * n + 8 * length[document]), len(vocabulary))
                least = reached.setdefault(name, np.ones(len(asked), np.int64))
                rows = []
                for i, (terms, weights) in enumerate(zip(asked["terms"], asked["weights"], strict=True)):
                    found, scores = tree.search(np.searchsorted(vocabulary, terms.values.to_numpy()), weights.values.to_numpy(), k, int(least[i]))
                    if len(found) >= k:
                        least[i] = max(least[i], np.partition(scores, -k)[-k])
                    rows.append((np.full(len(found), i), ids[found], scores))
                item, found, scores = (np.concatenate(x) for x in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays([asked[key].combine_chunks().take(pa.array(item)), pa.array(found), pa.array(scores)],
                                                 [key, "doc_id", "score"])

    found = documents_of(documents).mapInArrow(search, f"{key} {kind}, doc_id long, score long")
    place = F.row_number().over(Window.partitionBy(key).orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select(key, "rank", "doc_id", "score")


def ranked_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return rank(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark"))
