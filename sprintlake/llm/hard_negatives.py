"""Hard negatives for training embeddings: rows of another label that score nearly as high as a positive.

Anchors that point the same way form a cluster. For each cluster the candidates
are sorted once, by the most that they can score with any of its anchors: their
length times the cosine of their angle to the cluster's centre, less the
cluster's own angle. Every anchor of the cluster walks down this one list and
stops where nothing below can count any more.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlake.llm.common import keyed, partitions
from sprintlake.llm.files import open_folder
from sprintlake.llm.top_k import matrix
from sprintlake.session import saved, shared_dir

#: Anchors per file, anchors per cluster on average, and candidates that a task sorts at a time.
FILE_ANCHORS, CLUSTER_ANCHORS, SHARD_ROWS = 8192, 8, 65_536
#: Scores that are worked out at once.
_SCORES = 1 << 18
_LOWEST, _HIGHEST = -(2**62), 2**62


def labelled_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     scale: int = 256) -> DataFrame:
    """(id, v, label): components times scale, rounded down.

    Rows without an id or a label, without a vector, or with null or
    non-finite components are left out.
    """
    rows = keyed(table, key, **{vector: "array<double>", label: "long"}).where(F.expr(
        f"{label} is not null and {vector} is not null "
        f"and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    return rows.select(F.col(key).alias("id"), F.expr(f"transform({vector}, x -> cast(floor({scale}D * x) as long))").alias("v"),
                       F.col(label).alias("label"))


def _units(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    length = np.linalg.norm(vectors, axis=1)
    return vectors / np.where(length, length, 1)[:, None], length


def cluster(rows: pa.Table) -> pa.Table:
    """Add to each anchor the number of its cluster, by spherical k-means."""
    unit, _ = _units(matrix(rows, max(map(len, rows["v"]), default=0)).astype(float))
    centres = unit[:: CLUSTER_ANCHORS]
    for _ in range(5):
        nearest = (unit @ centres.T).argmax(1) if centres.size else np.zeros(len(unit), np.int64)
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        centres = _units(np.add.reduceat(unit[order], starts))[0]
    return rows.append_column("cluster", pa.array(nearest))


class Walk:
    """Anchors of one file, and the best candidates found for them.

    An anchor has one or more ranges of scores; for each it keeps the k best
    candidates whose score lies in the range.
    """

    def __init__(self, anchors: pa.Table, width: int, k: int) -> None:
        self.k, self.ids, self.labels = k, anchors["id"].to_numpy(), anchors["label"].to_numpy()
        self.vectors = matrix(anchors, width)
        ranges = max(len(x) for x in anchors["lows"])
        self.lows, self.highs = np.full((len(anchors), ranges), _HIGHEST), np.full((len(anchors), ranges), _LOWEST)
        for name, out in (("lows", self.lows), ("highs", self.highs)):
            for i, own in enumerate(anchors[name].to_pylist()):
                out[i, : len(own)] = own
        self.unit, self.length = _units(self.vectors.astype(float))
        numbers = anchors["cluster"].to_numpy()
        order = np.argsort(numbers, kind="stable")
        self.clusters = np.split(order, np.flatnonzero(np.diff(numbers[order])) + 1)
        self.found = np.zeros((4, 0), np.int64)
        self.scored = 0

    def over(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, same_label: bool) -> None:
        """Take in all candidates that count."""
        unit, length = _units(vectors.astype(float))
        # Sums of products up to 2**53 are exact as floating-point numbers, and faster.
        exact = float if self.length.max() * length.max(initial=0) < 2**52 else np.int64
        own, others = self.vectors.astype(exact), vectors.astype(exact)
        for members in self.clusters:
            centre = _units(self.unit[members].mean(0)[None])[0][0]
            angle = np.arccos(np.clip(unit @ centre, -1, 1))
            widest = np.arccos(np.clip(self.unit[members] @ centre, -1, 1)).max()
            most = length * np.cos(np.maximum(angle - widest, 0))
            order = np.argsort(-most)
            # Rounding must not end a walk too early.
            most = most[order] + 1e-6 * length.max(initial=0)
            at = 0
            while at < len(order):
                members = members[self.length[members] * most[at] >= self.lows[members].min(1)]
                if not len(members):
                    break
                block = order[at : at + max(64, _SCORES // len(members))]
                at += len(block)
                self.scored += len(members) * len(block)
                scores = (own[members] @ others[block].T).astype(np.int64)
                fits = (labels[block] == self.labels[members][:, None]) == same_label
                fits &= ids[block] != self.ids[members][:, None]
                self._keep(members, scores, fits, ids[block])

    def _keep(self, members: np.ndarray, scores: np.ndarray, fits: np.ndarray, ids: np.ndarray) -> None:
        ranges = self.lows.shape[1]
        new = []
        for i in range(ranges):
            row, column = np.nonzero(fits & (scores >= self.lows[members, i, None]) & (scores <= self.highs[members, i, None]))
            new.append(np.stack([members[row] * ranges + i, -scores[row, column], ids[column], members[row]]))
        new = np.concatenate(new, axis=1)
        if not new.shape[1]:
            return
        touched = np.isin(self.found[0], new[0])
        both = np.concatenate([self.found[:, touched], new], axis=1)
        both = both[:, np.lexsort(both[2::-1])]
        first = np.flatnonzero(np.diff(both[0], prepend=-1))
        rank = np.arange(both.shape[1]) - np.repeat(first, np.diff(np.append(first, both.shape[1])))
        both, rank = both[:, rank < self.k], rank[rank < self.k]
        # From now on only a score as high as the k-th counts.
        full = both[:, rank == self.k - 1]
        self.lows[full[3], full[0] % ranges] = -full[1]
        self.found = np.concatenate([self.found[:, ~touched], both], axis=1)

    def result(self) -> pa.RecordBatch:
        place, score, other, anchor = self.found
        return pa.RecordBatch.from_arrays([pa.array(x) for x in (self.ids[anchor], place % self.lows.shape[1], other, -score)],
                                          ["anchor_id", "place", "id", "score"])


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= SHARD_ROWS:
            yield pa.Table.from_batches(held)
            held = []
    if sum(map(len, held)):
        yield pa.Table.from_batches(held)


def best_in_ranges(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """(anchor_id, place, rank, id, score): for each anchor and each of its ranges of scores, the k best rows.

    ``anchors`` is (id, v, label, block, cluster, lows, highs), ``rows`` is
    (id, v, label). The anchors are written as files, which every task reads
    one after another for its own rows: so rows are neither copied nor
    shuffled, and no more than one file of anchors is in memory.
    """
    folder = f"{shared_dir(rows.sparkSession)}/sprintlake/anchors/{uuid.uuid4().hex}"
    anchors.write.partitionBy("block").parquet(folder)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        files = [x.path for x in system.get_file_info(fs.FileSelector(path, recursive=True)) if x.path.endswith(".parquet")]
        for shard in _shards(batches):
            ids, labels = shard["id"].to_numpy(), shard["label"].to_numpy()
            longest = max(map(len, shard["v"]), default=0)
            for file in sorted(files):
                with system.open_input_file(file) as source:
                    own = pq.read_table(source)
                if len(own):
                    width = max(longest, max(map(len, own["v"])))
                    found = Walk(own, width, k)
                    found.over(ids, labels, matrix(shard, width), same_label)
                    yield found.result()

    found = rows.select("id", "v", "label").mapInArrow(walk, "anchor_id long, place long, id long, score long")
    order = Window.partitionBy("anchor_id", "place").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(anchors: DataFrame, rows: DataFrame, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    Both tables are (id, v, label). An anchor's positives are the rows of its
    label with the highest inner products, itself left out. Its negatives for
    a positive are the highest-scoring rows of other labels whose score is
    from ``least`` to ``most`` per cent of the positive's. Equal scores are
    ranked by the smaller id. Where there are fewer, all are returned; an
    anchor without positives has no rows. Scores must fit into 62 bits.
    """
    spark = rows.sparkSession
    rows = saved(rows.repartition(partitions(spark), "id"))
    blocks = anchors.count() // FILE_ANCHORS + 1
    grouped = saved(anchors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks))).groupBy("block").applyInArrow(
        cluster, "id long, v array<long>, label long, block long, cluster long"))
    everything = {"lows": F.array(F.lit(_LOWEST)), "highs": F.array(F.lit(_HIGHEST))}
    near = saved(best_in_ranges(grouped.withColumns(everything), rows, positives, same_label=True))
    # Whole numbers: the lowest score is rounded up, the highest down.
    score = F.col("score")
    ranges = near.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", (
        -F.floor(-score * least / 100)).alias("low"), F.floor(score * most / 100).alias("high")))).alias("of"))
    wanted = grouped.join(ranges, "id").select(*grouped.columns, F.col("of.low").alias("lows"), F.col("of.high").alias("highs"))
    far = best_in_ranges(wanted, rows, negatives, same_label=False)
    far = far.select("anchor_id", (F.col("place") + 1).alias("_place"), "rank", F.col("id").alias("negative_id"),
                     F.col("score").alias("negative_score"))
    return far.join(near.select("anchor_id", F.col("rank").alias("_place"), F.col("id").alias("positive_id"),
                                F.col("score").alias("positive_score")), ["anchor_id", "_place"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
