"""Packing of tokenised documents into sequences of fixed length by a grouping genetic algorithm.

Pieces of documents are spread over islands. On each, packings evolve: a
crossover takes whole well-filled sequences from one parent, adds those of the
other that need no piece twice, and puts the displaced pieces where they fit
best. Then every island sends its full sequences to the next one, as patterns of
lengths, and evolves again with them as a parent.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.common import documents_of, read
from sprintlake.llm.tokens import Encoder, Vocabulary, vocabulary_of
from sprintlake.session import saved

CAPACITY = 1024
END_OF_DOCUMENT = 2
ISLAND_PIECES = 20_000
#: Packings kept on an island, and crossovers between two migrations.
POPULATION, CROSSOVERS = 4, 10
_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def pieces(documents: DataFrame, vocabulary: Vocabulary, capacity: int = CAPACITY) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's tokens and an end mark, cut if longer than capacity.

    All pieces but the first are full. A null or empty text is its end mark alone.
    """
    sent = documents.sparkSession.sparkContext.broadcast(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = Encoder(sent.value).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py()), np.uint32(END_OF_DOCUMENT))
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity)
                rows += [(doc_id, i, max(0, end - capacity), end - max(0, end - capacity),
                          zlib.crc32(ids[max(0, end - capacity) : end].tobytes())) for i, end in enumerate(ends)]
            columns = zip(*rows, strict=True) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, pa.int32() if i == 1 else pa.int64()) for i, x in enumerate(columns)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    return documents_of(documents).mapInArrow(cut, _PIECES)


def best_fit(bins: list[list[int]], rest: list[int], capacity: int) -> list[list[int]]:
    """Add lengths to the bins, each where the least room stays, or to new ones."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0
    for i, own in enumerate(bins):
        if room := capacity - sum(own):
            by_room[room].append(i)
            rooms |= 1 << room
    for length in rest:
        if fits := rooms >> length:
            room = length + (fits & -fits).bit_length() - 1
            i = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, i = capacity, len(bins)
            bins.append([])
        bins[i].append(length)
        if room := room - length:
            by_room[room].append(i)
            rooms |= 1 << room
    return bins


def crossover(one: list[list[int]], other: list[list[int]], lengths: np.ndarray, capacity: int,
              chance: random.Random) -> list[list[int]]:
    """A packing of the given lengths with well-filled bins of both parents, which may hold lengths that aren't there."""
    left = np.bincount(lengths, minlength=capacity + 1).tolist()
    child = []
    for parent, share in ((one, 0.6), (other, 1.0)):
        for own in parent:
            if sum(own) < capacity - 1 or chance.random() > share:
                continue
            for i, length in enumerate(own):
                left[length] -= 1
                if left[length] < 0:
                    for x in own[: i + 1]:
                        left[x] += 1
                    break
            else:
                child.append(list(own))
    return best_fit(child, [x for x in range(capacity, 0, -1) for _ in range(left[x])], capacity)


def _fitness(bins: list[list[int]]) -> tuple[int, int]:
    return len(bins), -sum(sum(x) ** 2 for x in bins)


def evolve(lengths: np.ndarray, migrants: list[list[int]], capacity: int, seed: int) -> list[list[int]]:
    """The best packing found for the lengths."""
    chance = random.Random(seed)
    ordered = np.sort(lengths)[::-1].tolist()
    population = [best_fit([], ordered, capacity)]
    if migrants:
        population.append(crossover(migrants, population[0], lengths, capacity, chance))
    while len(population) < POPULATION:
        # Longer pieces first, but not strictly: another packing for each draw.
        population.append(best_fit([], sorted(ordered, key=lambda x: -x * chance.uniform(0.7, 1)), capacity))
    least = -(-int(lengths.sum()) // capacity)
    for _ in range(CROSSOVERS):
        population.sort(key=_fitness)
        if len(population[0]) == least:
            break
        child = crossover(*chance.sample(population, 2), lengths, capacity, chance)
        population[-1] = min(population[-1], child, key=_fitness)
    return min(population, key=_fitness)


def _settle(rows: pa.Table, capacity: int) -> pa.Table:
    """Pack an island's pieces; rows with a pattern are migrants."""
    migrants = [x for x in rows["pattern"].to_pylist() if x]
    rows = rows.filter(pc.is_valid(rows["doc_id"])).sort_by([("length", "ascending"), ("doc_id", "ascending"), ("piece", "ascending")])
    island = rows["island"][0].as_py() if len(rows) else 0
    lengths = rows["length"].to_numpy()
    bins = evolve(lengths, migrants, capacity, island)
    # Pieces of one length are alike: bins take them in order.
    following = np.searchsorted(lengths, np.arange(capacity + 2)).tolist()
    number, offset = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64)
    for i, own in enumerate(bins):
        at = 0
        for length in own:
            number[following[length]], offset[following[length]] = i, at
            following[length] += 1
            at += length
    return rows.drop_columns(["pattern"]).append_column("bin", pa.array(number)).append_column("offset", pa.array(offset))


def pack(parts: DataFrame, capacity: int = CAPACITY, island_pieces: int = ISLAND_PIECES) -> DataFrame:
    """The pieces with sequence_id and offset; the sequences are gapless and no longer than capacity."""
    parts = saved(parts)
    islands = parts.count() // island_pieces + 1
    rows = parts.withColumn("island", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(islands)))
    kind, settled = f"{_PIECES}, island long", f"{_PIECES}, island long, bin long, offset long"
    rows = rows.withColumn("pattern", F.lit(None).cast("array<long>"))
    first = saved(rows.groupBy("island").applyInArrow(lambda t: _settle(t, capacity), settled))
    if islands > 1:
        # An island's full sequences, not counting pieces that fill one alone.
        full = (first.groupBy("island", "bin").agg(F.collect_list("length").alias("pattern"), F.sum("length").alias("sum"))
                .where((F.col("sum") == capacity) & (F.size("pattern") > 1))
                .select(((F.col("island") + 1) % islands).alias("island"), "pattern"))
        first = rows.unionByName(full, allowMissingColumns=True).groupBy("island").applyInArrow(
            lambda t: _settle(t, capacity), settled)
    return first.select(*(x.split()[0] for x in kind.split(", ")[:-1]),
                        (F.col("island") * 2**32 + F.col("bin")).alias("sequence_id"), "offset")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents in sequences of 1024 tokens."""
    return pack(pieces(read(spark, source_dir, "documents"), vocabulary_of()))
