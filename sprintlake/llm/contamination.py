"""Benchmark decontamination: verbatim passages of test items in training documents.

Each shard of training text gets a word-level suffix array. Every suffix of
every test item is looked up in it by binary search; the places found, merged,
are the longest verbatim matches. The array is sparse: suffixes whose first
words begin no test suffix are left out, as no search can end at them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm import hashing
from sprintlake.llm.common import documents_of, read

#: Words of a test passage that must appear in a row; a shorter item must appear whole.
WINDOW = 13
#: Most memory that the table of test items may take on each executor; larger test sets are searched for in several passes.
TABLE_BYTES = 128_000_000
#: A word of a test item takes its hash, the hash of the words from it on, its place, and its share of the filter.
_BYTES_PER_WORD = 8 + 8 + 8 + 8
#: Suffixes of a longer item are dealt to pieces, so that passes are of nearly equal size.
_PIECE = 4096
_AT_ONCE = 1 << 16
_LOOKAHEAD = 4
_PIECES = "item_id long, words array<long>"
_FOUND = ("doc_id long, n_words long, spans array<struct<start:long,end:long>>, items array<string>")


class Heads(NamedTuple):
    """Sorted hashes of the first words of test suffixes, the suffixes' places, and a filter by the hashes' last bits."""

    hashes: np.ndarray
    places: np.ndarray
    seen: np.ndarray


class Suffixes(NamedTuple):
    """The test suffixes to search for, as word hashes: pieces back to back with their bounds, ids and first words.

    item: for each piece a place in names, or -1 without an id. heads: by the number of words hashed.
    """

    words: np.ndarray
    bounds: np.ndarray
    item: np.ndarray
    names: list[str]
    heads: dict[int, Heads]


def _keys(words: np.ndarray, fill: int = 0) -> np.ndarray:
    """Rows of word hashes as byte strings that sort like the rows."""
    width = words.shape[1]
    # A last byte of 1 keeps NumPy from dropping zero bytes at the end.
    out = np.full((len(words), width * 8 + 1), 1, np.uint8)
    out[:, :-1] = np.ascontiguousarray(words.astype(">u8")).view(np.uint8).reshape(len(words), width * 8)
    if fill:
        out[:, -1] = fill
    return out.view(f"S{width * 8 + 1}").ravel()


def _head(words: np.ndarray, at: np.ndarray, depth: int) -> np.ndarray:
    out = np.zeros(len(at), np.uint64)
    for i in range(depth):
        out = hashing.mix(out + words[at + i])
    return out


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """The word hashes of test items; pieces of a long item overlap, so that every window stands whole in one."""
    for batch in batches:
        for at, data, offsets in hashing.slices(batch["text"]):
            words, first = hashing.word_hashes(data, offsets, hashing.ALPHANUMERIC)
            for k in np.flatnonzero(np.diff(first)):
                own = words[first[k] : first[k + 1]].view(np.int64)
                for start in range(0, max(1, len(own) - window + 1), _PIECE):
                    yield pa.RecordBatch.from_arrays([
                        batch["item_id"].slice(at + k, 1), pa.array([own[start : start + _PIECE + window - 1]], pa.list_(pa.int64()))],
                        ["item_id", "words"])


def suffixes(pieces: pa.Table, window: int) -> Suffixes:
    """The table that a pass searches for."""
    lists = pieces["words"].combine_chunks()
    words = lists.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    length = np.minimum(sizes, window)
    count = sizes - length + 1
    places = np.arange(count.sum()) + np.repeat(bounds[:-1] - np.cumsum(count) + count, count)
    depths = np.repeat(np.minimum(length, _LOOKAHEAD), count)
    heads = {}
    for depth in np.unique(depths):
        own = places[depths == depth]
        hashes = _head(words, own, depth)
        order = np.argsort(hashes)
        seen = np.zeros(1 << max(16, int(4 * len(own) - 1).bit_length()), bool)
        seen[hashes & np.uint64(len(seen) - 1)] = True
        heads[int(depth)] = Heads(hashes[order], own[order], seen)
    ids = pieces["item_id"].to_pylist()
    code = {x: i for i, x in enumerate(dict.fromkeys(x for x in ids if x is not None))}
    return Suffixes(words, bounds, np.array([code.get(x, -1) for x in ids], np.int64), [str(x) for x in code], heads)


def _candidates(words: np.ndarray, left: np.ndarray, heads: dict[int, Heads]) -> tuple[np.ndarray, np.ndarray]:
    """Places whose next words begin a test suffix, and the places of those suffixes. left: words to the document's end."""
    found, sought = np.zeros(len(words), bool), [np.zeros(0, np.int64)]
    for depth, known in heads.items():
        at = np.flatnonzero(left >= depth)
        own = _head(words, at, depth)
        near = known.seen[own & np.uint64(len(known.seen) - 1)]
        at, own = at[near], own[near]
        same = known.hashes[np.minimum(np.searchsorted(known.hashes, own), len(known.hashes) - 1)] == own
        found[at[same]] = True
        own = np.unique(own[same])
        begin, end = np.searchsorted(known.hashes, own, "left"), np.searchsorted(known.hashes, own, "right")
        sought.append(known.places[_ranges(begin, end)[1]])
    return np.flatnonzero(found), np.concatenate(sought)


def _ranges(begin: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the ranges [begin, end), each after the number of its range."""
    size = end - begin
    which = np.repeat(np.arange(len(size)), size)
    return which, np.arange(len(which)) + np.repeat(begin - np.cumsum(size) + size, size)


def _rows(words: np.ndarray, places: np.ndarray, left: np.ndarray, window: int, after: int) -> np.ndarray:
    """The next words of each place; after stands behind the last one."""
    ahead = np.minimum(places[:, None] + np.arange(window), len(words) - 1)
    return np.where(np.arange(window) < left[:, None], words[ahead], np.uint64(after))


def search(texts: pa.Array, tests: Suffixes, window: int) -> Iterator[tuple[int, np.ndarray, list, list]]:
    """For each slice of a shard: its first row, words per text, matches per text as spans, and items per text."""
    for at, data, offsets in hashing.slices(texts):
        words, first = hashing.word_hashes(data, offsets, hashing.ALPHANUMERIC)
        counts = np.diff(first)
        spans, items = [[] for _ in counts], [[] for _ in counts]
        left = np.repeat(first[1:], counts) - np.arange(len(words))
        places, sought = _candidates(words, left, tests.heads)
        if len(places):
            keys = _keys(_rows(words, places, left[places], window, 0))
            order = np.argsort(keys, kind="stable")
            array, keys = places[order], keys[order]
            edges, met = np.zeros(len(words) + 1, np.int64), []
            for some in np.split(sought, range(_AT_ONCE, len(sought), _AT_ONCE)):
                piece = np.searchsorted(tests.bounds, some, "right") - 1
                length = np.minimum(tests.bounds[piece + 1] - some, window)
                begin = np.searchsorted(keys, _keys(_rows(tests.words, some, length, window, 0)), "left")
                end = np.searchsorted(keys, _keys(_rows(tests.words, some, length, window, 2**64 - 1), 255), "right")
                which, where = _ranges(begin, end)
                where = array[where]
                fits = left[where] >= length[which]
                which, where = which[fits], where[fits]
                np.add.at(edges, where, 1)
                np.add.at(edges, where + length[which], -1)
                text = np.searchsorted(first, where, "right") - 1
                met.append(np.unique(np.stack([text, tests.item[piece[which]]], 1), axis=0))
            covered = np.concatenate([[False], np.cumsum(edges)[:-1] > 0, [False]])
            # A match ends with its document even if the next one begins with another match.
            turn = np.flatnonzero(covered[1:] != covered[:-1])
            for a, b in zip(turn[::2], turn[1::2], strict=True):
                k = int(np.searchsorted(first, a, "right")) - 1
                while a < b:
                    to = min(b, first[k + 1])
                    if to > a:
                        spans[k].append({"start": int(a - first[k]), "end": int(to - first[k])})
                    a, k = max(a, to), k + 1
            for k, i in np.unique(np.concatenate(met), axis=0):
                if i >= 0:
                    items[k].append(tests.names[i])
        yield at, counts, spans, items


def verbatim_matches(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                     table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Per document: doc_id, n_words, spans (merged matches in words, end excluded), items (ids as text).

    Texts are compared by their words, A-Z lower-cased. Null and empty texts
    have no words and match nothing, as do items without words. Without test
    items, no document has matches. Every text of the benchmark is searched for:
    those that share an id count as one item, and those without an id are in
    spans but not in items. No pass sends more than about table_bytes to an executor.
    """
    spark = documents.sparkSession
    rows = documents_of(documents)
    tests = benchmark.select(benchmark["item_id"].cast("long").alias("item_id"), benchmark["text"].cast("string").alias("text"))
    tests = tests.where("text is not null").distinct()
    pieces = tests.mapInArrow(lambda batches: _pieces(batches, window), _PIECES)
    size = pieces.agg(F.sum(F.size("words"))).first()[0] or 0
    passes = -(-size * _BYTES_PER_WORD // table_bytes) or 1
    parts = []
    for k in range(passes):
        chosen = pieces.where(F.pmod(F.xxhash64("item_id", "words"), F.lit(passes)) == k)
        sent = spark.sparkContext.broadcast(suffixes(chosen.toArrow(), window))

        def find(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at, counts, spans, items in search(batch["text"], sent.value, window):
                    yield pa.RecordBatch.from_arrays([
                        batch["doc_id"].slice(at, len(counts)), pa.array(counts, pa.int64()),
                        pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                        pa.array(items, pa.list_(pa.string()))], ["doc_id", "n_words", "spans", "items"])

        parts.append(rows.mapInArrow(find, _FOUND))
    if passes == 1:
        return parts[0]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionAll(part)
    return found.groupBy("doc_id").agg(
        F.max("n_words").alias("n_words"), F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, table_bytes: int = TABLE_BYTES) -> DataFrame:
    """Per document, how much of it test items cover, and whether that is a twentieth of its words or more."""
    found = verbatim_matches(documents, benchmark, window, table_bytes)
    # Spans from several passes may overlap: count each word once.
    covered = F.aggregate(
        "spans", F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto")),
        lambda s, x: F.struct((s["n"] + F.greatest(F.lit(0), x["end"] - F.greatest(s["upto"], x["start"]))).alias("n"),
                              F.greatest(s["upto"], x["end"]).alias("upto")), lambda s: s["n"])
    return found.select(
        "doc_id", "n_words", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort("items")), 256).alias("items_sha256"), "spans",
    ).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Contamination of every document by the benchmark's items."""
    return contamination(read(spark, source_dir, "documents"), read(spark, source_dir, "benchmark")).drop("spans")
