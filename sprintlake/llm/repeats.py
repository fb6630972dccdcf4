"""Removal of long repeated passages with a run-length index.

A passage of `length` bytes that occurs twice contains the same anchor both
times: of all short windows in it, the one with the smallest hash. So passages
are spread by their anchors, and all copies of a passage meet in one group. There
the passages are sorted by their text into a Burrows-Wheeler transform, of which
only the ends of its runs are kept with samples. Streaming every stretch of text
backwards through it gives its matching statistics: inside a run, a match with
earlier text carries over from one byte to the one before; at the ends of runs, a
sample decides. An anchor that many different stretches share would make a group that
grows with the corpus: their passages are spread one by one, by their own hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm import hashing
from sprintlake.llm.common import documents_of, partitions, read
from sprintlake.session import saved

#: Bytes of a passage that is removed where it repeats earlier text.
LENGTH = 100
ANCHOR_BYTES = 24
#: A run of passages with one anchor; text is the hash of the bytes they cover.
_STRETCH = np.dtype([("anchor", "<u8"), ("text", "<u8"), ("doc_id", "<i8"), ("start", "<i8"), ("passages", "<i4")])
#: An anchor with more different stretches is frequent; related stretches then have SPLIT in its place.
FREQUENT, SPLIT = 1_000, 0
#: What is known of a stretch: its text also starts earlier, or only its anchor is found elsewhere.
COPY, RELATED = 1, 2
_PARTS = "bucket int, part long, copies binary, related binary"


def pack(rows: np.ndarray) -> bytes:
    """Rows of _STRETCH, column by column, ids and places as differences."""
    steps = {x: np.diff(rows[x], prepend=0) for x in ("doc_id", "start")}
    return zstandard.compress(b"".join(steps.get(x, rows[x]).tobytes() for x in _STRETCH.names), 1)


def unpack(data: bytes | None) -> np.ndarray:
    data = zstandard.decompress(data) if data else b""
    rows, at = np.empty(len(data) // _STRETCH.itemsize, _STRETCH), 0
    for name in _STRETCH.names:
        size = len(rows) * _STRETCH[name].itemsize
        column = np.frombuffer(data[at : at + size], _STRETCH[name])
        rows[name] = np.cumsum(column) if name in ("doc_id", "start") else column
        at += size
    return rows


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, anchor: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, numbers of passages and anchors of the runs of passages that share an anchor."""
    if len(data) < length:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = hashing.prefix_sums(data)
    at = np.arange(len(data) - anchor + 1)
    hashes = hashing.mix((sums[anchor:] - sums[:-anchor]) * hashing.powers(len(sums))[1][: len(at)])
    low = (hashes & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    # The smallest of the hashes in a passage, by doubling.
    width, have = length - anchor + 1, 1
    while have < width:
        step = min(have, width - have)
        low = np.minimum(low[:-step], low[step:])
        have += step
    place = (low & np.uint64(0xFFFFFFFF)).astype(np.int64)
    edges = np.zeros(len(data) + 1, np.int32)
    long = np.diff(offsets) >= length
    edges[offsets[:-1][long]] += 1
    edges[offsets[1:][long] - length + 1] -= 1
    whole = np.cumsum(edges)[: len(place)] > 0
    turn = np.ones(len(place) + 1, bool)
    turn[1:-1] = (place[1:] != place[:-1]) | (whole[1:] != whole[:-1])
    cuts = np.flatnonzero(turn)
    starts, counts = cuts[:-1][whole[cuts[:-1]]], np.diff(cuts)[whole[cuts[:-1]]]
    return starts, counts, hashes[place[starts]]


def _first(rows: np.ndarray) -> np.ndarray:
    """Whether each stretch is the earliest with its text."""
    order = np.lexsort((rows["start"], rows["doc_id"], rows["text"]))
    text = rows["text"][order]
    first = np.ones(len(rows), bool)
    first[order[1:]] = text[1:] != text[:-1]
    return first


def _spread(batches: Iterator[pa.RecordBatch], length: int, anchor: int, buckets: int) -> Iterator[pa.RecordBatch]:
    """The stretches of some hundred documents, by anchor. Repeats among these documents are set apart at once (-1)."""
    for batch in batches:
        for at, data, offsets in hashing.slices(batch["text"]):
            starts, counts, anchors = stretches(data, offsets, length, anchor)
            ids = batch["doc_id"].slice(at, len(offsets) - 1).to_numpy()
            text = np.searchsorted(offsets, starts, "right") - 1
            rows = np.empty(len(starts), _STRETCH)
            rows["anchor"], rows["passages"], rows["doc_id"], rows["start"] = anchors, counts, ids[text], starts - offsets[text]
            rows["text"] = hashing.stretch(hashing.prefix_sums(data), starts, starts + counts + length - 1)
            first = _first(rows)
            copies, rows = rows[~first], rows[first]
            bucket = (rows["anchor"] % np.uint64(buckets)).astype(np.int64)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            out = [(-1, int(ids[0]), pack(copies), None)] if len(copies) else []
            out += [(i, int(ids[0]), None, pack(rows[order[a:b]]))
                    for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            if out:
                yield _parts(out).combine_chunks().to_batches()[0]


def _parts(rows: list[tuple]) -> pa.Table:
    kinds = [pa.int32(), pa.int64(), pa.binary(), pa.binary()]
    columns = zip(*rows, strict=True) if rows else [[]] * 4
    return pa.table([pa.array(x, t) for x, t in zip(columns, kinds, strict=True)], ["bucket", "part", "copies", "related"])


def _compare(table: pa.Table, frequent: int) -> pa.Table:
    """Of the stretches in a bucket, copies of earlier ones, and first ones whose anchor other texts have too."""
    table = table.select(["bucket", "part", "copies", "related"])
    if table["bucket"][0].as_py() < 0:
        return table
    each = [unpack(x) for x in table["related"].to_pylist()]
    rows = np.concatenate(each)
    first = _first(rows)
    _, group, texts = np.unique(rows["anchor"], return_inverse=True, return_counts=True)
    different = np.bincount(group[first], minlength=len(texts))[group]
    related = first & (different > 1)
    out, at = [], 0
    for part, own in zip(table["part"].to_pylist(), each, strict=True):
        mine = slice(at, at + len(own))
        at += len(own)
        own["anchor"][different[mine] > frequent] = SPLIT
        if (~first[mine] | related[mine]).any():
            out.append((0, part, pack(own[~first[mine]]), pack(own[related[mine]])))
    return _parts(out)


def _by_document(table: pa.Table) -> pa.Table:
    """The copies and related stretches of each document of a part."""
    copies, related = (np.concatenate([unpack(x) for x in table[k].to_pylist()]) for k in ("copies", "related"))
    ids = np.union1d(copies["doc_id"], related["doc_id"])
    columns = []
    for rows in (copies, related):
        rows = rows[np.lexsort((rows["start"], rows["doc_id"]))]
        cuts = np.searchsorted(rows["doc_id"], ids), np.searchsorted(rows["doc_id"], ids, "right")
        columns.append(pa.array([pack(rows[a:b]) if b > a else None for a, b in zip(*cuts, strict=True)], pa.binary()))
    return pa.table([pa.array(ids, pa.int64()), *columns], ["doc_id", "copies", "related"])


def _texts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The bytes of related stretches, or of each of their passages if the anchor is frequent."""
    for batch in batches:
        for part in (batch.slice(i, 200) for i in range(0, batch.num_rows, 200)):
            rows, texts = [], []
            for text, related in zip(part["text"].cast(pa.large_binary()).to_pylist(), part["related"].to_pylist(), strict=True):
                own = unpack(related)
                rows.append(own)
                texts += [text[a : a + n + length - 1] for a, n in zip(own["start"].tolist(), own["passages"].tolist(), strict=True)]
            rows = np.concatenate(rows)
            split = rows["anchor"] == SPLIT
            whole = rows[~split]
            yield _located(whole["anchor"], whole, length, pa.array([x for x, y in zip(texts, split, strict=True) if not y], pa.binary()))
            if split.any():
                yield from _passages(rows[split], b"".join(x for x, y in zip(texts, split, strict=True) if y), length)


def _located(keys: np.ndarray, rows: np.ndarray, length: int, texts: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(keys.astype(np.int64)), pa.array(rows["doc_id"]), pa.array(rows["start"]),
         pa.array(rows["start"] + rows["passages"] + length - 1), texts], ["key", "doc_id", "start", "end", "text"])


def _passages(rows: np.ndarray, texts: bytes, length: int, most: int = 50_000) -> Iterator[pa.RecordBatch]:
    """The passages of stretches, whose texts stand back to back. Those that repeat others of them have no text."""
    data, counts = np.frombuffer(texts, np.uint8), rows["passages"].astype(np.int64)
    inner = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.arange(len(inner)) + np.repeat(np.arange(len(rows)) * (length - 1), counts)
    own = np.repeat(rows, counts)
    own["start"] += inner
    own["passages"] = 1
    own["text"] = hashing.stretch(hashing.prefix_sums(data), at, at + length)
    first = _first(own)
    repeats = own[~first]
    if len(repeats):
        # Passages that follow each other become one row.
        cuts = np.flatnonzero(np.append(True, (np.diff(repeats["start"]) != 1) | (np.diff(repeats["doc_id"]) != 0)))
        joined = repeats[cuts]
        joined["passages"] = np.diff(np.append(cuts, len(repeats)))
        yield _located(joined["text"], joined, length, pa.nulls(len(joined), pa.binary()))
    own, at = own[first], at[first]
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    for i in range(0, len(own), most):
        some = own[i : i + most]
        ends = np.arange(len(some) + 1, dtype=np.int32) * np.int32(length)
        yield _located(some["text"], some, length, pa.Array.from_buffers(
            pa.binary(), len(some), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(windows[at[i : i + most]]))]))


def earlier_matches(texts: list[bytes], length: int) -> np.ndarray:
    """For texts in order, which passages of so many bytes also start earlier: an array of texts by places.

    A run-length index over all passages: sorted by their bytes, equal ones in
    the order of the texts, they are kept as runs of equal preceding bytes.
    """
    sizes = np.array([len(x) for x in texts])
    width = int(sizes.max())
    data = np.frombuffer(b"".join(x.ljust(width + length, b"\0") for x in texts), np.uint8).reshape(len(texts), width + length)
    counts = sizes - length + 1
    places = int(counts.max())
    inside = np.arange(places) < counts[:, None]
    text, place = np.nonzero(inside)
    passages = np.lib.stride_tricks.sliding_window_view(data, length, 1)[text, place]
    passages = np.ascontiguousarray(passages).view(f"S{length}").ravel()
    suffixes = np.argsort(passages, kind="stable")
    before = np.where(place > 0, data[text, place - 1].astype(np.int64), -1 - np.arange(len(text)))[suffixes]
    ends = np.ones(len(suffixes), bool)
    ends[1:] = before[1:] != before[:-1]
    row = np.zeros((len(texts), places), np.int64)
    row[text[suffixes], place[suffixes]] = np.arange(len(suffixes))
    found = np.zeros((len(texts), places + 1), bool)
    for at in range(places - 1, -1, -1):
        # Inside a run, the match of the passage one byte further on extends to this one.
        carried = found[:, at + 1] & ~ends[row[:, at + 1]] if at + 1 < places else np.zeros(len(texts), bool)
        sampled = np.flatnonzero(inside[:, at] & ~carried)
        rows = row[sampled, at]
        found[:, at] = carried
        found[sampled, at] = (rows > 0) & (passages[suffixes[rows]] == passages[suffixes[rows - 1]])
    return found[:, :places] & inside


def _mark(table: pa.Table, length: int) -> pa.Table:
    """(doc_id, start, end) of the bytes that repeat earlier text, in a group of related stretches. Without a text, all of them do."""
    known = table.filter(pc.is_null(table["text"])).select(["doc_id", "start", "end"])
    table = table.filter(pc.is_valid(table["text"]))
    if not len(table):
        return known
    table = table.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    found = earlier_matches(table["text"].to_pylist(), length)
    turn = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    (text, begin), (_, end) = np.nonzero(turn == 1), np.nonzero(turn == -1)
    start = table["start"].to_numpy()[text]
    found = pa.table({"doc_id": table["doc_id"].to_numpy()[text], "start": start + begin, "end": start + end + length - 1})
    return pa.concat_tables([known.cast(found.schema), found])


def with_repeats_removed(documents: DataFrame, result: Callable[[bytes, np.ndarray, int], tuple], fields: dict[str, str],
                         length: int = LENGTH, anchor: int = ANCHOR_BYTES, frequent: int = FREQUENT) -> DataFrame:
    """A row per document: doc_id and what result(text, kept bytes as booleans, number of removed spans) returns.

    A byte goes if `length` bytes around it also start earlier: in a document
    with a smaller id, or further up in the same one. Null counts as empty.
    """
    rows, buckets = documents_of(documents), 2 * partitions(documents.sparkSession)
    known = (rows.mapInArrow(lambda b: _spread(b, length, anchor, buckets), _PARTS)
             .groupBy("bucket", F.when(F.col("bucket") < 0, F.col("part"))).applyInArrow(lambda t: _compare(t, frequent), _PARTS)
             .groupBy("part").applyInArrow(lambda t: _by_document(t), "doc_id long, copies binary, related binary"))
    known = saved(known)
    marks = (rows.join(known.where("related is not null").select("doc_id", "related"), "doc_id")
             .mapInArrow(lambda b: _texts(b, length), "key long, doc_id long, start long, end long, text binary")
             .groupBy(F.pmod("key", F.lit(4 * buckets))).applyInArrow(
                 lambda t: _mark(t.select(["doc_id", "start", "end", "text"]), length), "doc_id long, start long, end long")
             .groupBy("doc_id").agg(F.collect_list(F.struct("start", "end")).alias("marks")))
    spans = known.select("doc_id", "copies").join(marks, "doc_id", "left")
    names, types = ["doc_id", *fields], [pa.string() if x == "string" else pa.int64() for x in fields.values()]

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                out = []
                for text, copies, own in zip(part["text"].cast(pa.large_binary()).to_pylist(), part["copies"].to_pylist(),
                                             part["marks"].to_pylist(), strict=True):
                    text = text or b""
                    edges = np.zeros(len(text) + 1, np.int64)
                    copies = unpack(copies)
                    np.add.at(edges, copies["start"], 1)
                    np.add.at(edges, copies["start"] + copies["passages"] + length - 1, -1)
                    for x in own or ():
                        edges[x["start"]] += 1
                        edges[x["end"]] -= 1
                    keep = np.cumsum(edges)[:-1] == 0
                    out.append(result(text, keep, int(np.count_nonzero(~keep[1:] & keep[:-1])) + int(len(keep) > 0 and not keep[0])))
                columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names)

    return rows.join(spans, "doc_id", "left").mapInArrow(
        remove, ", ".join(f"{k} {v}" for k, v in {"doc_id": "long", **fields}.items()))


def _kept(text: bytes, keep: np.ndarray) -> bytes:
    return text if keep.all() else np.frombuffer(text, np.uint8)[keep].tobytes()


def without_repeats(documents: DataFrame, length: int = LENGTH) -> DataFrame:
    """(doc_id, text, n_removed) of every document. Characters that lose some of their bytes are left out."""
    return with_repeats_removed(
        documents, lambda text, keep, spans: (_kept(text, keep).decode(errors="ignore"), int((~keep).sum())),
        {"text": "string", "n_removed": "long"}, length)


def repeated_passage_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes, removed bytes and spans, and the SHA-256 of the remaining bytes, of every document."""
    return with_repeats_removed(
        read(spark, source_dir, "documents"),
        lambda text, keep, spans: (len(text), int((~keep).sum()), spans, hashlib.sha256(_kept(text, keep)).hexdigest()),
        {"n_bytes": "long", "n_removed": "long", "n_spans": "long", "kept_sha256": "string"})
