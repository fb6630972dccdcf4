"""Line deduplication: repeated lines stay only in the first document that holds them.

Hashes of lines are partitioned by range and sorted by hash, document and
position. One pass over each partition finds the first document of every hash;
a hash that runs over several partitions is settled by a small table with two
rows per partition. The result is a compressed bitmap of kept lines per
document, so no text takes part in the sort.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.common import documents_of, read
from sprintlake.session import saved

#: Shorter lines, in code points without surrounding white space, always stay.
LEAST_CHARS = 10
_SPACE = b" \t\n\r\x0b\x0c"


def _line_keys(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, ids, places = [], [], []
        for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"].cast(pa.large_binary()), strict=True):
            for place, line in enumerate((text.as_py() or b"").split(b"\n")):
                line = line.strip(_SPACE).lower()
                if len(line) >= 4 * least or len(line) >= least and len(line.decode()) >= least:
                    keys.append(xxhash.xxh3_128_digest(line))
                    ids.append(doc_id)
                    places.append(place)
            if len(keys) > 100_000:
                yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64()),
                                                  pa.array(places, pa.int64())], ["key", "doc_id", "line"])
                keys, ids, places = [], [], []
        yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64()),
                                          pa.array(places, pa.int64())], ["key", "doc_id", "line"])


def _repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of a sorted partition: lines after the first document of their key, with key null; all lines of the
    partition's first key, which may have begun before it, with that key; the first document of the first and
    last key, with line null."""
    opening = current = None
    holder = opening_holder = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        raw, keys = batch["key"], batch["key"].to_numpy(zero_copy_only=False).astype("S16")
        ids, places = batch["doc_id"].to_numpy(), batch["line"].to_numpy()
        if current is None:
            opening, opening_holder = raw[0].as_py(), int(ids[0])
        new = np.concatenate([[raw[0].as_py() != current], keys[1:] != keys[:-1]])
        holders = np.concatenate([[holder], ids[new]])[np.cumsum(new)]
        current, holder = raw[len(ids) - 1].as_py(), int(holders[-1])
        is_open = keys == np.array([opening], "S16")
        out = np.flatnonzero(is_open | (ids > holders))
        yield pa.RecordBatch.from_arrays([
            pa.array([opening if x else None for x in is_open[out]], pa.binary()), pa.array(ids[out]),
            pa.array(places[out])], ["key", "doc_id", "line"])
    if current is not None:
        yield pa.RecordBatch.from_arrays([
            pa.array([opening, current], pa.binary()), pa.array([opening_holder, holder], pa.int64()),
            pa.array([None, None], pa.int64())], ["key", "doc_id", "line"])


def _bitmaps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        maps = []
        for lines in batch["lines"]:
            lines = lines.values.to_numpy(zero_copy_only=False)
            keep = np.ones(int(lines.max()) // 8 * 8 + 8, bool)
            keep[lines] = False
            maps.append(zlib.compress(np.packbits(keep, bitorder="little").tobytes()))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(maps, pa.binary())], ["doc_id", "keep"])


def keep_bitmaps(documents: DataFrame, least: int = LEAST_CHARS) -> DataFrame:
    """(doc_id, keep) of the documents that lose lines.

    keep: zlib-compressed bits, lowest first, 0 for a line to drop; lines
    beyond its end stay. Lines are compared without surrounding white space
    and with A-Z lower-cased. Repeats within the first document stay.
    """
    order = ["key", "doc_id", "line"]
    lines = saved(documents_of(documents).mapInArrow(lambda b: _line_keys(b, least), "key binary, doc_id long, line long"))
    found = saved(lines.repartitionByRange(*order).sortWithinPartitions(*order)
                  .mapInArrow(_repeats, "key binary, doc_id long, line long"))
    # Two rows per partition: a bound that doesn't depend on the lines.
    first = found.where("line is null").groupBy("key").agg(F.min("doc_id").alias("holder"))
    across = found.where("key is not null and line is not null").join(F.broadcast(first), "key").where("doc_id > holder")
    dropped = found.where("key is null").select("doc_id", "line").unionAll(across.select("doc_id", "line"))
    return (dropped.groupBy("doc_id").agg(F.collect_list("line").alias("lines"))
            .mapInArrow(_bitmaps, "doc_id long, keep binary"))


def kept_lines(text: bytes | None, keep: bytes | None) -> tuple[list[bytes], int]:
    """The lines that stay, and how many there were."""
    lines = (text or b"").split(b"\n")
    if keep is None:
        return lines, len(lines)
    bits = np.unpackbits(np.frombuffer(zlib.decompress(keep), np.uint8), bitorder="little")[: len(lines)]
    return [x for i, x in enumerate(lines) if i >= len(bits) or bits[i]], len(lines)


def with_kept_lines(documents: DataFrame, least: int, result: Callable[[list[bytes], int], tuple],
                    fields: dict[str, str]) -> DataFrame:
    """A row per document: its doc_id and what result(kept lines, number of lines) returns. fields: names and types."""
    names = ["doc_id", *fields]
    types = [pa.int64() if x == "long" else pa.string() for x in fields.values()]

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                texts = part["text"].cast(pa.large_binary()).to_pylist()
                out = [result(*kept_lines(*x)) for x in zip(texts, part["keep"].to_pylist(), strict=True)]
                columns = [pa.array(x, t) for x, t in zip(zip(*out, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], names)

    return documents_of(documents).join(keep_bitmaps(documents, least), "doc_id", "left").mapInArrow(
        apply, ", ".join(f"{k} {v}" for k, v in {"doc_id": "long", **fields}.items()))


def without_repeated_lines(documents: DataFrame, least: int = LEAST_CHARS) -> DataFrame:
    """(doc_id, text, n_lines, n_dropped) of every document; text holds the lines that stay. Null text: empty."""
    return with_kept_lines(documents, least, lambda kept, n: (b"\n".join(kept).decode(), n, n - len(kept)),
                           {"text": "string", "n_lines": "long", "n_dropped": "long"})


def repeated_line_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines before and dropped, and the SHA-256 of the remaining text, of every document."""
    return with_kept_lines(
        read(spark, source_dir, "documents"), LEAST_CHARS,
        lambda kept, n: (n, n - len(kept), hashlib.sha256(b"\n".join(kept)).hexdigest()),
        {"n_lines": "long", "n_dropped": "long", "kept_sha256": "string"})
