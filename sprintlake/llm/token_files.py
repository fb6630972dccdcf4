"""Token ids of a corpus as binary files, with document boundaries in nearly the least space.

A file holds the ids of its documents back to back, as 16-bit integers if the
vocabulary allows, else as 32-bit ones. After them come two rising sequences in
Elias-Fano code: where each document ends, and the documents' ids. Its footer
says where the parts lie. Any document is found by two look-ups and one range
read; no table of 64-bit offsets is stored.
"""

from __future__ import annotations

import json
import uuid
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.common import documents_of, partitions, read
from sprintlake.llm.files import open_folder
from sprintlake.llm.tokens import Encoder, Vocabulary, vocabulary_of
from sprintlake.session import saved, shared_dir

END_OF_DOCUMENT = 0
MAGIC = b"IDS1"
#: Every so many values, the place of their mark is stored.
_SAMPLED = 256
#: Ids that are read at once when all documents of a file are read.
_READ_IDS = 1 << 20
_FILES = "file string, first_id long, documents long, ids long"


class EliasFano(NamedTuple):
    """A rising sequence of n integers from 0: the low bits of each, and one mark per value in a bit array for the rest."""

    n: int
    width: int
    low: np.ndarray
    high: np.ndarray
    samples: np.ndarray

    @classmethod
    def encode(cls, values: np.ndarray) -> EliasFano:
        values = np.asarray(values, np.int64)
        n = len(values)
        width = max(0, ((int(values[-1]) + 1) // n).bit_length() - 1) if n else 0
        low = (values[:, None] >> np.arange(width)) & 1
        marks = (values >> width) + np.arange(n)
        high = np.zeros(int(marks[-1]) + 1 if n else 0, np.uint8)
        high[marks] = 1
        samples = np.append(marks[::_SAMPLED], len(high)).astype("<u4")
        return cls(n, width, np.packbits(low.astype(np.uint8), bitorder="little"), np.packbits(high, bitorder="little"), samples)

    def select(self, i: int) -> int:
        """The value at place i, from 0."""
        start, end = (int(x) for x in self.samples[i // _SAMPLED : i // _SAMPLED + 2])
        bits = np.unpackbits(self.high[start // 8 : -(-end // 8)], bitorder="little")[start % 8 :]
        mark = start + int(np.flatnonzero(bits)[i % _SAMPLED])
        at = i * self.width
        low = int.from_bytes(self.low[at // 8 : (at + self.width + 7) // 8].tobytes(), "little") >> at % 8
        return (mark - i) << self.width | low & ((1 << self.width) - 1)

    def decode(self) -> np.ndarray:
        """All values."""
        low = np.unpackbits(self.low, count=self.n * self.width, bitorder="little").reshape(self.n, self.width).astype(np.int64)
        marks = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        return ((marks - np.arange(self.n)) << self.width) + (low << np.arange(self.width)).sum(1)


class TokenFile:
    """A file of documents in ascending order of their ids."""

    def __init__(self, system: fs.FileSystem, path: str) -> None:
        self._file = system.open_input_file(path)
        size = self._file.size()
        tail = self._file.read_at(8, size - 8)
        if tail[4:] != MAGIC:
            raise ValueError(f"{path} is no file of token ids")
        length = int.from_bytes(tail[:4], "little")
        self._about = json.loads(self._file.read_at(length, size - 8 - length))
        self.ends, self._documents = (self._sequence(self._about[x]) for x in ("ends", "documents"))
        self.type = np.dtype(self._about["type"])

    def _sequence(self, about: dict) -> EliasFano:
        parts = [np.frombuffer(self._file.read_at(length, at), kind)
                 for (at, length), kind in zip(about["parts"], ("u1", "u1", "<u4"), strict=True)]
        return EliasFano(about["n"], about["width"], *parts)

    def __len__(self) -> int:
        return self.ends.n

    def doc_id(self, i: int) -> int:
        return self._documents.select(i) + self._about["least"]

    def bounds(self, i: int) -> tuple[int, int]:
        """Where the ids of the i-th document begin and end among those of this file."""
        return self.ends.select(i - 1) if i else 0, self.ends.select(i)

    def ids(self, start: int, end: int) -> np.ndarray:
        return np.frombuffer(self._file.read_at((end - start) * self.type.itemsize, start * self.type.itemsize), self.type)

    def find(self, doc_id: int) -> np.ndarray | None:
        """The ids of a document, or None if it isn't here."""
        i = bisect_left(range(len(self)), doc_id, key=self.doc_id)
        return self.ids(*self.bounds(i)) if i < len(self) and self.doc_id(i) == doc_id else None

    def documents(self) -> Iterator[tuple[int, int, np.ndarray]]:
        """(doc_id, start, ids) of all documents, with a bounded part of the file in memory besides the longest document."""
        ends = self.ends.decode()
        names = (self._documents.decode() + self._about["least"]).tolist()
        at = 0
        while at < len(ends):
            start = int(ends[at - 1]) if at else 0
            to = max(at + 1, int(np.searchsorted(ends, start + _READ_IDS, "right")))
            ids = self.ids(start, int(ends[to - 1]))
            for i in range(at, to):
                begin = int(ends[i - 1]) if i else 0
                yield names[i], begin, ids[begin - start : int(ends[i]) - start]
            at = to

    def close(self) -> None:
        self._file.close()


class _Writer:
    """Writes documents as they come; only their ends and ids stay in memory."""

    def __init__(self, system: fs.FileSystem, path: str, kind: str) -> None:
        self._out, self._kind = system.open_output_stream(path, compression=None), kind
        self.ends, self.names = [], []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._out.write(ids.astype(self._kind).tobytes())
        self.ends.append((self.ends[-1] if self.ends else 0) + len(ids))
        self.names.append(doc_id)

    def close(self) -> None:
        at = self.ends[-1] * np.dtype(self._kind).itemsize
        about: dict = {"type": self._kind, "least": self.names[0]}
        for name, values in (("ends", self.ends), ("documents", [x - self.names[0] for x in self.names])):
            code, places = EliasFano.encode(np.array(values, np.int64)), []
            for part in (code.low, code.high, code.samples):
                self._out.write(part.tobytes())
                places.append((at, part.nbytes))
                at += part.nbytes
            about[name] = {"n": code.n, "width": code.width, "parts": places}
        footer = json.dumps(about).encode()
        self._out.write(footer + len(footer).to_bytes(4, "little") + MAGIC)
        self._out.close()


def write_tokens(documents: DataFrame, folder: str, vocabulary: Vocabulary, end: int = END_OF_DOCUMENT) -> DataFrame:
    """Write all documents as token files and return (file, start), start being the number of ids in all files before.

    Documents are in ascending order of doc_id, within files and from file to
    file. A null or empty text is its end mark alone; of rows that share an id
    one counts, and rows without an id take no part. Without documents there
    are no files. A task that runs again writes a file of its own; only files
    of tasks that ended are returned.
    """
    system, path = open_folder(folder)
    system.create_dir(path)
    context = documents.sparkSession.sparkContext
    sent = context.broadcast(vocabulary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer, name = Encoder(sent.value), None, f"{uuid.uuid4().hex}.ids"
        kind = "<u2" if max(encoder.size, end + 1) <= 1 << 16 else "<u4"
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                if writer is None:
                    system, path = open_folder(folder)
                    writer = _Writer(system, f"{path}/{name}", kind)
                writer.add(doc_id.as_py(), np.append(encoder.encode(text.as_py()), np.uint32(end)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_id": [writer.names[0]],
                                              "documents": [len(writer.names)], "ids": [writer.ends[-1]]})

    ordered = documents_of(documents).repartitionByRange(partitions(documents.sparkSession), "doc_id").sortWithinPartitions("doc_id")
    files = saved(ordered.mapInArrow(write, _FILES)).orderBy("first_id").collect()
    # One row per file: as many as the session has shuffle partitions, whatever the corpus.
    starts = np.cumsum([0, *(x.ids for x in files)]).tolist()
    return documents.sparkSession.createDataFrame([(x.file, at) for x, at in zip(files, starts)], "file string, start long")


def read_tokens(files: DataFrame, folder: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the files; start counts the ids of all documents before it."""
    fields = "doc_id long, start long, n_tokens long, ids_crc32 long"

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        for batch in batches:
            for name, before in zip(batch["file"].to_pylist(), batch["start"].to_pylist(), strict=True):
                file, rows = TokenFile(system, f"{path}/{name}"), []
                for doc_id, start, ids in file.documents():
                    rows.append((doc_id, before + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                file.close()
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)],
                                                 [x.split()[0] for x in fields.split(", ")])

    return files.repartition(partitions(files.sparkSession), "file").mapInArrow(each, fields)


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents as token files in the shared folder and read every document back."""
    folder = f"{shared_dir(spark)}/sprintlake/tokens/{uuid.uuid4().hex}"
    return read_tokens(write_tokens(read(spark, source_dir, "documents"), folder, vocabulary_of()), folder)
