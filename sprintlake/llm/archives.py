"""Web archives: WARC files with a two-level index of their captures.

Captures are sorted by URL key, host name reversed, so that a site's pages stand
together. The index holds them in compressed blocks; beside each index file lies
a sparse directory with the first key of every block. A look-up searches the list
of index files, then the directory, then the block, by bisection, and reads one
range of one archive.
"""

from __future__ import annotations

import hashlib
import json
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm.common import keyed, read
from sprintlake.llm.files import open_folder
from sprintlake.session import saved, shared_dir

#: Smaller payloads are always stored, as a reference to another copy saves nothing.
LEAST_SHARED_BYTES = 100
BLOCK_CAPTURES = 2000
_CAPTURES = "key string, page_id long, file string, offset long, length long"
_GZIP = 31


def url_key(url: str | None) -> str:
    """org,example,www)/path?query for http://www.example.org/path?query#part; a text that is no URL stays as it is."""
    try:
        parts = urlsplit((url or "").strip())
        host = ",".join(reversed((parts.hostname or "").split(".")))
        port = f":{parts.port}" if parts.port else ""
    except ValueError:
        return url or ""
    return f"{host}{port}){parts.path or '/'}{'?' + parts.query if parts.query else ''}" if host else url or ""


def _headers(first: str, **fields: str) -> bytes:
    return "\r\n".join([first, *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items()), "", ""]).encode()


def record(page: dict, captured: str) -> bytes:
    """A page as a compressed WARC record: its payload, or a reference to the page that has the same one."""
    revisit = page["refers_to"] is not None
    payload = b"" if revisit else (page["html"] or "").encode()
    # The length is that of the whole payload, also where only a reference is stored.
    content = _headers("HTTP/1.1 200 OK", Content_Type="text/html; charset=utf-8", Content_Length=page["size"]) + payload
    more = {"WARC_Refers_To": f"<info:page/{page['refers_to']}>",
            "WARC_Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"} if revisit else {}
    head = _headers("WARC/1.1", WARC_Type="revisit" if revisit else "response", WARC_Record_ID=f"<info:page/{page['page_id']}>",
                    WARC_Date=captured, WARC_Target_URI=quote(page["url"] or "", safe="/:?#[]@!$&'()*+,;=%~"),
                    WARC_Payload_Digest=f"sha256:{page['digest']}", **more,
                    Content_Type="application/http; msgtype=response", Content_Length=len(content))
    packer = zlib.compressobj(6, zlib.DEFLATED, _GZIP)
    return packer.compress(head + content + b"\r\n\r\n") + packer.flush()


class Capture(NamedTuple):
    page_id: int
    payload_bytes: int
    payload_digest: str
    record_type: str
    refers_to: int | None
    payload: bytes


def parse(data: bytes) -> Capture:
    """Read a record back; a payload that doesn't match its digest is an error."""
    head, _, rest = zlib.decompress(data, _GZIP).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(x.split(": ", 1) for x in http.decode().split("\r\n")[1:])["Content-Length"])
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"]
    if kind == "response" and (hashlib.sha256(payload).hexdigest() != digest or len(payload) != size):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    page, refers_to = (int(x.strip("<>").rpartition("/")[2]) if x else None
                       for x in (fields["WARC-Record-ID"], fields.get("WARC-Refers-To")))
    return Capture(page, size, digest, kind, refers_to, payload)


def with_references(pages: DataFrame, least: int = LEAST_SHARED_BYTES) -> DataFrame:
    """(page_id, url, html, size, digest, refers_to): of equal payloads, all but that of the smallest page_id refer to it."""
    rows = keyed(pages, "page_id", url="string", html="string").withColumns({
        "size": F.coalesce(F.octet_length("html"), F.lit(0)), "digest": F.sha2(F.coalesce("html", F.lit("")), 256)})
    shared = rows.where(F.col("size") >= least).select("page_id", "digest")
    first = shared.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    later = shared.join(first, "digest").where("page_id <> refers_to").select("page_id", "refers_to")
    return rows.join(later, "page_id", "left")


def write_archives(pages: DataFrame, folder: str, captured: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write pages with references as WARC files, one per task, and return where each capture lies.

    A task that runs again writes a file of its own; only captures of tasks that ended are returned.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, at, out = f"{path}/{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                rows = []
                for page in part.to_pylist():
                    out = out or system.open_output_stream(name, compression=None)
                    data = record(page, captured)
                    out.write(data)
                    rows.append({"key": url_key(page["url"]), "page_id": page["page_id"], "file": name, "offset": at, "length": len(data)})
                    at += len(data)
                yield from pa.Table.from_pylist(rows, _schema(_CAPTURES)).to_batches()
        if out:
            out.close()

    system, path = open_folder(folder)
    system.create_dir(path)
    return saved(pages.mapInArrow(write, _CAPTURES))


def _schema(fields: str) -> pa.Schema:
    return pa.schema([(k, pa.string() if t == "string" else pa.int64()) for k, t in (x.split() for x in fields.split(", "))])


def write_index(captures: DataFrame, folder: str, block: int = BLOCK_CAPTURES) -> list[tuple[str, int, str]]:
    """Write the captures' index; returns the first key and page of each index file, and its path."""
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = open_folder(folder)
        name, at, directory, rows, out = f"{path}/{uuid.uuid4().hex}.index", 0, [], [], None
        for batch in [*batches, None]:
            rows += [] if batch is None else zip(*(x.to_pylist() for x in batch.columns), strict=True)
            while len(rows) >= block or batch is None and rows:
                out = out or system.open_output_stream(name, compression=None)
                data = zlib.compress(json.dumps(rows[:block]).encode())
                out.write(data)
                directory.append([*rows[0][:2], at, len(data)])
                rows, at = rows[block:], at + len(data)
        if out:
            out.close()
            with system.open_output_stream(f"{name}.directory", compression=None) as file:
                file.write(zlib.compress(json.dumps(directory).encode()))
            yield from pa.Table.from_pylist([{"key": directory[0][0], "page_id": directory[0][1], "file": name}],
                                            _schema("key string, page_id long, file string")).to_batches()

    # One row per index file reaches the driver.
    files = captures.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(
        write, "key string, page_id long, file string").collect()
    return sorted((x.key, x.page_id, x.file) for x in files)


class Archives:
    """Look-ups in archives through their index. The last directory and block stay in memory, as look-ups come in order."""

    def __init__(self, folder: str, files: list[tuple[str, int, str]]) -> None:
        self.system, self.files = open_folder(folder)[0], files
        self.kept: dict[str, tuple] = {}
        self.open: dict[str, pa.NativeFile] = {}

    def _range(self, file: str, offset: int, length: int) -> bytes:
        if file not in self.open:
            if len(self.open) >= 64:
                self.open.pop(next(iter(self.open))).close()
            self.open[file] = self.system.open_input_file(file)
        return self.open[file].read_at(length, offset)

    def _load(self, kind: str, name: tuple) -> list:
        if self.kept.get(kind, (None,))[0] != name:
            if kind == "directory":
                with self.system.open_input_file(name[0]) as file:
                    data = file.read()
            else:
                data = self._range(*name)
            self.kept[kind] = name, json.loads(zlib.decompress(data))
        return self.kept[kind][1]

    def find(self, key: str, page_id: int) -> Capture | None:
        """The capture of a page under a URL key."""
        wanted = (key, page_id)
        if not (i := bisect_right(self.files, wanted, key=lambda x: x[:2])):
            return None
        file = self.files[i - 1][2]
        directory = self._load("directory", (f"{file}.directory",))
        _, _, offset, length = directory[bisect_right(directory, wanted, key=lambda x: tuple(x[:2])) - 1]
        block = self._load("block", (file, offset, length))
        found = block[bisect_right(block, wanted, key=lambda x: tuple(x[:2])) - 1]
        return parse(self._range(*found[2:])) if tuple(found[:2]) == wanted else None


def read_back(pages: DataFrame, folder: str, files: list[tuple[str, int, str]]) -> DataFrame:
    """Look up every page (page_id, url) in the archives; a page that isn't there is an error."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([url_key(x) for x in batch["url"].to_pylist()], pa.string()),
                                              batch["page_id"]], ["key", "page_id"])

    fields = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        archives = Archives(folder, files)
        for batch in batches:
            rows = []
            for key, page_id in zip(batch["key"].to_pylist(), batch["page_id"].to_pylist(), strict=True):
                if (found := archives.find(key, page_id)) is None:
                    raise LookupError(f"page {page_id} is not in the archives")
                rows.append({k: v for k, v in found._asdict().items() if k != "payload"})
            yield from pa.Table.from_pylist(rows, _schema(fields)).to_batches()

    return (pages.select("url", "page_id").mapInArrow(keys, "key string, page_id long")
            .repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id").mapInArrow(look_up, fields))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to archives in the shared folder and read every capture back through the index."""
    pages = read(spark, source_dir, "pages")
    folder = f"{shared_dir(spark)}/sprintlake/archives/{uuid.uuid4().hex}"
    files = write_index(write_archives(with_references(pages), folder), folder)
    return read_back(keyed(pages, "page_id", url="string", html="string"), folder, files)
