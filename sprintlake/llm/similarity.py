"""Exact Jaccard self-join of documents on word shingles, by vertical partitioning.

The global order of shingles is cut into fragments. Each fragment is handled on
its own: it learns in how many documents each of its shingles occurs. A document
can only be similar to another if enough of its shingles occur elsewhere, which
leaves few documents. Their pairs come from common rare shingles; the overlap of
a pair is counted fragment by fragment and summed.

Groups of near copies don't yield all their pairs. Each document is first
compared with one central document per shingle; afterwards only pairs that no
chain of links connects yet are compared. The connected groups stay exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm import hashing
from sprintlake.llm.common import documents_of, partitions, read
from sprintlake.operators.groups import components
from sprintlake.session import saved

SHINGLE_WORDS = 5
#: Similarity from which two documents are linked, as a ratio of whole numbers.
SIMILAR = (4, 5)
#: Fragments in which the overlap of a pair is counted.
OVERLAP_FRAGMENTS = 4
#: Bits of a shingle's hash that are kept: enough to tell the shingles of two documents apart.
SHINGLE_BITS = 48
#: Shingles in which a near copy may differ from its group's centre for these to be listed.
FEW_DIFFERENCES = 64
_BINARY = ["shingles", "counts", "docs", "ids", "sums"]
_SEGMENTS = "fragment int, part long, " + ", ".join(f"{x} binary" for x in _BINARY)


def _pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed differences, which are short for sorted ones."""
    return zstandard.compress(np.diff(values.astype(np.int64), prepend=0).tobytes(), 1)


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(data), np.int64))


def _segment(fragment: int, part: int, shingles=None, counts=None, docs=None, ids=None, sums=None) -> dict:
    packed = {"shingles": shingles, "counts": counts, "docs": docs, "ids": ids}
    return {"fragment": fragment, "part": part, "sums": sums, **{k: None if v is None else _pack(v) for k, v in packed.items()}}


def _table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, pa.schema([("fragment", pa.int32()), ("part", pa.int64()), *(
        (x, pa.binary()) for x in _BINARY)]))


def _cut(batches: Iterator[pa.RecordBatch], size: int, fragments: int) -> Iterator[pa.RecordBatch]:
    """Parts of some hundred documents: their shingles, cut into fragments, and as fragment -1 the documents."""
    for batch in batches:
        for at, data, offsets in hashing.slices(batch["text"]):
            words, first = hashing.word_hashes(data, offsets, hashing.NON_SPACE)
            shingles, docs = hashing.shingle_hashes(words, first, size)
            order = np.argsort(shingles, kind="stable")
            shingles, docs = shingles[order], docs[order]
            once = np.ones(len(docs), bool)
            once[1:] = (shingles[1:] != shingles[:-1]) | (docs[1:] != docs[:-1])
            shingles, docs = shingles[once], docs[once]
            ids = batch["doc_id"].slice(at, len(offsets) - 1).to_numpy()
            sums = np.zeros((len(ids), 2), np.uint64)
            for i in range(2):
                np.add.at(sums[:, i], docs, hashing.mix(shingles + np.uint64(i + 1)))
            # Documents lie in one part only, so its first id names it.
            part = int(ids[0])
            rows = [_segment(-1, part, counts=np.bincount(docs, minlength=len(ids)), ids=ids, sums=sums.tobytes())]
            cuts = np.searchsorted((shingles >> np.uint64(32)) * np.uint64(fragments) >> np.uint64(32), np.arange(fragments + 1))
            shingles >>= np.uint64(64 - SHINGLE_BITS)
            rows += [_segment(i, part, shingles=shingles[a:b], docs=docs[a:b])
                     for i, (a, b) in enumerate(zip(cuts[:-1], cuts[1:], strict=True)) if b > a]
            yield from _table(rows).combine_chunks().to_batches()


def _shared(table: pa.Table) -> pa.Table:
    """Of a fragment, the shingles found in several documents, with the number of these; by part."""
    if table["fragment"][0].as_py() < 0:
        return table
    parts = table["part"].to_pylist()
    each, docs = ([_unpack(x) for x in table[k].to_pylist()] for k in ("shingles", "docs"))
    shingles = np.concatenate(each)
    order = np.argsort(shingles)
    ordered = shingles[order]
    starts = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
    size = np.diff(np.append(starts, len(ordered)))
    counts = np.empty(len(ordered), np.int64)
    counts[order] = np.repeat(size, size)
    rows, at = [], 0
    for part, own, doc in zip(parts, each, docs, strict=True):
        keep = counts[at : at + len(own)] > 1
        if keep.any():
            rows.append(_segment(0, part, own[keep], counts[at : at + len(own)][keep], doc[keep]))
        at += len(own)
    return _table(rows)


def _gather(table: pa.Table, up: int, down: int) -> pa.Table:
    """The documents of a part; those that can have a similar partner with their shared shingles, rarest first."""
    rows = table.to_pylist()
    head = next(x for x in rows if x["ids"] is not None)
    ids, n = _unpack(head["ids"]), _unpack(head["counts"])
    sums = [head["sums"][i : i + 16] for i in range(0, 16 * len(ids), 16)]
    rest = [x for x in rows if x["ids"] is None]
    shingles, counts, docs = (np.concatenate([np.zeros(0, np.int64), *(_unpack(x[k]) for x in rest)])
                              for k in ("shingles", "counts", "docs"))
    order = np.lexsort((shingles, counts, docs))
    shingles, counts, docs = shingles[order], counts[order], docs[order]
    shared = np.bincount(docs, minlength=len(ids))
    # A partner of m shingles needs shared >= up * (n + m) / (up + down) and m >= up * n / down.
    largest = shared * (up + down) // up - n
    able = (n > 0) & (down * largest >= up * n)
    lists = np.split(shingles, np.cumsum(shared)[:-1]) if len(ids) else []
    fewest = np.zeros(len(ids), np.int64)
    fewest[shared > 0] = counts[(np.cumsum(shared) - shared)[shared > 0]]
    rarest = np.bincount(docs, counts == fewest[docs], len(ids)).astype(np.int64)
    return pa.table({"doc_id": ids, "n": n, "same": pa.array(sums, pa.binary()), "fewest": fewest, "rarest": rarest,
                     "shingles": pa.array([x if ok else None for x, ok in zip(lists, able, strict=True)], pa.list_(pa.int64()))})


def shingle_sets(documents: DataFrame, size: int = SHINGLE_WORDS, similar: tuple[int, int] = SIMILAR) -> DataFrame:
    """(doc_id, n, same, fewest, rarest, shingles) of every document.

    n: the number of distinct shingles; same: a digest of the set; shingles:
    those shared with other documents, rarest first, null if no document can
    be similar; fewest: in how many documents the rarest of them are; rarest:
    how many these are.
    """
    fragments = 2 * partitions(documents.sparkSession)
    return (documents_of(documents)
            .mapInArrow(lambda b: _cut(b, size, fragments), _SEGMENTS)
            # Rows about documents only pass through; they are spread by part.
            .groupBy("fragment", F.when(F.col("fragment") < 0, F.col("part"))).applyInArrow(_without_key(_shared), _SEGMENTS)
            .groupBy("part").applyInArrow(
                lambda t: _gather(t, *similar), "doc_id long, n long, same binary, fewest long, rarest long, shingles array<long>"))


def _without_key(function):
    return lambda table: function(table.select(["fragment", "part", *_BINARY]))


def compared(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """For each pair (a, b): n_a, n_b, both, and own: shared shingles that a has and b has not, null if many.

    The overlap is counted in each fragment of the order of shingles, then summed.
    """
    within = [F.expr(f"filter(shingles, x -> pmod(x, {OVERLAP_FRAGMENTS}) = {i})") for i in range(OVERLAP_FRAGMENTS)]
    segments = sets.select("doc_id", "n", F.posexplode(F.array(*within)).alias("fragment", "segment"))

    def side(x: str) -> DataFrame:
        return segments.select(F.col("doc_id").alias(x), F.col("n").alias(f"n_{x}"), "fragment",
                               F.col("segment").alias(f"segment_{x}"))

    own = F.array_except("segment_a", "segment_b")
    found = pairs.join(side("a"), "a").join(side("b"), ["b", "fragment"]).select(
        "a", "b", "n_a", "n_b", F.size(F.array_intersect("segment_a", "segment_b")).alias("both"),
        F.size(own).alias("more"), F.when(F.size(own) <= FEW_DIFFERENCES, own).alias("own"))
    return found.groupBy("a", "b").agg(
        F.max("n_a").alias("n_a"), F.max("n_b").alias("n_b"), F.sum("both").alias("both"),
        F.when(F.sum("more") <= FEW_DIFFERENCES, F.flatten(F.collect_list("own"))).alias("own"))


def linked(pairs: DataFrame, similar: tuple[int, int]) -> DataFrame:
    """Those of the compared pairs that are similar enough."""
    up, down = similar
    return pairs.where(F.col("both") * (up + down) >= up * (F.col("n_a") + F.col("n_b"))).select("a", "b")


def unconnected(places: DataFrame, near: DataFrame, groups: DataFrame, similar: tuple[int, int]) -> DataFrame:
    """Pairs (a, b) that may be similar and that no chain of links connects yet.

    One of them is outside the group of their common centre. If both differ
    from the centre in few shingles, they can only be similar if enough of
    these differences agree, which their short lists tell. Other pairs count
    if they share one of their rarest shingles.
    """
    up, down = similar

    def group(x: str) -> DataFrame:
        return groups.select(F.col("id").alias(x), F.col("component").alias(f"group_{x}"))

    sizes = places.select(F.col("doc_id").alias("a"), F.col("n").alias("size"), "largest").distinct()
    members = saved(near.join(group("a"), "a", "left").join(group("b"), "b", "left").join(sizes, "a").select(
        F.col("a").alias("doc_id"), F.col("b").alias("centre"), F.col("n_a").alias("n"), "largest", "own",
        (F.col("n_b") - F.col("both")).alias("missing"), (F.col("n_a") - F.col("both")).alias("added"),
        F.coalesce("group_a", "a").alias("component"), F.coalesce("group_b", "b").alias("main")))
    able = "x.component <> y.component and x.n <= y.largest and y.n <= x.largest"
    # Half the shingles in which the two differ, beyond what similar sets may, must be common differences.
    agree = (2 * (F.size(F.array_intersect("x.own", "y.own")) + F.least("x.missing", "y.missing")) * (up + down)
             >= (F.expr("x.missing + x.added + y.missing + y.added") * (up + down)
                 - (down - up) * (F.col("x.n") + F.col("y.n"))))
    few, outside = members.where("own is not null"), members.where("component <> main")
    by_centre = outside.where("own is not null").alias("x").join(few.alias("y"), "centre").where(able).where(agree)
    listed = places.select("shingle", "doc_id", "centre").join(members, ["doc_id", "centre"])
    many, aside = listed.where("own is null"), listed.where("component <> main")
    by_shingle = [aside.where("own is null").alias("x").join(listed.alias("y"), "shingle").where(able),
                  aside.where("own is not null").alias("x").join(many.alias("y"), "shingle").where(able)]
    pairs = [x.select(F.greatest("x.doc_id", "y.doc_id").alias("a"), F.least("x.doc_id", "y.doc_id").alias("b"))
             for x in (by_centre, *by_shingle)]
    return pairs[0].unionAll(pairs[1]).unionAll(pairs[2]).distinct()


def similar_groups(documents: DataFrame, size: int = SHINGLE_WORDS, similar: tuple[int, int] = SIMILAR) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document: the smallest id that similarity links lead to.

    Words are split at ASCII white space, A-Z lower-cased. A document of fewer
    words than a shingle has one shingle; one without words, or null, has none
    and is linked with nothing.
    """
    up, down = similar
    every = saved(shingle_sets(documents, size, similar))
    able = every.where("shingles is not null")
    # Documents with equal sets are one from here on, named by the smallest id.
    names = able.groupBy("same", "n").agg(F.min("doc_id").alias("name"), F.count("*").alias("copies"))
    # Shingles that only the copies of one set have don't lead to other sets.
    other = F.expr("if(fewest = copies, slice(shingles, int(rarest) + 1, size(shingles)), shingles)")
    sets = saved(able.join(names, ["same", "n"]).where("doc_id = name").select("doc_id", "n", other.alias("shingles"))
                 .withColumn("largest", F.floor(F.size("shingles") * (up + down) / up) - F.col("n"))
                 .where(down * F.col("largest") >= up * F.col("n")))
    # Similar sets share one of the rarest shingles: the others are too few for the overlap.
    least = F.floor((up * F.col("n") + (down - 1)) / down).cast("int")
    places = sets.select("doc_id", "n", "largest", F.explode(
        F.slice("shingles", F.lit(1), F.greatest(F.lit(0), F.size("shingles") - least + 1))).alias("shingle"))
    # The document that shares most of its own shingles is central: near copies differ from their original
    # in fewer places than from one another.
    centre = places.groupBy("shingle").agg(
        F.max(F.struct((F.col("largest") / F.col("n")).alias("shared"), (-F.col("doc_id")).alias("id"))).alias("c"),
        F.count("*").alias("many")).where("many > 1").select("shingle", (-F.col("c.id")).alias("centre"))
    places = saved(places.join(centre, "shingle").where("doc_id <> centre"))
    near = saved(compared(places.select(F.col("doc_id").alias("a"), F.col("centre").alias("b")).distinct(), sets))
    links = linked(near, similar)
    rest = saved(unconnected(places, near, components(links), similar))
    groups = components(links.unionAll(linked(compared(rest, sets), similar)))
    joined = names.join(groups.withColumnRenamed("id", "name"), "name", "left").select(
        "same", "n", F.coalesce("component", "name").alias("component_id"))
    return every.select("doc_id", "same", "n").join(joined, ["same", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, five words a shingle, similarity 0.8."""
    return similar_groups(read(spark, source_dir, "documents"))
