"""Exact search for the largest inner products by the threshold algorithm.

Vectors are spread over shards. A shard sorts its vectors once per dimension. A
query walks down these lists together, from the end that suits the sign of its
component, and scores what it meets. No vector further down can score more than
the sum over the lists of query component times list value, so the walk stops as
soon as the k-th score found is above this bound.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlake.llm.common import keyed, read

#: Vectors per shard and queries per block; a pair of them is one group of work.
SHARD_ROWS, BLOCK_QUERIES = 8192, 1024
#: Entries of every list that are read before the bound is looked at again.
_STEP = 64


def whole_vectors(table: DataFrame, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """(id, v): components times scale, rounded down. Null vectors and those with null or non-finite components are left out."""
    rows = keyed(table, key, **{vector: "array<double>"}).where(
        F.expr(f"{vector} is not null and forall({vector}, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"))
    return rows.select(F.col(key).alias("id"), F.expr(f"transform({vector}, x -> cast(floor({scale}D * x) as long))").alias("v"))


def matrix(rows: pa.Table, width: int) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    out = np.zeros((len(rows), width), np.int64)
    vectors = rows["v"].combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    out[np.repeat(np.arange(len(rows)), sizes), np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = (
        vectors.flatten().to_numpy())
    return out


def search_shard(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows of a shard for each query, itself left out; equal scores go to the smaller id."""
    width = max([len(x) for t in (queries, rows) for x in t["v"]], default=0)
    vectors, ids = matrix(rows, width), rows["id"].to_numpy()
    order = np.argsort(vectors, axis=0, kind="stable")
    out = []
    for query_id, query in zip(queries["id"].to_pylist(), matrix(queries, width), strict=True):
        used = np.flatnonzero(query)
        lists = np.where(query[used] > 0, order[::-1, used], order[:, used])
        new = ids != query_id
        best, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for depth in range(0, len(ids), _STEP):
            met = np.zeros(len(ids), bool)
            met[lists[depth : depth + _STEP] if len(used) else slice(None)] = True
            met = np.flatnonzero(met & new)
            new[met] = False
            best, scores = np.concatenate([best, met]), np.concatenate([scores, vectors[met] @ query])
            top = np.lexsort((ids[best], -scores))[:k]
            best, scores = best[top], scores[top]
            last = lists[min(depth + _STEP, len(ids)) - 1]
            # A score equal to the bound may still belong to a smaller id.
            if len(best) == k and scores[-1] > (vectors[last, used] * query[used]).sum():
                break
        out.append(pa.table({"query_id": np.full(len(best), query_id), "vec_id": ids[best], "score": scores}))
    return pa.concat_tables(out)


def top_k(queries: DataFrame, rows: DataFrame, k: int = 10) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query (id, v), the k rows (id, v) of largest inner product.

    A row with the query's own id is left out. Equal scores are ranked by the
    smaller id. Queries have fewer results if there are fewer rows, and none
    if there are none. Scores must fit into 64 bits.
    """
    def spread(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    shards, blocks = rows.count() // SHARD_ROWS + 1, queries.count() // BLOCK_QUERIES + 1
    rows = rows.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int").alias("shard"), spread(blocks).alias("block"))
    queries = queries.select("id", "v", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), spread(shards).alias("shard"))
    found = queries.groupBy("shard", "block").cogroup(rows.groupBy("shard", "block")).applyInArrow(
        lambda q, r: search_shard(q, r, k) if len(q) and len(r) else _NONE, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


_NONE = pa.table({x: pa.array([], pa.int64()) for x in ("query_id", "vec_id", "score")})


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one."""
    rows = whole_vectors(read(spark, source_dir, "embeddings"))
    return top_k(rows.where("id % 100 = 0"), rows, 10)
