"""What the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")


def keyed(table: DataFrame, key: str, **values: str) -> DataFrame:
    """The key and the named columns of a table, cast to the types given, with one row per key.

    Rows without a key can't be named in a result and take no part. Of rows
    that share a key, the smallest counts, and one with nulls only if there is
    no other. Other columns are ignored, whatever their names.
    """
    rows = table.select(table[key].cast("long").alias(key), *(table[x].cast(t).alias(x) for x, t in values.items()))
    rows = rows.where(F.col(key).isNotNull())
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    missing = F.array(*(F.col(x).isNull() for x in values)).alias("missing")
    return rows.groupBy(key).agg(F.min(F.struct(missing, F.struct(*values).alias("row"))).alias("least")).select(key, "least.row.*")


def documents_of(documents: DataFrame) -> DataFrame:
    """(doc_id, text) with one row per document; see keyed() for rows without or with repeated ids."""
    return keyed(documents, "doc_id", text="string")


def partitions(spark: SparkSession) -> int:
    """The session's number of shuffle partitions, which its owner sets by the size of the input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def held_out(key: str) -> Column:
    """A fifth of the rows, on which a classifier is judged: labels are never learnt from them."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def training_texts(documents: DataFrame, labels: DataFrame, label: str, most: int) -> DataFrame:
    """(text, label) of at most so many labelled documents that are not held out, in one partition and a fixed order.

    The rows are those with the smallest hash of their id. Labels other than 0 and 1 are ignored.
    """
    chosen = keyed(labels, "doc_id", **{label: "int"}).where(F.col(label).isin(0, 1) & ~held_out("doc_id"))
    chosen = chosen.select("doc_id", F.col(label).alias("label"), F.xxhash64("doc_id").alias("place"))
    chosen = chosen.orderBy("place", "doc_id").limit(most)
    return (documents_of(documents).join(F.broadcast(chosen), "doc_id").repartition(1)
            .sortWithinPartitions("place", "doc_id").select("text", "label"))
