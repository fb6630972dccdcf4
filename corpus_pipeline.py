"""From raw documents to training sequences, in stages.

Every stage gets what its predecessor kept and decides on all of it. Its result
is written as Parquet and read again, so a lost executor or a restart costs one
stage. All stages but the last return the columns of documents.

Rows that share an id are one document: its smallest text counts, and a null
only if there is no other. Rows without an id are left out. Null and empty texts
are clean, like nothing else, and are packed as an end mark alone. Without
labels nothing is toxic, without test items nothing is contaminated, and
without documents every stage returns no rows. Other columns are passed on.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.llm import contamination, lines, packing, similarity, toxicity
from sprintlake.llm.common import read
from sprintlake.llm.tokens import vocabulary_of
from sprintlake.session import shared_dir


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    return docs.where("doc_id is not null").join(found.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic words in them."""
    field = toxicity.train(docs, read(spark, sf_dir, "labels"))
    toxic = toxicity.toxic_spans(docs, field).where(F.col("score") >= toxicity.TOXIC_FROM)
    return _without(docs, toxic)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents; a line that several have stays in the first."""
    kept = lines.without_repeated_lines(docs).select("doc_id", "text")
    return (docs.drop("text", "n_chars").join(kept, "doc_id")
            .withColumn("n_chars", F.length("text").cast("long")).select(docs.columns))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    first = similarity.similar_groups(docs).where("doc_id = component_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which test items cover less than a twentieth."""
    found = contamination.contamination(docs, read(spark, sf_dir, "benchmark")).where("contaminated")
    return _without(docs, found)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The places of all remaining documents in sequences of 1024 tokens."""
    return packing.pack(packing.pieces(docs, vocabulary_of()))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; intermediate results stay in the cluster's shared folder."""
    docs = read(spark, sf_dir, "documents")
    folder = f"{shared_dir(spark)}/sprintlake/corpus/{uuid.uuid4().hex}"
    for place, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{place}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
