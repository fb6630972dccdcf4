"""Dashboard metrics kept current as landed tracker rows stream in.

The landed tables are read as file streams (new files in a table's folder are
new rows) and become one stream of entries: what a row counts for, under a key
such as its task. Each batch stores the newest entry of every key it holds.
Where that changes what counts for a key, the old entry is taken back (-1) and
the new one added (+1). Of earlier batches only the stored entries are read,
and only those of the same keys are compared.

The metric is worked out from the sum of all changes, which is small: one row
per project, snapshot and status, not per task. After the last batch it equals
the batch job over everything seen, whatever the order and batching of the
rows. A row of an older snapshot never replaces a newer one.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from types import SimpleNamespace

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.dates import tracker_date
from sprintlake.functions.ids import id_text
from sprintlake.operators.current import ISSUE_TIE_BREAK, TASK_TIE_BREAK
from sprintlake.schemas import TABLE_SCHEMAS
from sprintlake.session import apply_job_conf, shared_dir
from sprintlake.sources.tables import table_path

#: Keys that earlier batches hold too are compared in so many blocks: a call to Python costs far more than a row.
BLOCKS = 1 << 13
_ENTRY_COLUMNS = ["kind", "key", "rank", "entry", "mark"]
_CHANGES = "kind STRING, entry STRING, n BIGINT"
_NEWEST = "kind STRING, key STRING, rank STRING, entry STRING, mark BOOLEAN"


def stream_source(spark: SparkSession, source_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a file stream with its declared schema.

    A table landed as a folder of files is streamed from that folder; a
    single landed file is matched by a glob naming exactly that file.
    """
    path = table_path(source_dir, name)
    jvm = spark.sparkContext._jvm
    hp = jvm.org.apache.hadoop.fs.Path(path)
    fs = hp.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.getFileStatus(hp).isDirectory():
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


# Layout version of the streams' folders; a new layout starts new streams rather than misreading old ones.
STREAM_FORMAT = 5


def stream_dir(spark: SparkSession, source_dir: str, job: str) -> str:
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{shared_dir(spark)}/sprintlake/streams/f{STREAM_FORMAT}/{job}-{tag}"


def rank_text(rows: DataFrame, *columns: str) -> Column:
    """The columns as one text that sorts as they do, one after another, nulls lowest."""
    def text(name: str, kind: str) -> Column:
        value = F.unix_micros(name) if kind == "timestamp" else F.to_json(name) if kind.startswith(("struct", "array")) else F.col(name)
        if kind in ("bigint", "int", "timestamp"):
            # Numbers from -10**18 on, with leading zeros.
            value = F.lpad((value + F.lit(10**18)).cast("string"), 19, "0")
        return F.coalesce(F.concat(F.lit("\x01"), value.cast("string")), F.lit(""))

    return F.concat_ws("\x00", *[text(x, rows.schema[x].dataType.simpleString()) for x in columns])


def entries(rows: DataFrame, kind: str, key: list[str], order: list[str], values: list[str], counts: Column | None = None,
            marks: Column | None = None) -> DataFrame:
    """``(kind, key, rank, entry, mark)``: of each key, the entry of highest rank counts.

    An entry counts only where ``counts`` holds and some row of its key was
    marked; both are true by default.
    """
    entry = F.to_json(F.struct(*values))
    return rows.select(F.lit(kind).alias("kind"), F.to_json(F.struct(*key)).alias("key"), rank_text(rows, *order).alias("rank"),
                       (entry if counts is None else F.when(counts, entry)).alias("entry"),
                       (F.lit(True) if marks is None else marks).alias("mark"))


def newest_entries(rows: DataFrame, *more: str) -> DataFrame:
    """The entry of highest rank of each key, marked if any of the key's rows is. ``more`` columns are equal within a key."""
    newest = rows.groupBy("kind", "key", *more).agg(F.max(F.struct("rank", "entry")).alias("top"), F.max("mark").alias("mark"))
    return newest.select("kind", "key", "top.*", "mark", *more)


def changed_entries(block: tuple, frames: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Keep the newest entry of each key of a block; give back the changes of what counts, summed up.

    ``state`` holds the entries of earlier batches, one per key, as Spark's ``GroupState`` does.
    """
    newest = {x[:2]: x[2:] for x in zip(*state.get, strict=True)} if state.exists else {}
    before = {}
    for rows in frames:
        for kind, key, rank, entry, mark in zip(*[rows[c].tolist() for c in _ENTRY_COLUMNS], strict=True):
            top, kept, marked = newest.get((kind, key), ("", None, False))
            before.setdefault((kind, key), kept if marked else None)
            newest[kind, key] = (rank, entry, marked or mark) if rank >= top else (top, kept, marked or mark)
    state.update(tuple(map(list, zip(*[(*key, *value) for key, value in newest.items()], strict=True))))
    changes = Counter()
    for key, old in before.items():
        _, entry, marked = newest[key]
        new = entry if marked else None
        if old != new:
            changes.update({(key[0], x): n for x, n in ((old, -1), (new, 1)) if x is not None})
    if changed := [(*x, n) for x, n in changes.items() if n]:
        yield pd.DataFrame(changed, columns=["kind", "entry", "n"])


def changes_of_block(own: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
    """What a batch changes in a block, given what earlier batches stored of the same keys."""
    stored = SimpleNamespace(exists=not earlier.empty, get=[earlier[c].tolist() for c in _ENTRY_COLUMNS], update=lambda newest: None)
    return next(changed_entries((), iter([own]), stored), pd.DataFrame(columns=["kind", "entry", "n"]))


def run_stream(spark: SparkSession, sources: list[DataFrame], root: str) -> DataFrame:
    """Take in all rows that have landed, in micro-batches, then stop; return all entries that count, with their number.

    A rerun goes on after the last finished batch. A batch that runs again
    replaces what it stored.
    """
    def stored(batches: Column) -> DataFrame:
        rows = spark.read.schema(f"{_NEWEST}, batch BIGINT").parquet(f"{root}/newest").where(batches)
        return rows.withColumn("block", F.pmod(F.xxhash64("kind", "key"), F.lit(BLOCKS)))

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        newest_entries(batch).write.mode("overwrite").parquet(f"{root}/newest/batch={batch_id}")
        own = stored(F.col("batch") == batch_id)
        if batch_id:
            keys = stored(F.col("batch") == batch_id).select("kind", "key")
            earlier = newest_entries(stored(F.col("batch") < batch_id).join(keys, ["kind", "key"], "left_semi"), "block")
            changes = own.groupBy("block").cogroup(earlier.groupBy("block")).applyInPandas(changes_of_block, _CHANGES)
        else:
            changes = own.where("mark and entry is not null").select("kind", "entry", F.lit(1).alias("n"))
        (changes.groupBy("kind", "entry").agg(F.sum("n").alias("n")).where("n <> 0")
         .write.mode("overwrite").parquet(f"{root}/changes/batch={batch_id}"))

    query = (reduce(DataFrame.unionByName, sources).writeStream.foreachBatch(on_batch)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return (spark.read.schema(f"{_CHANGES}, batch BIGINT").option("basePath", f"{root}/changes").parquet(f"{root}/changes")
            .groupBy("kind", "entry").agg(F.sum("n").alias("n")).where("n <> 0"))


def _of(found: DataFrame, kind: str, fields: str) -> DataFrame:
    """The entries of one kind as columns, with their number ``n``."""
    return found.where(F.col("kind") == kind).select(F.from_json("entry", fields).alias("e"), "n").select("e.*", "n")


def _projects(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    rows = stream_source(spark, source_dir, "tracker_projects", max_files).select(F.col("id").alias("project"), "snapshot_id")
    return entries(rows, "project", ["project"], ["snapshot_id"], ["project", "snapshot_id"])


def _in_newest_snapshot(rows: DataFrame, found: DataFrame) -> DataFrame:
    return rows.join(_of(found, "project", "project BIGINT, snapshot_id BIGINT").drop("n"), ["project", "snapshot_id"], "left_semi")


def _tasks(spark: SparkSession, source_dir: str, max_files: int | None) -> DataFrame:
    return stream_source(spark, source_dir, "tracker_tasks", max_files).withColumn("status_name", F.col("status_extra_info.name"))


_TASK_ORDER = ["snapshot_id", "fetched_at", "modified_date", *TASK_TIE_BREAK]


def stream_status_counts_per_project(spark: SparkSession, source_dir: str,
                                     max_files_per_batch: int | None = None) -> DataFrame:
    """Per project and status name, current tasks.

    Rerunning goes on from the stream's checkpoint without reading rows again.
    """
    apply_job_conf(spark)
    tasks = _tasks(spark, source_dir, max_files_per_batch)
    named = tasks.where("status_name is not null").withColumn("at", rank_text(tasks, "snapshot_id", "fetched_at", "status_name"))
    found = run_stream(spark, [
        _projects(spark, source_dir, max_files_per_batch),
        entries(tasks, "task", ["id"], _TASK_ORDER, ["project", "snapshot_id", "status"], tracker_date("created_date").isNotNull()),
        entries(named, "name", ["project", "status"], ["at"], ["project", "status", "at", "status_name"]),
    ], stream_dir(spark, source_dir, "status_counts_per_project"))
    tasks = _in_newest_snapshot(_of(found, "task", "project BIGINT, snapshot_id BIGINT, status BIGINT"), found)
    names = (_of(found, "name", "project BIGINT, status BIGINT, at STRING, status_name STRING").groupBy("project", "status")
             .agg(F.max_by("status_name", "at").alias("status_name")))
    return (tasks.join(names, ["project", "status"], "left").groupBy("project", "status_name").agg(F.sum("n").alias("task_count"))
            .select(id_text("project").alias("project_original_id"), "status_name", "task_count"))


def stream_reworks_per_project(spark: SparkSession, source_dir: str,
                               max_files_per_batch: int | None = None) -> DataFrame:
    """Per listed project, current tasks finished once but not now."""
    apply_job_conf(spark)
    tasks = _tasks(spark, source_dir, max_files_per_batch)
    found = run_stream(spark, [
        _projects(spark, source_dir, max_files_per_batch),
        entries(tasks, "task", ["id"], _TASK_ORDER, ["project", "snapshot_id"],
                tracker_date("created_date").isNotNull() & F.col("finished_date").isNull(), marks=F.col("finished_date").isNotNull()),
    ], stream_dir(spark, source_dir, "reworks_per_project"))
    reworked = _in_newest_snapshot(_of(found, "task", "project BIGINT, snapshot_id BIGINT"), found).groupBy("project").agg(F.sum("n").alias("total"))
    return _of(found, "project", "project BIGINT").select("project").join(reworked, "project", "left").select(
        id_text("project").alias("project_original_id"), F.coalesce("total", F.lit(0)).alias("total"))


def stream_issue_counts_by_type(spark: SparkSession, source_dir: str,
                                max_files_per_batch: int | None = None) -> DataFrame:
    """Per project and issue type name, current issues."""
    apply_job_conf(spark)
    issues = stream_source(spark, source_dir, "tracker_issues", max_files_per_batch)
    kinds = ("type", "severity", "priority")
    attributes = stream_source(spark, source_dir, "issue_attributes", max_files_per_batch)
    found = run_stream(spark, [
        _projects(spark, source_dir, max_files_per_batch),
        entries(issues, "issue", ["id"], ["snapshot_id", "fetched_at", "modified_date", *ISSUE_TIE_BREAK],
                ["project", "snapshot_id", *kinds], tracker_date("created_date").isNotNull()),
        entries(attributes, "attribute", ["kind", "project", "id"], ["snapshot_id", "fetched_at", "name"],
                ["kind", "project", "id", "snapshot_id", "name"]),
    ], stream_dir(spark, source_dir, "issue_counts_by_type"))
    issues = _in_newest_snapshot(_of(found, "issue", "project BIGINT, snapshot_id BIGINT, type BIGINT, severity BIGINT, priority BIGINT"), found)
    names = _in_newest_snapshot(_of(found, "attribute", "kind STRING, project BIGINT, id BIGINT, snapshot_id BIGINT, name STRING"), found)
    for kind in kinds:
        issues = issues.join(names.where(F.col("kind") == kind).select("project", F.col("id").alias(kind), F.col("name").alias(f"{kind}_name")),
                             ["project", kind])
    return (issues.groupBy("project", "type_name").agg(F.sum("n").alias("issue_count"))
            .select(id_text("project").alias("project_original_id"), "type_name", "issue_count"))


# Reference SQL: after every row has arrived a stream equals its batch job.
def _batch_sql():
    from sprintlake.plans.issue_metrics import ISSUE_COUNTS_BY_TYPE_SQL
    from sprintlake.plans.task_metrics import REWORKS_PER_PROJECT_SQL, STATUS_COUNTS_PER_PROJECT_SQL

    return STATUS_COUNTS_PER_PROJECT_SQL, REWORKS_PER_PROJECT_SQL, ISSUE_COUNTS_BY_TYPE_SQL


(STREAM_STATUS_COUNTS_PER_PROJECT_SQL, STREAM_REWORKS_PER_PROJECT_SQL,
 STREAM_ISSUE_COUNTS_BY_TYPE_SQL) = _batch_sql()
