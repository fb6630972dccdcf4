"""Audit of a stored warehouse against the payloads it was loaded from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlake.functions.dates import tracker_date
from sprintlake.functions.ids import id_text
from sprintlake.operators.snapshots import project_snapshot_pairs
from sprintlake.plans.common import open_tables
from sprintlake.plans.facts import single_rows
from sprintlake.plans.warehouse import committed_runs, run_load
from sprintlake.session import warehouse_dir
from sprintlake.sources.warehouse import WarehouseStore

# Surrogate columns of each fact: column -> (dimension table, its key column).
FACT_KEYS = {
    "fact_tasks": {"project_id": ("projects", "project_id"), "status_id": ("status", "status_id"),
                   "assignee_id": ("users", "user_id"), "story_id": ("stories", "story_id")},
    "fact_issues": {"project_id": ("projects", "project_id"), "status_id": ("issue_status", "status_id"),
                    "assignee_id": ("users", "user_id"), "type_id": ("issue_attributes", "attribute_id"),
                    "severity_id": ("issue_attributes", "attribute_id"),
                    "priority_id": ("issue_attributes", "attribute_id")},
}
ROW_COUNTS = ("landed_rows", "repeated_rows", "superseded_rows", "invalid_date_rows", "unknown_project_rows", "stored_rows")


def _stored(store: WarehouseStore, table: str, committed: DataFrame, text: tuple = (), keys: tuple = ()) -> DataFrame:
    fields = [T.StructField(c, T.StringType()) for c in text] + [T.StructField(c, T.LongType()) for c in keys]
    return store.read_committed(table, T.StructType(fields), committed)


def landed_items(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """What became of each landed (id, snapshot): row counts by fate, of which the last is 1 if it must be stored.

    Whole rows are compared only where an (id, snapshot) has several, or where one must not be stored.
    """
    single, others = single_rows(rows, projects)
    counts = {"landed_rows": 1, "repeated_rows": 0, "superseded_rows": 0, "invalid_date_rows": 0, "unknown_project_rows": 0, "stored_rows": 1}
    return compared_items(others, projects).unionByName(single.select(
        id_text("id").alias("original_id"), F.col("snapshot_id").cast("int").alias("load_id"),
        *[F.lit(n).cast("long").alias(c) for c, n in counts.items()]))


def compared_items(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """As ``landed_items``, with all rows compared."""
    distinct = rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_copies"))
    items = distinct.groupBy("id", "snapshot_id").agg(
        F.sum("_copies").alias("landed_rows"), F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        (F.count(F.lit(1)) - 1).alias("superseded_rows"),
        F.max(F.struct("fetched_at", "modified_date", "project", "created_date")).alias("_kept"))
    items = items.select("*", F.col("_kept.project").alias("project"), tracker_date("_kept.created_date").alias("_day"))
    listed = project_snapshot_pairs(projects)
    items = items.join(listed, (F.col("project") == F.col("pair_project"))
                       & (F.col("snapshot_id") == F.col("pair_snapshot_id")), "left")
    dated, known = F.col("_day").isNotNull(), F.col("pair_project").isNotNull()
    return items.select(
        id_text("id").alias("original_id"), F.col("snapshot_id").cast("int").alias("load_id"),
        "landed_rows", "repeated_rows", "superseded_rows", (~dated).cast("long").alias("invalid_date_rows"),
        (dated & ~known).cast("long").alias("unknown_project_rows"), (dated & known).cast("long").alias("stored_rows"))


def broken_keys(store: WarehouseStore, table: str, committed: DataFrame) -> DataFrame:
    """``(load_id, broken_keys)``: surrogates of a stored fact that don't lead to exactly one dimension row of their load."""
    columns = FACT_KEYS[table]
    used = (_stored(store, table, committed, keys=tuple(columns)).select(
        "load_id", F.explode(F.array(*[F.struct(F.lit(dimension).alias("dimension"), F.col(c).alias("key"))
                                       for c, (dimension, _) in columns.items()])).alias("k"))
            .select("load_id", "k.*").where(F.col("key").isNotNull())
            .groupBy("load_id", "dimension", "key").agg(F.count(F.lit(1)).alias("uses")))
    owners = None
    for dimension, key in sorted(set(columns.values())):
        rows = (_stored(store, dimension, committed, keys=(key,)).groupBy("load_id", F.col(key).alias("key"))
                .agg(F.count(F.lit(1)).alias("owners")).withColumn("dimension", F.lit(dimension)))
        owners = rows if owners is None else owners.unionByName(rows)
    broken = F.when(F.coalesce("owners", F.lit(0)) != 1, F.col("uses")).otherwise(0)
    return used.join(owners, ["load_id", "dimension", "key"], "left").groupBy("load_id").agg(F.sum(broken).alias("broken_keys"))


def verify_warehouse(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Account for every landed task and issue row, and check the keys of the stored facts.

    One row per fact table and load. Fails, naming them, if a load lacks rows,
    holds others than it should or has keys that lead nowhere. Without a
    ``warehouse``, one is loaded first.
    """
    t = open_tables(spark, source_dir)
    if warehouse is None:
        warehouse = run_load(spark, source_dir, warehouse_dir(spark, source_dir, "verify"), reload=True)["warehouse"]
    store, committed = WarehouseStore(spark, warehouse), committed_runs(spark, warehouse)
    parts = []
    for table, rows in (("fact_tasks", t.tasks), ("fact_issues", t.issues)):
        stored = (_stored(store, table, committed, text=("original_id",)).groupBy("original_id", "load_id")
                  .agg(F.count(F.lit(1)).alias("_found")))
        both = landed_items(rows, t.projects).join(stored, ["original_id", "load_id"], "full")
        wrong = F.coalesce("stored_rows", F.lit(0)) != F.coalesce("_found", F.lit(0))
        counts = both.groupBy("load_id").agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ROW_COUNTS],
                                             F.count_if(wrong).alias("_wrong"))
        parts.append(counts.join(broken_keys(store, table, committed), "load_id", "left").select(
            F.lit(table).alias("table_name"), "load_id", *ROW_COUNTS,
            F.coalesce("broken_keys", F.lit(0)).cast("long").alias("broken_keys"), "_wrong"))
    # One row per table and load, so it fits the driver.
    report = parts[0].unionByName(parts[1])
    found = report.collect()
    faults = [f"{r.table_name} of load {r.load_id}: {r._wrong} rows missing or extra, {r.broken_keys} broken keys"
              for r in found if r._wrong or r.broken_keys]
    if faults:
        raise ValueError("; ".join(faults))
    return spark.createDataFrame(found, report.schema).drop("_wrong")
