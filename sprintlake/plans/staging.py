"""Staging: landed payload tables to typed, de-duplicated rows per snapshot.

Each job reads its table with the declared schema, drops exact repeats
(rows that differ in any column all stay), types ids as decimal text and dates
as calendar days, sets aside unusable rows in a quarantine table with their
reason, writes the staged rows partitioned by ``snapshot_id`` and records
row counts (read, repeated, quarantined) per snapshot in ``ingest_report``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlake.functions.dates import tracker_date
from sprintlake.functions.ids import id_text
from sprintlake.operators.current import tag_names
from sprintlake.plans.common import open_tables, sql_day
from sprintlake.schemas import ISSUE_ATTRIBUTE_KINDS, TRACKER_TOOL_ID
from sprintlake.session import warehouse_dir
from sprintlake.sources.warehouse import WarehouseStore


SNAPSHOT_FIELD = T.StructField("snapshot_id", T.LongType())


def ingest_counts(raw: DataFrame, distinct: DataFrame, quarantined: DataFrame | None, table: str) -> DataFrame:
    """``(table_name, snapshot_id, rows_read, repeated_rows, quarantined_rows)`` per snapshot.

    ``distinct`` holds one row per distinct raw row (of any shape, only its
    ``snapshot_id`` is counted).
    """
    read = raw.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("rows_read"))
    kept = distinct.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("_distinct"))
    out = read.join(kept, "snapshot_id", "left")
    if quarantined is not None:
        out = out.join(quarantined.groupBy("snapshot_id").agg(F.count(F.lit(1)).alias("quarantined_rows")),
                       "snapshot_id", "left")
    else:
        out = out.withColumn("quarantined_rows", F.lit(0))
    return out.select(F.lit(table).alias("table_name"), "snapshot_id", "rows_read",
                      (F.col("rows_read") - F.coalesce("_distinct", F.lit(0))).alias("repeated_rows"),
                      F.coalesce("quarantined_rows", F.lit(0)).cast("long").alias("quarantined_rows"))


def write_staged(spark, source_dir, warehouse, staged: DataFrame, name: str, raw: DataFrame,
           distinct: DataFrame | None = None, quarantined: DataFrame | None = None,
           side: dict[str, DataFrame] | None = None) -> DataFrame:
    """Write staged rows, quarantine, side tables and the report; return the staged rows.

    Without ``distinct``, the staged rows plus the quarantined rows are the
    distinct raw rows, so the report counts them from the stored outputs
    instead of de-duplicating the raw table a second time.
    """
    store = WarehouseStore(spark, warehouse or warehouse_dir(spark, source_dir, "staging"))
    store.write_loads(staged, f"staged_{name}", partition="snapshot_id")
    stored = store.read_run(f"staged_{name}", staged.schema, partition=SNAPSHOT_FIELD)
    stored_quarantine = None
    if quarantined is not None:
        store.write_loads(quarantined, f"quarantine_staged_{name}", partition="snapshot_id")
        stored_quarantine = store.read_run(f"quarantine_staged_{name}", quarantined.schema, partition=SNAPSHOT_FIELD)
    for side_name, side_df in (side or {}).items():
        store.write_loads(side_df, f"staged_{side_name}", partition="snapshot_id")
    if distinct is None:
        distinct = stored.select("snapshot_id")
        if stored_quarantine is not None:
            distinct = distinct.unionByName(stored_quarantine.select("snapshot_id"))
    store.write_loads(ingest_counts(raw, distinct, stored_quarantine, name), f"ingest_report_{name}",
                      partition="snapshot_id")
    return stored


def ingest_task_snapshots(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed task rows per snapshot; rows with an unusable creation date are quarantined."""
    t = open_tables(spark, source_dir)
    raw = t.tasks
    distinct = raw.distinct()
    typed = distinct.select(
        id_text("id").alias("task_original_id"), "snapshot_id", "fetched_at",
        id_text("project").alias("project_original_id"), F.col("subject").alias("task_name"),
        id_text("status").alias("status_original_id"), F.col("status_extra_info.name").alias("status_name"),
        id_text("assigned_to").alias("assignee_original_id"),
        id_text("user_story_extra_info.id").alias("story_original_id"), "is_blocked",
        F.col("user_story").isNull().alias("is_storyless"), tracker_date("created_date").alias("created_at"),
        tracker_date("finished_date").alias("completed_at"), tracker_date("due_date").alias("due_date"),
        tag_names("tags").alias("tag_names"), F.col("created_date").alias("_raw_created_date"))
    staged = typed.where(F.col("created_at").isNotNull()).drop("_raw_created_date")
    quarantined = (typed.where(F.col("created_at").isNull())
                   .withColumn("quarantine_reason", F.lit("invalid_created_date")))
    return write_staged(spark, source_dir, warehouse, staged, "tasks", raw, quarantined=quarantined)


INGEST_TASK_SNAPSHOTS_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM tracker_tasks)
SELECT CAST(id AS VARCHAR) AS task_original_id, snapshot_id, fetched_at, CAST(project AS VARCHAR) AS project_original_id,
  subject AS task_name, CAST(status AS VARCHAR) AS status_original_id, status_extra_info.name AS status_name,
  CAST(assigned_to AS VARCHAR) AS assignee_original_id, CAST(user_story_extra_info.id AS VARCHAR) AS story_original_id,
  is_blocked, user_story IS NULL AS is_storyless, {sql_day('created_date')} AS created_at,
  {sql_day('finished_date')} AS completed_at, {sql_day('due_date')} AS due_date,
  coalesce(list_filter(list_transform(tags, lambda t: CASE WHEN len(t) > 0 THEN t[1] END), lambda x: x IS NOT NULL), [])
    AS tag_names
FROM d WHERE {sql_day('created_date')} IS NOT NULL
"""


def ingest_project_snapshots(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed project rows per snapshot, with their members and roles as side tables."""
    t = open_tables(spark, source_dir)
    raw = t.projects
    distinct = raw.distinct()
    name = F.when(F.trim(F.coalesce("name", F.lit(""))) == "", F.col("description")).otherwise(F.col("name"))
    staged = distinct.select(id_text("id").alias("project_original_id"), "snapshot_id", "fetched_at",
                             F.lit(TRACKER_TOOL_ID).cast("int").alias("tool_id"), name.alias("project_name"),
                             "description", F.lit(False).alias("is_finished"))
    members = (distinct.select(id_text("id").alias("project_original_id"), "snapshot_id",
                               F.explode("members").alias("m"))
               .where(F.col("m.id").isNotNull())
               .select("project_original_id", "snapshot_id", id_text("m.id").alias("user_original_id"),
                       F.col("m.full_name").alias("full_name"), id_text("m.role").alias("role_original_id"))
               .distinct())
    roles = (distinct.select(id_text("id").alias("project_original_id"), "snapshot_id", F.explode("roles").alias("r"))
             .where(F.col("r.id").isNotNull())
             .select("project_original_id", "snapshot_id", id_text("r.id").alias("role_original_id"),
                     F.col("r.name").alias("role_name"))
             .distinct())
    return write_staged(spark, source_dir, warehouse, staged, "projects", raw,
                  side={"project_members": members, "project_roles": roles})


INGEST_PROJECT_SNAPSHOTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM tracker_projects)
SELECT CAST(id AS VARCHAR) AS project_original_id, snapshot_id, fetched_at, CAST(1 AS INTEGER) AS tool_id,
  CASE WHEN trim(coalesce(name, '')) = '' THEN description ELSE name END AS project_name, description,
  false AS is_finished
FROM d
"""


def ingest_story_snapshots(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed user-story rows per snapshot."""
    t = open_tables(spark, source_dir)
    raw = t.stories
    distinct = raw.distinct()
    staged = distinct.select(id_text("id").alias("story_original_id"), "snapshot_id", "fetched_at",
                             id_text("project").alias("project_original_id"), id_text("epic").alias("epic_original_id"),
                             F.col("subject").alias("story_name"), F.col("is_closed").alias("is_finished"))
    return write_staged(spark, source_dir, warehouse, staged, "stories", raw)


INGEST_STORY_SNAPSHOTS_SQL = """
SELECT CAST(id AS VARCHAR) AS story_original_id, snapshot_id, fetched_at, CAST(project AS VARCHAR) AS project_original_id,
  CAST(epic AS VARCHAR) AS epic_original_id, subject AS story_name, is_closed AS is_finished
FROM (SELECT DISTINCT * FROM tracker_stories)
"""


def ingest_epic_snapshots(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed epic rows per snapshot."""
    t = open_tables(spark, source_dir)
    raw = t.epics
    distinct = raw.distinct()
    staged = distinct.select(id_text("id").alias("epic_original_id"), "snapshot_id", "fetched_at",
                             id_text("project").alias("project_original_id"), F.col("subject").alias("epic_name"))
    return write_staged(spark, source_dir, warehouse, staged, "epics", raw)


INGEST_EPIC_SNAPSHOTS_SQL = """
SELECT CAST(id AS VARCHAR) AS epic_original_id, snapshot_id, fetched_at, CAST(project AS VARCHAR) AS project_original_id,
  subject AS epic_name
FROM (SELECT DISTINCT * FROM tracker_epics)
"""


def ingest_issue_snapshots(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Typed issue rows per snapshot; rows with an unusable creation date are quarantined.

    ``completed_at`` is the tracker's last change, kept under this name on purpose.
    """
    t = open_tables(spark, source_dir)
    raw = t.issues
    distinct = raw.distinct()
    typed = distinct.select(
        id_text("id").alias("issue_original_id"), "snapshot_id", "fetched_at",
        id_text("project").alias("project_original_id"), id_text("status").alias("status_original_id"),
        F.col("status_extra_info.name").alias("status_name"), id_text("owner").alias("user_original_id"),
        id_text("type").alias("type_original_id"), id_text("severity").alias("severity_original_id"),
        id_text("priority").alias("priority_original_id"), F.col("subject").alias("issue_name"),
        tracker_date("created_date").alias("created_at"), tracker_date("modified_date").alias("completed_at"))
    staged = typed.where(F.col("created_at").isNotNull())
    quarantined = (typed.where(F.col("created_at").isNull())
                   .withColumn("quarantine_reason", F.lit("invalid_created_date")))
    return write_staged(spark, source_dir, warehouse, staged, "issues", raw, quarantined=quarantined)


INGEST_ISSUE_SNAPSHOTS_SQL = f"""
SELECT CAST(id AS VARCHAR) AS issue_original_id, snapshot_id, fetched_at, CAST(project AS VARCHAR) AS project_original_id,
  CAST(status AS VARCHAR) AS status_original_id, status_extra_info.name AS status_name,
  CAST(owner AS VARCHAR) AS user_original_id, CAST(type AS VARCHAR) AS type_original_id,
  CAST(severity AS VARCHAR) AS severity_original_id, CAST(priority AS VARCHAR) AS priority_original_id,
  subject AS issue_name, {sql_day('created_date')} AS created_at, {sql_day('modified_date')} AS completed_at
FROM (SELECT DISTINCT * FROM tracker_issues) WHERE {sql_day('created_date')} IS NOT NULL
"""


def ingest_issue_attributes(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """One staged row per attribute value per project and snapshot; unknown kinds are quarantined."""
    t = open_tables(spark, source_dir)
    raw = t.issue_attributes
    known = F.col("kind").isin(*ISSUE_ATTRIBUTE_KINDS)
    staged = (raw.where(known)
              .groupBy("kind", F.col("id").alias("_id"), F.col("project").alias("_project"), "snapshot_id", "name")
              .agg(F.min("fetched_at").alias("fetched_at"))
              .select("kind", id_text("_id").alias("attribute_original_id"),
                      id_text("_project").alias("project_original_id"), "snapshot_id", "name", "fetched_at"))
    quarantined = (raw.where(~known | F.col("kind").isNull())
                   .withColumn("quarantine_reason", F.lit("unknown_kind")))
    return write_staged(spark, source_dir, warehouse, staged, "issue_attributes", raw, distinct=raw.distinct(),
                  quarantined=quarantined)


INGEST_ISSUE_ATTRIBUTES_SQL = """
SELECT kind, CAST(id AS VARCHAR) AS attribute_original_id, CAST(project AS VARCHAR) AS project_original_id,
  snapshot_id, name, min(fetched_at) AS fetched_at
FROM issue_attributes WHERE kind IN ('type', 'severity', 'priority')
GROUP BY kind, id, project, snapshot_id, name
"""
