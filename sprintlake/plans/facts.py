"""Append-only facts and bridges of the warehouse, one row per item and snapshot.

Per (item, snapshot) the newest fetch is the fact row. Rows with an unusable
creation date, or whose project is not listed in that snapshot, are set aside
in a quarantine table with their reason instead of being dropped silently.
Links to dimensions are resolved to the surrogates of the same snapshot's last
versions, null when unmatched (an unassigned task keeps its row).

Most rows are the only fetch of their item in a snapshot, so only the others
are compared with each other, with all their columns. What the fact holds of
the rows kept is then joined to the dimension keys by (key, snapshot). Most
dimensions are small enough to be sent to every task; the facts are shuffled
just for those that are not, before anything else is looked up.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.dates import date_key, tracker_date
from sprintlake.functions.ids import fact_key, id_text
from sprintlake.operators.current import (
    ISSUE_TIE_BREAK, ISSUE_WIDE_TIE_BREAK, TASK_TIE_BREAK, TASK_WIDE_TIE_BREAK, member_entries_of, tag_names,
)
from sprintlake.operators.history import last_version_in_snapshot
from sprintlake.operators.snapshots import project_snapshot_pairs
from sprintlake.plans.common import open_tables, sql_day, sql_tie_break
from sprintlake.plans.dimensions import DIMENSIONS
from sprintlake.schemas import TRACKER_TOOL_ID
from sprintlake.session import saved_columns, warehouse_dir
from sprintlake.sources.warehouse import WarehouseStore

FACT_TASK_COLUMNS = ["task_id", "tool_id", "original_id", "project_original_id", "status_original_id",
                     "assignee_original_id", "story_original_id", "load_id", "created_at", "started_at",
                     "completed_at", "due_date", "task_name", "story_points", "is_blocked", "is_storyless"]
FACT_ISSUE_COLUMNS = ["issue_id", "tool_id", "original_id", "project_original_id", "status_original_id",
                      "type_original_id", "severity_original_id", "priority_original_id", "assignee_original_id",
                      "load_id", "created_at", "completed_at", "issue_name"]


# The surrogate column of each stored dimension.
SURROGATES = {"projects": "project_id", "users": "user_id", "roles": "role_id", "status": "status_id",
              "issue_status": "status_id", "tags": "tag_id", "epics": "epic_id", "stories": "story_id",
              "issue_attributes": "attribute_id"}

# What decides first between rows that were fetched and changed at the same time: whether, and where, a row is kept.
FIRST_TIES = ("project", "created_date")

# The column of a task or issue that names its project, status and so on.
LINKS = {"project_original_id": "project", "status_original_id": "status", "assignee_original_id": "assigned_to",
         "story_original_id": "user_story_extra_info.id", "type_original_id": "type", "severity_original_id": "severity",
         "priority_original_id": "priority"}

# A table of keys is sent whole to every task only if it has at most so many rows; otherwise it is shuffled.
MOST_HELD = 1 << 21
# The surrogates in such a table, 16 bytes each, where a row holds those of all snapshots.
MOST_KEYS = 1 << 23

# Gives the versions of a dimension by its name: stored ones, or those derived from the landed tables.
Versions = Callable[[str], DataFrame]

# Stores rows and gives them back from where they are stored.
Stored = Callable[[DataFrame], DataFrame]


def snapshot_keys(t, name: str, versions: Versions | None) -> DataFrame:
    """The surrogates of a dimension's last versions per snapshot."""
    build, keys, attrs = DIMENSIONS[name]
    return last_version_in_snapshot(versions(name) if versions else build(t), keys, attrs, SURROGATES[name])


def newest_rows(rows: DataFrame, tie_break) -> DataFrame:
    """The newest fetch of each (id, snapshot_id), all raw columns kept."""
    order = list(dict.fromkeys(["fetched_at", "modified_date", *tie_break, *rows.columns]))
    newest = F.max(F.struct(*[c for c in order if c not in ("id", "snapshot_id")]))
    return rows.groupBy("id", "snapshot_id").agg(newest.alias("_row")).select("id", "snapshot_id", "_row.*").select(*rows.columns)


def split_quarantine(rows: DataFrame, projects: DataFrame, fields: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): the ``fields`` of rows with a valid creation day and a listed project; the others whole, with a reason.

    Both are stored together, so that what comes before (the pick of the
    newest rows) runs once.
    """
    listed = project_snapshot_pairs(projects)
    judged = rows.join(listed, (F.col("project") == F.col("pair_project")) & (F.col("snapshot_id") == F.col("pair_snapshot_id")), "left")
    reason = (F.when(tracker_date("created_date").isNull(), F.lit("invalid_created_date"))
              .when(F.col("pair_project").isNull(), F.lit("unknown_project")))
    judged = judged.withColumn("quarantine_reason", reason)
    kept = F.col("quarantine_reason").isNull()
    judged = saved_columns(judged.select(F.when(kept, F.struct(*[x.alias(name) for name, x in fields.items()])).alias("fact"),
                                         F.when(~kept, F.struct(*rows.columns, "quarantine_reason")).alias("other")))
    return judged.where("fact is not null").select("fact.*"), judged.where("other is not null").select("other.*")


def held(keys: DataFrame) -> DataFrame:
    """The keys, sent whole to every task if they are few, so that the rows that look them up need no shuffle."""
    return F.broadcast(keys) if keys.count() <= MOST_HELD else keys


def single_rows(rows: DataFrame, projects: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(single, others): rows that are facts whatever the other rows hold, and those to be compared or judged.

    A single row is the only one of its (id, snapshot_id), with a valid
    creation day and a listed project. Where very many rows are repeated, all
    are compared.
    """
    repeated = saved_columns(rows.groupBy("id", "snapshot_id").count().where("count > 1").select(
        F.col("id").alias("_id"), F.col("snapshot_id").alias("_snapshot"), F.lit(True).alias("_repeated")))
    listed = projects.select(F.col("id").alias("_project"), F.col("snapshot_id").alias("_listed")).distinct()
    if max(repeated.count(), listed.count()) > MOST_HELD:
        return rows.where(F.lit(False)), rows
    marked = (rows.join(F.broadcast(repeated), (F.col("id") == F.col("_id")) & (F.col("snapshot_id") == F.col("_snapshot")), "left")
              .join(F.broadcast(listed), (F.col("project") == F.col("_project")) & (F.col("snapshot_id") == F.col("_listed")), "left"))
    single = (F.col("id").isNotNull() & F.col("_repeated").isNull() & F.col("_listed").isNotNull()
              & tracker_date("created_date").isNotNull())
    return marked.where(single).select(*rows.columns), marked.where(~single).select(*rows.columns)


def fact_fields(rows: DataFrame, projects: DataFrame, ties: list[str], fields: dict[str, Column]) -> tuple[DataFrame, DataFrame]:
    """(kept, quarantined): of each newest row that is a fact its id, snapshot_id and ``fields``; the others whole."""
    fields = {**{c: F.col(c) for c in ("id", "snapshot_id")}, **fields}
    single, others = single_rows(rows, projects)
    kept, quarantined = split_quarantine(newest_rows(others, ties), projects, fields)
    return single.select(*[x.alias(name) for name, x in fields.items()]).unionByName(kept), quarantined


def resolve(df: DataFrame, keys: DataFrame, on: list[tuple[str | Column, str]], surrogate: str, alias: str) -> DataFrame:
    """Left-join a (key, snapshot) -> surrogate lookup under the name ``alias``."""
    renamed = keys.select(*[F.col(k).alias(f"_{alias}_{k}") for _, k in on], F.col(surrogate).alias(alias))
    cond = reduce(and_, [(F.col(left) if isinstance(left, str) else left) == F.col(f"_{alias}_{k}") for left, k in on])
    return df.join(renamed, cond, "left").drop(*[f"_{alias}_{k}" for _, k in on])


def resolve_held(df: DataFrame, keys: DataFrame, on: list[tuple[str | Column, str]], surrogate: str, alias: str) -> DataFrame:
    """As ``resolve`` with (snapshot_id, snapshot_id) in ``on``, for dimensions of many rows that are few things in many snapshots.

    Every task is sent one row per thing, with its surrogates by snapshot. So
    the rows that look them up need no shuffle, unless there are too many.
    """
    names = [k for _, k in on if k != "snapshot_id"]
    size = keys.groupBy(*names).count().agg(F.count("*").alias("things"), F.sum("count").alias("keys")).first()
    if size.things > MOST_HELD or (size["keys"] or 0) > MOST_KEYS:
        return resolve(df, keys, on, surrogate, alias)
    things = keys.groupBy(*names).agg(F.collect_list(F.struct("snapshot_id", surrogate)).alias("_keys"))
    found = resolve(df, F.broadcast(things), [x for x in on if x[1] != "snapshot_id"], "_keys", "_keys")
    key = F.get(F.filter("_keys", lambda k: k["snapshot_id"] == F.col("snapshot_id")), 0)[surrogate]
    return found.withColumn(alias, key).drop("_keys")


def task_fact_rows(t, versions: Versions | None = None, stored: Stored = saved_columns) -> tuple[DataFrame, DataFrame]:
    """(fact rows with resolved surrogates, quarantined rows). The facts are worked out once, to be ``stored``."""
    texts = ("project_original_id", "status_original_id", "assignee_original_id", "story_original_id")

    kept, quarantined = fact_fields(t.tasks, t.projects, [*FIRST_TIES, "tags", *TASK_TIE_BREAK, *TASK_WIDE_TIE_BREAK], {
        **{c: F.col(LINKS[c]) for c in texts}, "created_at": date_key(tracker_date("created_date")),
        "completed_at": date_key(tracker_date("finished_date")), "due_date": date_key(tracker_date("due_date")),
        "task_name": F.col("subject"), "is_blocked": F.col("is_blocked"), "is_storyless": F.col("user_story").isNull(),
        "tag_names": F.array_distinct(tag_names("tags"))})
    project, snapshot = (id_text("project_original_id"), "project_original_id"), ("snapshot_id", "snapshot_id")
    kept = resolve(kept, snapshot_keys(t, "stories", versions), [project, (id_text("story_original_id"), "original_id"), snapshot], "story_id", "story_id")
    kept = resolve(kept, held(snapshot_keys(t, "projects", versions)), [(project[0], "original_id"), snapshot], "project_id", "project_id")
    kept = resolve(kept, held(snapshot_keys(t, "status", versions)), [project, (id_text("status_original_id"), "original_id"), snapshot],
                   "status_id", "status_id")
    kept = resolve_held(kept, snapshot_keys(t, "users", versions), [(id_text("assignee_original_id"), "original_id"), snapshot], "user_id", "assignee_id")
    return stored(kept.select(
        fact_key(F.lit(TRACKER_TOOL_ID), id_text("id"), "snapshot_id").alias("task_id"),
        F.lit(TRACKER_TOOL_ID).cast("int").alias("tool_id"), id_text("id").alias("original_id"),
        *[id_text(c).alias(c) for c in texts], F.col("snapshot_id").cast("int").alias("load_id"), "snapshot_id", "created_at",
        F.lit(None).cast("int").alias("started_at"), "completed_at", "due_date", "task_name",
        F.lit(None).cast("int").alias("story_points"), "is_blocked", "is_storyless", "tag_names",
        "project_id", "status_id", "assignee_id", "story_id")), quarantined


def task_tag_rows(facts: DataFrame, t, versions: Versions | None = None) -> DataFrame:
    """Bridge rows: each fact row to the distinct tags it carried, in its own project.

    ``facts`` are fact rows with their ``tag_names`` (stored with the fact, so
    the bridge is built from the stored fact without recomputing it).
    """
    pairs = facts.select("load_id", F.col("load_id").cast("long").alias("snapshot_id"),
                         F.col("original_id").alias("task_original_id"), "project_original_id",
                         F.explode("tag_names").alias("tag_name"))
    tags = snapshot_keys(t, "tags", versions)
    return (resolve(pairs, tags, [("project_original_id", "project_original_id"), ("tag_name", "original_id"),
                                   ("snapshot_id", "snapshot_id")], "tag_id", "tag_id")
            .select("load_id", "task_original_id", "project_original_id", "tag_name",
                    fact_key(F.lit(TRACKER_TOOL_ID), "task_original_id", "load_id").alias("task_id"), "tag_id"))


def issue_fact_rows(t, versions: Versions | None = None, stored: Stored = saved_columns) -> tuple[DataFrame, DataFrame]:
    """As ``task_fact_rows``, for issues."""
    issues = t.issues.withColumnRenamed("owner", "assigned_to")
    texts = ("project_original_id", "status_original_id", "type_original_id", "severity_original_id", "priority_original_id",
             "assignee_original_id")

    ties = ["assigned_to" if c == "owner" else c for c in (*FIRST_TIES, *ISSUE_TIE_BREAK, *ISSUE_WIDE_TIE_BREAK)]
    kept, quarantined = fact_fields(issues, t.projects, ties, {
        **{c: F.col(LINKS[c]) for c in texts}, "created_at": date_key(tracker_date("created_date")),
        "completed_at": date_key(tracker_date("modified_date")), "issue_name": F.col("subject")})
    project, snapshot = (id_text("project_original_id"), "project_original_id"), ("snapshot_id", "snapshot_id")
    kept = resolve(kept, held(snapshot_keys(t, "projects", versions)), [(project[0], "original_id"), snapshot], "project_id", "project_id")
    kept = resolve(kept, held(snapshot_keys(t, "issue_status", versions)), [project, (id_text("status_original_id"), "original_id"), snapshot],
                   "status_id", "status_id")
    for kind in ("type", "severity", "priority"):
        keys = held(snapshot_keys(t, "issue_attributes", versions).where(F.col("kind") == kind))
        kept = resolve(kept, keys, [project, (id_text(f"{kind}_original_id"), "original_id"), snapshot], "attribute_id", f"{kind}_id")
    kept = resolve_held(kept, snapshot_keys(t, "users", versions), [(id_text("assignee_original_id"), "original_id"), snapshot], "user_id", "assignee_id")
    return stored(kept.select(
        fact_key(F.lit(TRACKER_TOOL_ID), id_text("id"), "snapshot_id").alias("issue_id"),
        F.lit(TRACKER_TOOL_ID).cast("int").alias("tool_id"), id_text("id").alias("original_id"),
        *[id_text(c).alias(c) for c in texts], F.col("snapshot_id").cast("int").alias("load_id"), "snapshot_id", "created_at",
        "completed_at", "issue_name", "project_id", "status_id", "type_id", "severity_id", "priority_id",
        "assignee_id")), quarantined.withColumnRenamed("assigned_to", "owner")


def user_role_rows(t, versions: Versions | None = None) -> DataFrame:
    """Distinct (snapshot, member, role) where the role is listed in that snapshot, with surrogates."""
    listed_roles = (t.projects.select("snapshot_id", F.explode("roles").alias("r"))
                    .select(F.col("r.id").alias("_role"), F.col("snapshot_id").alias("_role_snapshot"))
                    .where(F.col("_role").isNotNull()).distinct())
    members = (member_entries_of(t.projects).where(F.col("role").isNotNull())
               .select("snapshot_id", "member_id", "role").distinct())
    cond = (F.col("role") == F.col("_role")) & (F.col("snapshot_id") == F.col("_role_snapshot"))
    links = members.join(listed_roles, cond, "left_semi").select(
        F.col("snapshot_id").cast("int").alias("load_id"), "snapshot_id",
        id_text("member_id").alias("user_original_id"), id_text("role").alias("role_original_id"))
    users, roles = snapshot_keys(t, "users", versions), snapshot_keys(t, "roles", versions)
    links = resolve(links, users, [("user_original_id", "original_id"), ("snapshot_id", "snapshot_id")],
                     "user_id", "user_id")
    links = resolve(links, roles, [("role_original_id", "original_id"), ("snapshot_id", "snapshot_id")],
                     "role_id", "role_id")
    return links.select("load_id", "user_original_id", "role_original_id", "user_id", "role_id")


# ---------------------------------------------------------------- jobs

def store_as(store: WarehouseStore, table: str) -> Stored:
    """Stores rows straight in a table of the warehouse, per load."""
    def stored(rows: DataFrame) -> DataFrame:
        rows = rows.drop("snapshot_id")
        store.write_loads(rows, table)
        return store.read_run(table, rows.schema)

    return stored


def write_task_facts(store: WarehouseStore, t, versions: Versions | None = None) -> DataFrame:
    """Write the task fact (with tag names) and its quarantine per load; return the stored fact.

    The bridge is then built from the stored fact: the newest-row pick over
    the largest table runs once per load, and the stored table cuts the lineage.
    """
    facts, quarantined = task_fact_rows(t, versions, store_as(store, "fact_tasks"))
    store.write_loads(quarantined.withColumn("load_id", F.col("snapshot_id").cast("int")), "quarantine_tasks")
    return facts


def write_issue_facts(store: WarehouseStore, t, versions: Versions | None = None) -> DataFrame:
    """Write the issue fact and its quarantine per load; return the stored fact."""
    facts, quarantined = issue_fact_rows(t, versions, store_as(store, "fact_issues"))
    store.write_loads(quarantined.withColumn("load_id", F.col("snapshot_id").cast("int")), "quarantine_issues")
    return facts


def _store(spark, source_dir, warehouse, job):
    return WarehouseStore(spark, warehouse or warehouse_dir(spark, source_dir, job))


def fact_tasks(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the task fact per load (with resolved surrogates) and its quarantine; return the facts."""
    t = open_tables(spark, source_dir)
    store = _store(spark, source_dir, warehouse, "fact_tasks")
    stored = write_task_facts(store, t)
    return stored.select(*FACT_TASK_COLUMNS)


def fact_issues(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Append the issue fact per load (with resolved surrogates) and its quarantine; return the facts."""
    t = open_tables(spark, source_dir)
    store = _store(spark, source_dir, warehouse, "fact_issues")
    return write_issue_facts(store, t).select(*FACT_ISSUE_COLUMNS)


def task_tag_bridge(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bridge of task fact rows to the tags they carried in that snapshot, stored per load."""
    t = open_tables(spark, source_dir)
    store = _store(spark, source_dir, warehouse, "task_tag_bridge")
    stored = write_task_facts(store, t)
    bridge = task_tag_rows(stored, t)
    store.write_loads(bridge, "task_tag")
    return store.read_run("task_tag", bridge.schema)


def user_role_bridge(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Bridge of tracker users to the project roles they hold, stored per load."""
    t = open_tables(spark, source_dir)
    store = _store(spark, source_dir, warehouse, "user_role_bridge")
    bridge = user_role_rows(t)
    store.write_loads(bridge, "user_role")
    return store.read_run("user_role", bridge.schema)


# ---------------------------------------------------------------- DuckDB reference SQL

OPEN_VALUE_COLUMNS = {
    "fact_tasks": ["task_id"],
    "fact_issues": ["issue_id"],
    "task_tag_bridge": ["task_id", "tag_id"],
    "user_role_bridge": ["user_id", "role_id"],
}


def _sql_fact_rows(table: str) -> str:
    first = [*FIRST_TIES, "tags"] if table == "tracker_tasks" else FIRST_TIES
    ties = ", ".join(f"{c} DESC NULLS LAST" for c in first)
    return f"""
rows AS (
  SELECT x.* FROM {table} x
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_id ORDER BY fetched_at DESC, modified_date DESC,
                                                                  {ties}, {sql_tie_break(table)}) = 1
),
kept AS (
  SELECT * FROM rows r WHERE {sql_day('r.created_date')} IS NOT NULL
    AND EXISTS (SELECT 1 FROM tracker_projects p WHERE p.id = r.project AND p.snapshot_id = r.snapshot_id)
)"""


def _sql_key(expr: str) -> str:
    return f"CAST(({expr}) - DATE '2019-12-31' AS INTEGER)"


FACT_TASKS_SQL = f"""
WITH {_sql_fact_rows('tracker_tasks')}
SELECT CAST(1 AS INTEGER) AS tool_id, CAST(id AS VARCHAR) AS original_id, CAST(project AS VARCHAR) AS project_original_id,
  CAST(status AS VARCHAR) AS status_original_id, CAST(assigned_to AS VARCHAR) AS assignee_original_id,
  CAST(user_story_extra_info.id AS VARCHAR) AS story_original_id, CAST(snapshot_id AS INTEGER) AS load_id,
  {_sql_key(sql_day('created_date'))} AS created_at, CAST(NULL AS INTEGER) AS started_at,
  {_sql_key(sql_day('finished_date'))} AS completed_at, {_sql_key(sql_day('due_date'))} AS due_date,
  subject AS task_name, CAST(NULL AS INTEGER) AS story_points, is_blocked, user_story IS NULL AS is_storyless
FROM kept
"""

FACT_ISSUES_SQL = f"""
WITH {_sql_fact_rows('tracker_issues')}
SELECT CAST(1 AS INTEGER) AS tool_id, CAST(id AS VARCHAR) AS original_id, CAST(project AS VARCHAR) AS project_original_id,
  CAST(status AS VARCHAR) AS status_original_id, CAST(type AS VARCHAR) AS type_original_id,
  CAST(severity AS VARCHAR) AS severity_original_id, CAST(priority AS VARCHAR) AS priority_original_id,
  CAST(owner AS VARCHAR) AS assignee_original_id, CAST(snapshot_id AS INTEGER) AS load_id,
  {_sql_key(sql_day('created_date'))} AS created_at, {_sql_key(sql_day('modified_date'))} AS completed_at,
  subject AS issue_name
FROM kept
"""

TASK_TAG_BRIDGE_SQL = f"""
WITH {_sql_fact_rows('tracker_tasks')}
SELECT DISTINCT CAST(k.snapshot_id AS INTEGER) AS load_id, CAST(k.id AS VARCHAR) AS task_original_id,
  CAST(k.project AS VARCHAR) AS project_original_id, tag[1] AS tag_name
FROM kept k, unnest(k.tags) AS u(tag)
WHERE len(tag) > 0 AND tag[1] IS NOT NULL
"""

USER_ROLE_BRIDGE_SQL = """
SELECT DISTINCT CAST(p.snapshot_id AS INTEGER) AS load_id, CAST(m.id AS VARCHAR) AS user_original_id,
  CAST(m.role AS VARCHAR) AS role_original_id
FROM tracker_projects p, unnest(p.members) AS u(m)
WHERE m.id IS NOT NULL AND m.role IS NOT NULL
  AND EXISTS (SELECT 1 FROM tracker_projects q, unnest(q.roles) AS v(r) WHERE q.snapshot_id = p.snapshot_id
              AND r.id = m.role)
"""
