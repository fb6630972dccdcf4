"""Reports over the snapshot history of tasks, issues and project members."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlake.functions.ids import id_text
from sprintlake.operators.current import (
    ISSUE_TIE_BREAK, TASK_TIE_BREAK, TASK_WIDE_TIE_BREAK, current_tasks, member_entries_of,
)
from sprintlake.operators.latest import ITEM_ORDER, latest_per_key
from sprintlake.operators.snapshots import (
    in_listed_project, project_last_snapshot, snapshot_dates,
)
from sprintlake.plans.common import open_tables, sql_current, sql_tie_break


def _latest_versions(rows: DataFrame, projects: DataFrame, tie_break, values) -> DataFrame:
    staged = rows.select("id", *ITEM_ORDER, F.struct(*tie_break).alias("_tie"), "project", *values)
    latest = latest_per_key(staged, ["id"], (*ITEM_ORDER, "_tie"), ("project", *values)).drop("_tie")
    last = project_last_snapshot(projects)
    return (latest.join(last, F.col("project") == F.col("last_project"), "left")
            .withColumn("is_live", F.coalesce(F.col("snapshot_id") == F.col("last_snapshot_id"), F.lit(False))))


def latest_task_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest row of every task, and whether it is in its project's newest snapshot.

    Deleted tasks keep their last row with ``is_live`` false.
    """
    t = open_tables(spark, source_dir)
    out = _latest_versions(t.tasks, t.projects, TASK_TIE_BREAK, ("status", "finished_date"))
    return out.select(id_text("id").alias("original_id"), id_text("project").alias("project_original_id"),
                      F.col("snapshot_id").cast("int").alias("load_id"),
                      id_text("status").alias("status_original_id"), "finished_date", "is_live")


LATEST_TASK_VERSIONS_SQL = f"""
WITH latest AS (
  SELECT * FROM tracker_tasks
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, fetched_at DESC, modified_date DESC,
                                                      {sql_tie_break('tracker_tasks')}) = 1
)
SELECT CAST(l.id AS VARCHAR) AS original_id, CAST(l.project AS VARCHAR) AS project_original_id,
       CAST(l.snapshot_id AS INTEGER) AS load_id, CAST(l.status AS VARCHAR) AS status_original_id,
       l.finished_date,
       coalesce(l.snapshot_id = (SELECT max(p.snapshot_id) FROM tracker_projects p WHERE p.id = l.project), false)
         AS is_live
FROM latest l
"""


def latest_issue_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """The newest row of every issue, and whether it is in its project's newest snapshot."""
    t = open_tables(spark, source_dir)
    out = _latest_versions(t.issues, t.projects, ISSUE_TIE_BREAK, ("status",))
    return out.select(id_text("id").alias("original_id"), id_text("project").alias("project_original_id"),
                      F.col("snapshot_id").cast("int").alias("load_id"),
                      id_text("status").alias("status_original_id"), "is_live")


LATEST_ISSUE_VERSIONS_SQL = f"""
WITH latest AS (
  SELECT * FROM tracker_issues
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, fetched_at DESC, modified_date DESC,
                                                      {sql_tie_break('tracker_issues')}) = 1
)
SELECT CAST(l.id AS VARCHAR) AS original_id, CAST(l.project AS VARCHAR) AS project_original_id,
       CAST(l.snapshot_id AS INTEGER) AS load_id, CAST(l.status AS VARCHAR) AS status_original_id,
       coalesce(l.snapshot_id = (SELECT max(p.snapshot_id) FROM tracker_projects p WHERE p.id = l.project), false)
         AS is_live
FROM latest l
"""


def current_members(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current version of every tracker user: their name in the newest snapshot listing them.

    If that snapshot lists several names, the one first fetched latest wins.
    ``version_count`` counts distinct (snapshot, name) pairs, a null name included.
    """
    t = open_tables(spark, source_dir)
    per_name = (member_entries_of(t.projects).groupBy("member_id", "snapshot_id", "full_name")
                .agg(F.min("fetched_at").alias("first_fetched_at")))
    return (per_name.groupBy("member_id")
            .agg(F.max(F.struct("snapshot_id", "first_fetched_at", "full_name")).alias("_v"),
                 F.count(F.lit(1)).alias("version_count"))
            .select(id_text("member_id").alias("original_id"), F.col("_v.snapshot_id").cast("int").alias("load_id"),
                    F.col("_v.full_name").alias("user_name"), "version_count"))


SQL_MEMBERS = """
members AS (
  SELECT m.id AS member_id, m.full_name, m.role, p.id AS project, p.snapshot_id, p.fetched_at
  FROM tracker_projects p, unnest(p.members) AS u(m)
  WHERE m.id IS NOT NULL
)"""

CURRENT_MEMBERS_SQL = f"""
WITH {SQL_MEMBERS},
per_name AS (SELECT member_id, snapshot_id, full_name, min(fetched_at) AS first_fetched_at FROM members GROUP BY ALL)
SELECT CAST(member_id AS VARCHAR) AS original_id, CAST(snapshot_id AS INTEGER) AS load_id, full_name AS user_name,
       (SELECT CAST(count(*) AS BIGINT) FROM per_name q WHERE q.member_id = p.member_id) AS version_count
FROM per_name p
QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY snapshot_id DESC, first_fetched_at DESC,
                                                           full_name DESC NULLS LAST) = 1
"""


def member_project_scope(spark: SparkSession, source_dir: str) -> DataFrame:
    """Projects each tracker user belongs to, as of each project's newest snapshot."""
    t = open_tables(spark, source_dir)
    last = project_last_snapshot(t.projects)
    cond = (F.col("project") == F.col("last_project")) & (F.col("snapshot_id") == F.col("last_snapshot_id"))
    return (member_entries_of(t.projects).join(last, cond, "left_semi")
            .select(id_text("member_id").alias("user_original_id"), id_text("project").alias("project_original_id"))
            .distinct())


MEMBER_PROJECT_SCOPE_SQL = f"""
WITH {SQL_MEMBERS}
SELECT DISTINCT CAST(member_id AS VARCHAR) AS user_original_id, CAST(project AS VARCHAR) AS project_original_id
FROM members m
WHERE m.snapshot_id = (SELECT max(p.snapshot_id) FROM tracker_projects p WHERE p.id = m.project)
"""


def project_hierarchy(spark: SparkSession, source_dir: str) -> DataFrame:
    """Project, epic, story and task of every current task; projects without tasks keep one row.

    The story is looked up in the task's own snapshot; its epic is the
    story's epic if that epic exists in the project and snapshot, else the
    project's default epic ``'0'``.
    """
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("user_story",))
    stories = (t.stories.groupBy(F.col("id").alias("s_id"), F.col("project").alias("s_project"),
                                 F.col("snapshot_id").alias("s_snapshot"))
               .agg(F.max(F.struct("fetched_at", "epic")).getField("epic").alias("s_epic")))
    epics = t.epics.select(F.col("id").alias("e_id"), F.col("project").alias("e_project"),
                           F.col("snapshot_id").alias("e_snapshot")).distinct()
    story_epics = (stories.join(epics, (F.col("s_epic") == F.col("e_id")) & (F.col("s_project") == F.col("e_project"))
                                & (F.col("s_snapshot") == F.col("e_snapshot")), "left")
                   .select("s_id", "s_project", "s_snapshot",
                           F.when(F.col("e_id").isNotNull(), id_text("s_epic")).otherwise(F.lit("0")).alias("epic_original_id")))
    paths = (cur.join(story_epics, (F.col("user_story") == F.col("s_id")) & (F.col("project") == F.col("s_project"))
                      & (F.col("snapshot_id") == F.col("s_snapshot")), "left")
             .select("project", "epic_original_id", "user_story", "id"))
    projects = t.projects.select(F.col("id").alias("project")).distinct()
    # Projects with tasks, reduced to one row per project before the anti-join.
    empty = projects.join(paths.select("project").distinct(), "project", "left_anti")
    filler = empty.select("project", F.lit(None).cast("string").alias("epic_original_id"),
                          F.lit(None).cast("long").alias("user_story"), F.lit(None).cast("long").alias("id"))
    return (paths.unionByName(filler)
            .select(id_text("project").alias("project_original_id"), "epic_original_id",
                    id_text("user_story").alias("story_original_id"), id_text("id").alias("task_original_id")))


PROJECT_HIERARCHY_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
story_rows AS (
  SELECT id, project, snapshot_id, epic FROM tracker_stories
  QUALIFY row_number() OVER (PARTITION BY id, project, snapshot_id ORDER BY fetched_at DESC, epic DESC NULLS LAST) = 1
),
paths AS (
  SELECT c.project, c.user_story, c.id,
    CASE WHEN s.id IS NULL THEN NULL
         WHEN EXISTS (SELECT 1 FROM tracker_epics e WHERE e.id = s.epic AND e.project = s.project
                      AND e.snapshot_id = s.snapshot_id) THEN CAST(s.epic AS VARCHAR)
         ELSE '0' END AS epic_original_id
  FROM current_tasks c
  LEFT JOIN story_rows s ON s.id = c.user_story AND s.project = c.project AND s.snapshot_id = c.snapshot_id
)
SELECT CAST(project AS VARCHAR) AS project_original_id, epic_original_id,
       CAST(user_story AS VARCHAR) AS story_original_id, CAST(id AS VARCHAR) AS task_original_id
FROM paths
UNION ALL
SELECT CAST(p.id AS VARCHAR), NULL, NULL, NULL
FROM (SELECT DISTINCT id FROM tracker_projects) p
WHERE NOT EXISTS (SELECT 1 FROM paths x WHERE x.project = p.id)
"""


def task_status_as_of(spark: SparkSession, source_dir: str, day=datetime.date(2026, 6, 20)) -> DataFrame:
    """Every task's status as it stood on a past day, from the newest snapshot taken by then."""
    if isinstance(day, str):
        day = datetime.date.fromisoformat(day)
    t = open_tables(spark, source_dir)
    chosen = (snapshot_dates(t.projects).where(F.col("snapshot_date") <= F.lit(day))
              .agg(F.max("snapshot_id").alias("as_of_snapshot")))
    rows = t.tasks.join(F.broadcast(chosen), F.col("snapshot_id") == F.col("as_of_snapshot"), "left_semi")
    staged = rows.select("id", "snapshot_id", "fetched_at", "modified_date", F.struct(*TASK_TIE_BREAK).alias("_tie"),
                         "project", "status", F.col("status_extra_info.name").alias("status_name"), "finished_date")
    latest = latest_per_key(staged, ["id"], ("fetched_at", "modified_date", "_tie"),
                            ("snapshot_id", "project", "status", "status_name", "finished_date"))
    return (in_listed_project(latest, t.projects)
            .select(id_text("id").alias("task_original_id"), id_text("project").alias("project_original_id"),
                    id_text("status").alias("status_original_id"), "status_name",
                    F.col("finished_date").isNotNull().alias("is_finished")))


TASK_STATUS_AS_OF_SQL = f"""
WITH dates AS (SELECT snapshot_id, CAST(min(fetched_at) AS DATE) AS d FROM tracker_projects GROUP BY 1),
chosen AS (SELECT max(snapshot_id) AS s FROM dates WHERE d <= DATE '2026-06-20'),
rows AS (
  SELECT t.* FROM tracker_tasks t, chosen WHERE t.snapshot_id = chosen.s
  QUALIFY row_number() OVER (PARTITION BY t.id ORDER BY t.fetched_at DESC, t.modified_date DESC,
                                                        {sql_tie_break('tracker_tasks')}) = 1
)
SELECT CAST(r.id AS VARCHAR) AS task_original_id, CAST(r.project AS VARCHAR) AS project_original_id,
       CAST(r.status AS VARCHAR) AS status_original_id, r.status_extra_info.name AS status_name,
       r.finished_date IS NOT NULL AS is_finished
FROM rows r
WHERE EXISTS (SELECT 1 FROM tracker_projects p WHERE p.id = r.project AND p.snapshot_id = r.snapshot_id)
"""


def _ordered_distinct_rows(tasks: DataFrame, columns) -> DataFrame:
    """A task's rows with exact repeats counted once, ready for an ordered window per task."""
    return tasks.select("id", *ITEM_ORDER, *columns).distinct()


def task_status_transitions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project, status-to-status moves between directly consecutive rows of a task.

    The window is partitioned by task, so each partition holds one task's few
    rows; the counts are then aggregated per project with map-side combining.
    """
    t = open_tables(spark, source_dir)
    rows = _ordered_distinct_rows(t.tasks, ("project", "status"))
    w = Window.partitionBy("id").orderBy(*ITEM_ORDER, "project", "status")
    moves = (rows.withColumn("from_status", F.lag("status").over(w))
             .where(F.col("from_status").isNotNull() & (F.col("from_status") != F.col("status"))))
    return (moves.groupBy("project", "from_status", "status").agg(F.count(F.lit(1)).alias("transitions"))
            .select(id_text("project").alias("project_original_id"),
                    id_text("from_status").alias("from_status_original_id"),
                    id_text("status").alias("to_status_original_id"), "transitions"))


TASK_STATUS_TRANSITIONS_SQL = """
WITH rows AS (SELECT DISTINCT id, snapshot_id, fetched_at, modified_date, project, status FROM tracker_tasks),
seq AS (
  SELECT *, lag(status) OVER (PARTITION BY id ORDER BY snapshot_id, fetched_at, modified_date, project, status)
    AS from_status
  FROM rows
)
SELECT CAST(project AS VARCHAR) AS project_original_id, CAST(from_status AS VARCHAR) AS from_status_original_id,
       CAST(status AS VARCHAR) AS to_status_original_id, CAST(count(*) AS BIGINT) AS transitions
FROM seq WHERE from_status IS NOT NULL AND from_status <> status
GROUP BY ALL
"""


def reworked_tasks(spark: SparkSession, source_dir: str) -> DataFrame:
    """The current tasks counted as reworked, with how often each was reopened.

    A reopening is a finished row directly followed by an unfinished one.
    """
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, (), with_rework=True).where("is_rework").select("id", "project")
    rows = _ordered_distinct_rows(t.tasks.join(cur.select("id"), "id", "left_semi"), ("finished_date",))
    w = Window.partitionBy("id").orderBy(*ITEM_ORDER, "finished_date")
    reopen = (F.lag("finished_date").over(w).isNotNull() & F.col("finished_date").isNull()
              & (F.row_number().over(w) > 1))
    counts = (rows.withColumn("_reopen", reopen).groupBy("id")
              .agg(F.count_if("_reopen").alias("reopen_count")))
    return (cur.join(counts, "id", "inner")
            .select(id_text("project").alias("project_original_id"), id_text("id").alias("task_original_id"),
                    "reopen_count"))


REWORKED_TASKS_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
rows AS (SELECT DISTINCT id, snapshot_id, fetched_at, modified_date, finished_date FROM tracker_tasks),
seq AS (
  SELECT id, finished_date,
    lag(finished_date) OVER (PARTITION BY id ORDER BY snapshot_id, fetched_at, modified_date, finished_date NULLS FIRST)
      AS prev_finished,
    row_number() OVER (PARTITION BY id ORDER BY snapshot_id, fetched_at, modified_date, finished_date NULLS FIRST) AS rn
  FROM rows
),
reopens AS (
  SELECT id, CAST(count(*) FILTER (WHERE rn > 1 AND prev_finished IS NOT NULL AND finished_date IS NULL) AS BIGINT) AS n,
         CAST(count(finished_date) AS BIGINT) AS finished_rows
  FROM seq GROUP BY id
)
SELECT CAST(c.project AS VARCHAR) AS project_original_id, CAST(c.id AS VARCHAR) AS task_original_id, r.n AS reopen_count
FROM current_tasks c JOIN reopens r ON r.id = c.id
WHERE c.finished_date IS NULL AND r.finished_rows > 0
"""


def snapshot_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project and snapshot, tasks added, removed and changed since the previous snapshot.

    A task's state in a snapshot is its newest fetch there; "changed" compares
    every column except the snapshot and fetch time. The previous snapshot is
    found from the sorted list of snapshot ids (one small aggregate), so the
    comparison is one equi-join of states on (task, snapshot).
    """
    t = open_tables(spark, source_dir)
    tasks = t.tasks
    compared = [c for c in tasks.columns if c not in ("id", "snapshot_id", "fetched_at")]
    staged = tasks.select("id", "snapshot_id", "fetched_at", "modified_date",
                          F.struct(*TASK_TIE_BREAK, *TASK_WIDE_TIE_BREAK).alias("_tie"), "project",
                          F.xxhash64(F.to_json(F.struct(*compared))).alias("state_hash"))
    states = latest_per_key(staged, ["id", "snapshot_id"], ("fetched_at", "modified_date", "_tie"),
                            ("project", "state_hash")).drop("fetched_at", "modified_date", "_tie")
    ids = tasks.agg(F.sort_array(F.collect_set("snapshot_id")).alias("ids"))
    order = ids.select(F.posexplode("ids").alias("pos", "snapshot_id"), "ids").select(
        "snapshot_id", F.when(F.col("pos") > 0, F.col("ids")[F.col("pos") - 1]).alias("prev_snapshot_id"),
        F.when(F.col("pos") < F.size("ids") - 1, F.col("ids")[F.col("pos") + 1]).alias("next_snapshot_id"))
    now = (states.join(F.broadcast(order), "snapshot_id").where(F.col("prev_snapshot_id").isNotNull())
           .select("id", "snapshot_id", F.col("project").alias("now_project"), F.col("state_hash").alias("now_hash")))
    before = (states.join(F.broadcast(order), "snapshot_id").where(F.col("next_snapshot_id").isNotNull())
              .select("id", F.col("next_snapshot_id").alias("snapshot_id"), F.col("project").alias("was_project"),
                      F.col("state_hash").alias("was_hash")))
    pairs = now.join(before, ["id", "snapshot_id"], "full_outer")
    flagged = pairs.select(
        F.coalesce("now_project", "was_project").alias("project"), "snapshot_id",
        F.col("was_hash").isNull().alias("is_added"), F.col("now_hash").isNull().alias("is_removed"),
        (F.col("now_hash") != F.col("was_hash")).alias("is_changed"))
    counts = flagged.groupBy("project", "snapshot_id").agg(
        F.count_if("is_added").alias("added"), F.count_if("is_removed").alias("removed"),
        F.count_if(F.coalesce("is_changed", F.lit(False))).alias("changed"))
    return (counts.where((F.col("added") + F.col("removed") + F.col("changed")) > 0)
            .select(id_text("project").alias("project_original_id"), "snapshot_id", "added", "removed", "changed"))


_STATE_COLUMNS = ("project, subject, status, status_extra_info, assigned_to, user_story, user_story_extra_info, "
                  "is_blocked, created_date, modified_date, finished_date, due_date, tags")

SNAPSHOT_CHANGES_SQL = f"""
WITH states AS (
  SELECT * FROM tracker_tasks
  QUALIFY row_number() OVER (PARTITION BY id, snapshot_id ORDER BY fetched_at DESC, modified_date DESC,
                                                                  {sql_tie_break('tracker_tasks')}) = 1
),
snaps AS (SELECT DISTINCT snapshot_id AS s FROM tracker_tasks),
steps AS (SELECT s, (SELECT max(q.s) FROM snaps q WHERE q.s < snaps.s) AS p FROM snaps),
cur AS (SELECT st.s, x.* FROM steps st JOIN states x ON x.snapshot_id = st.s WHERE st.p IS NOT NULL),
prev AS (SELECT st.s, x.* FROM steps st JOIN states x ON x.snapshot_id = st.p),
events AS (
  SELECT c.project, c.s, 1 AS a, 0 AS r, 0 AS ch FROM cur c
  WHERE NOT EXISTS (SELECT 1 FROM prev v WHERE v.s = c.s AND v.id = c.id)
  UNION ALL
  SELECT v.project, v.s, 0, 1, 0 FROM prev v
  WHERE NOT EXISTS (SELECT 1 FROM cur c WHERE c.s = v.s AND c.id = v.id)
  UNION ALL
  SELECT c.project, c.s, 0, 0, 1 FROM cur c JOIN prev v ON v.s = c.s AND v.id = c.id
  WHERE {' OR '.join(f'c.{x.strip()} IS DISTINCT FROM v.{x.strip()}' for x in _STATE_COLUMNS.split(','))}
)
SELECT CAST(project AS VARCHAR) AS project_original_id, CAST(s AS BIGINT) AS snapshot_id,
       CAST(sum(a) AS BIGINT) AS added, CAST(sum(r) AS BIGINT) AS removed, CAST(sum(ch) AS BIGINT) AS changed
FROM events GROUP BY project, s
"""
