"""Task metrics of the dashboard, computed for every user and project at once.

Each job answers for all dashboard users or all projects in one pass; a
single user's or project's answer is a filter on the result. Counts are
aggregated per tracker assignee or per project *before* joining to users, so
joins carry one row per assignee, never one per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.dates import tracker_date
from sprintlake.functions.ids import id_text
from sprintlake.functions.numbers import rounded_ratio
from sprintlake.operators.current import (
    TASK_TIE_BREAK, current_tasks, dashboard_tracker_ids, per_user, task_status_names,
)
from sprintlake.operators.latest import latest_per_key
from sprintlake.operators.snapshots import in_listed_project
from sprintlake.plans.common import (
    DEFAULT_PERIOD_END, DEFAULT_PERIOD_START, SQL_STATUS_NAMES, SQL_TRACKER_IDS,
    check_period, open_tables, sql_current, sql_day, sql_round2, sql_tie_break,
)


def _in_period(day: str, start, end):
    return F.col(day).between(F.lit(start), F.lit(end))


def _duration_days():
    return F.datediff(F.col("finished_at"), F.col("created_at"))


# ---------------------------------------------------------------- per dashboard user

def tasks_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current tasks assigned to each dashboard user through their tracker account."""
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("assigned_to",))
    per_assignee = cur.groupBy("assigned_to").agg(F.count(F.lit(1)).alias("total_task_count"))
    users = dashboard_tracker_ids(t.app_users, t.app_accounts)
    return per_user(users, per_assignee, ["total_task_count"]).select("user_id", "total_task_count")


TASKS_PER_USER_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {SQL_TRACKER_IDS}
SELECT u.user_id,
       CAST((SELECT count(*) FROM current_tasks c WHERE c.assigned_to = u.tracker_id) AS BIGINT)
         AS total_task_count
FROM tracker_ids u
"""


def cards_per_manager(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cards on a user's manager view: their own current tasks; no role is checked."""
    return tasks_per_user(spark, source_dir).withColumnRenamed("total_task_count", "total_cards")


CARDS_PER_MANAGER_SQL = TASKS_PER_USER_SQL.replace("AS total_task_count", "AS total_cards")


def tasks_per_user_in_period(spark: SparkSession, source_dir: str,
                             start=DEFAULT_PERIOD_START, end=DEFAULT_PERIOD_END) -> DataFrame:
    """Current tasks per user whose created, finished and due days all lie in the period.

    A null day excludes the task; users without such a task get no row.
    """
    start, end = check_period(start, end)
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("assigned_to", "finished_at", "due_at"))
    inside = cur.where(_in_period("created_at", start, end) & _in_period("finished_at", start, end)
                       & _in_period("due_at", start, end))
    per_assignee = inside.groupBy("assigned_to").agg(F.count(F.lit(1)).alias("total_task_count"))
    users = dashboard_tracker_ids(t.app_users, t.app_accounts)
    return (users.join(per_assignee, F.col("tracker_id") == F.col("assigned_to"), "inner")
            .select("user_id", "total_task_count"))


TASKS_PER_USER_IN_PERIOD_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {SQL_TRACKER_IDS}
SELECT u.user_id, CAST(count(*) AS BIGINT) AS total_task_count
FROM tracker_ids u JOIN current_tasks c ON c.assigned_to = u.tracker_id
WHERE c.created_day BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
  AND {sql_day('c.finished_date')} BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
  AND {sql_day('c.due_date')} BETWEEN DATE '2026-01-01' AND DATE '2026-06-30'
GROUP BY u.user_id
"""


def created_completed_per_user(spark: SparkSession, source_dir: str,
                               start=DEFAULT_PERIOD_START, end=DEFAULT_PERIOD_END) -> DataFrame:
    """Per user, current tasks created in the period and, independently, finished in it."""
    start, end = check_period(start, end)
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("assigned_to", "finished_at"))
    per_assignee = cur.groupBy("assigned_to").agg(
        F.count_if(_in_period("created_at", start, end)).alias("created_task_count"),
        F.count_if(_in_period("finished_at", start, end)).alias("completed_task_count"))
    users = dashboard_tracker_ids(t.app_users, t.app_accounts)
    return (per_user(users, per_assignee, ["created_task_count", "completed_task_count"])
            .select("user_id", "created_task_count", "completed_task_count"))


CREATED_COMPLETED_PER_USER_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {SQL_TRACKER_IDS}
SELECT u.user_id,
  CAST((SELECT count(*) FROM current_tasks c WHERE c.assigned_to = u.tracker_id
        AND c.created_day BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') AS BIGINT) AS created_task_count,
  CAST((SELECT count(*) FROM current_tasks c WHERE c.assigned_to = u.tracker_id
        AND {sql_day('c.finished_date')} BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') AS BIGINT)
    AS completed_task_count
FROM tracker_ids u
"""


def projects_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct projects in which each user has a current task; membership plays no part."""
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("assigned_to",))
    per_assignee = cur.groupBy("assigned_to").agg(F.count_distinct("project").alias("total_project_count"))
    users = dashboard_tracker_ids(t.app_users, t.app_accounts)
    return per_user(users, per_assignee, ["total_project_count"]).select("user_id", "total_project_count")


PROJECTS_PER_USER_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {SQL_TRACKER_IDS}
SELECT u.user_id,
  CAST((SELECT count(DISTINCT c.project) FROM current_tasks c WHERE c.assigned_to = u.tracker_id) AS BIGINT)
    AS total_project_count
FROM tracker_ids u
"""


def status_counts_per_user_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per user, project and status name, the user's current tasks."""
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("status", "assigned_to")).where(F.col("assigned_to").isNotNull())
    counts = cur.groupBy("assigned_to", "project", "status").agg(F.count(F.lit(1)).alias("n"))
    named = counts.join(task_status_names(t.tasks), ["project", "status"], "left")
    per_assignee = named.groupBy("assigned_to", "project", "status_name").agg(F.sum("n").alias("task_count"))
    users = dashboard_tracker_ids(t.app_users, t.app_accounts).where(F.col("tracker_id").isNotNull())
    return (users.join(per_assignee, F.col("tracker_id") == F.col("assigned_to"), "inner")
            .select("user_id", id_text("project").alias("project_original_id"), "status_name", "task_count"))


STATUS_COUNTS_PER_USER_PROJECT_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {SQL_TRACKER_IDS}, {SQL_STATUS_NAMES}
SELECT u.user_id, CAST(c.project AS VARCHAR) AS project_original_id, n.status_name,
       CAST(count(*) AS BIGINT) AS task_count
FROM tracker_ids u
JOIN current_tasks c ON c.assigned_to = u.tracker_id
LEFT JOIN status_names n ON n.project = c.project AND n.status = c.status
GROUP BY ALL
"""


# ---------------------------------------------------------------- per project

def status_counts(cur: DataFrame, names: DataFrame) -> DataFrame:
    """``(project_original_id, status_name, task_count)`` of current tasks.

    Statuses of one project that share a name are one row.
    """
    counts = cur.groupBy("project", "status").agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(names, ["project", "status"], "left")
            .groupBy("project", "status_name").agg(F.sum("n").alias("task_count"))
            .select(id_text("project").alias("project_original_id"), "status_name", "task_count"))


def status_counts_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project, current tasks in each status: the dashboard's flagship figure.

    Unassigned and storyless tasks count; the project is the task's own.
    """
    t = open_tables(spark, source_dir)
    return status_counts(current_tasks(t.tasks, t.projects, ("status",)), task_status_names(t.tasks))


STATUS_COUNTS_PER_PROJECT_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {SQL_STATUS_NAMES}
SELECT CAST(c.project AS VARCHAR) AS project_original_id, n.status_name, CAST(count(*) AS BIGINT) AS task_count
FROM current_tasks c LEFT JOIN status_names n ON n.project = c.project AND n.status = c.status
GROUP BY ALL
"""


def created_completed_per_project(spark: SparkSession, source_dir: str,
                                  start=DEFAULT_PERIOD_START, end=DEFAULT_PERIOD_END) -> DataFrame:
    """Per project (every listed project, zero-filled), current tasks created and finished in the period."""
    start, end = check_period(start, end)
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("finished_at",))
    counts = cur.groupBy("project").agg(
        F.count_if(_in_period("created_at", start, end)).alias("created_task_count"),
        F.count_if(_in_period("finished_at", start, end)).alias("completed_task_count"))
    projects = t.projects.select(F.col("id").alias("project")).distinct()
    return (projects.join(counts, "project", "left")
            .select(id_text("project").alias("project_original_id"),
                    F.coalesce("created_task_count", F.lit(0)).cast("long").alias("created_task_count"),
                    F.coalesce("completed_task_count", F.lit(0)).cast("long").alias("completed_task_count")))


CREATED_COMPLETED_PER_PROJECT_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}
SELECT CAST(p.id AS VARCHAR) AS project_original_id,
  CAST(count(c.id) FILTER (WHERE c.created_day BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') AS BIGINT)
    AS created_task_count,
  CAST(count(c.id) FILTER (WHERE {sql_day('c.finished_date')} BETWEEN DATE '2026-01-01' AND DATE '2026-06-30')
    AS BIGINT) AS completed_task_count
FROM (SELECT DISTINCT id FROM tracker_projects) p LEFT JOIN current_tasks c ON c.project = p.id
GROUP BY p.id
"""


def _completion_time(cur: DataFrame, key: str) -> DataFrame:
    done = cur.where(F.col("finished_at").isNotNull())
    sums = done.groupBy(key).agg(F.sum(_duration_days()).alias("_days"), F.count(F.lit(1)).alias("_n"))
    return sums.select(key, rounded_ratio("_days", "_n").alias("avg_days"),
                       rounded_ratio("_days", "_n", divisor=3).alias("average_time"))


def completion_time_per_user(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per tracker assignee, mean days from creation to finish of finished current tasks.

    ``average_time`` is the dashboard's figure, a third of the mean. Negative
    durations are kept.
    """
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("assigned_to", "finished_at")).where(F.col("assigned_to").isNotNull())
    out = _completion_time(cur, "assigned_to")
    return out.select(id_text("assigned_to").alias("assignee_original_id"), "avg_days", "average_time")


COMPLETION_TIME_PER_USER_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
durations AS (
  SELECT assigned_to, {sql_day('finished_date')} - created_day AS days
  FROM current_tasks WHERE assigned_to IS NOT NULL AND {sql_day('finished_date')} IS NOT NULL
),
sums AS (SELECT assigned_to, CAST(sum(days) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS n FROM durations GROUP BY 1)
SELECT CAST(assigned_to AS VARCHAR) AS assignee_original_id,
       {sql_round2('s', 'n')} AS avg_days, {sql_round2('s', '(3 * n)')} AS average_time
FROM sums
"""


def completion_time_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project, mean days from creation to finish of its finished current tasks."""
    t = open_tables(spark, source_dir)
    out = _completion_time(current_tasks(t.tasks, t.projects, ("finished_at",)), "project")
    return out.select(id_text("project").alias("project_original_id"), "avg_days", "average_time")


COMPLETION_TIME_PER_PROJECT_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
durations AS (
  SELECT project, {sql_day('finished_date')} - created_day AS days
  FROM current_tasks WHERE {sql_day('finished_date')} IS NOT NULL
),
sums AS (SELECT project, CAST(sum(days) AS BIGINT) AS s, CAST(count(*) AS BIGINT) AS n FROM durations GROUP BY 1)
SELECT CAST(project AS VARCHAR) AS project_original_id,
       {sql_round2('s', 'n')} AS avg_days, {sql_round2('s', '(3 * n)')} AS average_time
FROM sums
"""


def tag_counts_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project and tag name (exact), current tasks carrying the tag, each once."""
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("tag_names",))
    tagged = cur.select("project", F.explode(F.array_distinct("tag_names")).alias("tag_name"))
    return (tagged.groupBy("project", "tag_name").agg(F.count(F.lit(1)).alias("task_count"))
            .select(id_text("project").alias("project_original_id"), "tag_name", "task_count"))


TAG_COUNTS_PER_PROJECT_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
pairs AS (
  SELECT DISTINCT c.id, c.project, tag[1] AS tag_name
  FROM current_tasks c, unnest(c.tags) AS u(tag)
  WHERE len(tag) > 0 AND tag[1] IS NOT NULL
)
SELECT CAST(project AS VARCHAR) AS project_original_id, tag_name, CAST(count(*) AS BIGINT) AS task_count
FROM pairs GROUP BY ALL
"""


def member_names(projects: DataFrame) -> DataFrame:
    """``(member_id, user_name)``: a tracker user's name in the newest snapshot listing them.

    Within that snapshot the latest-fetched project row names them.
    """
    members = projects.select("snapshot_id", "fetched_at", F.explode("members").alias("m"))
    return (members.where(F.col("m.id").isNotNull())
            .groupBy(F.col("m.id").alias("member_id"))
            .agg(F.max(F.struct("snapshot_id", "fetched_at", F.col("m.full_name").alias("n")))
                 .getField("n").alias("user_name")))


def assignee_counts_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project and assignee, current tasks; unassigned tasks form one group."""
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("assigned_to",))
    counts = cur.groupBy("project", "assigned_to").agg(F.count(F.lit(1)).alias("total_cards"))
    names = member_names(t.projects)
    return (counts.join(names, F.col("assigned_to") == F.col("member_id"), "left")
            .select(id_text("project").alias("project_original_id"), id_text("assigned_to").alias("user_id"),
                    "user_name", "total_cards"))


ASSIGNEE_COUNTS_PER_PROJECT_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
members AS (
  SELECT m.id AS member_id, m.full_name, p.snapshot_id, p.fetched_at
  FROM tracker_projects p, unnest(p.members) AS u(m)
  WHERE m.id IS NOT NULL
),
names AS (
  SELECT member_id, full_name AS user_name FROM members
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY snapshot_id DESC, fetched_at DESC, full_name DESC) = 1
)
SELECT CAST(c.project AS VARCHAR) AS project_original_id, CAST(c.assigned_to AS VARCHAR) AS user_id,
       n.user_name, CAST(count(*) AS BIGINT) AS total_cards
FROM current_tasks c LEFT JOIN names n ON n.member_id = c.assigned_to
GROUP BY ALL
"""


def reworks_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per listed project (zero-filled), current tasks finished once but not now.

    Counts tasks, not reopenings: done, open, done again is no rework. A finish
    date that is no date means unfinished.
    """
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, (), with_rework=True, finished=tracker_date)
    counts = cur.groupBy("project").agg(F.count_if("is_rework").alias("total"))
    projects = t.projects.select(F.col("id").alias("project")).distinct()
    return (projects.join(counts, "project", "left")
            .select(id_text("project").alias("project_original_id"),
                    F.coalesce("total", F.lit(0)).cast("long").alias("total")))


REWORKS_PER_PROJECT_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
reworked AS (
  SELECT c.id, c.project FROM current_tasks c
  WHERE {sql_day('c.finished_date')} IS NULL
    AND EXISTS (SELECT 1 FROM tracker_tasks e WHERE e.id = c.id AND {sql_day('e.finished_date')} IS NOT NULL
                AND (e.snapshot_id, e.fetched_at, e.modified_date) < (c.snapshot_id, c.fetched_at, c.modified_date))
)
SELECT CAST(p.id AS VARCHAR) AS project_original_id, CAST(count(r.id) AS BIGINT) AS total
FROM (SELECT DISTINCT id FROM tracker_projects) p LEFT JOIN reworked r ON r.project = p.id
GROUP BY p.id
"""


def user_task_assignments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every dashboard user linked to their current tasks; users without any get one null row."""
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("assigned_to",)).where(F.col("assigned_to").isNotNull())
    users = dashboard_tracker_ids(t.app_users, t.app_accounts)
    # An inner join lets adaptive execution split the tasks of a busy assignee; users without tasks follow.
    linked = users.join(cur, F.col("tracker_id") == F.col("assigned_to")).select(
        "user_id", id_text("id").alias("task_original_id"), id_text("project").alias("project_original_id"))
    assignees = cur.select(F.col("assigned_to").alias("tracker_id")).distinct()
    without = users.join(assignees, "tracker_id", "left_anti").select(
        "user_id", F.lit(None).cast("string").alias("task_original_id"), F.lit(None).cast("string").alias("project_original_id"))
    return linked.unionByName(without)


USER_TASK_ASSIGNMENTS_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {SQL_TRACKER_IDS}
SELECT u.user_id, CAST(c.id AS VARCHAR) AS task_original_id, CAST(c.project AS VARCHAR) AS project_original_id
FROM tracker_ids u LEFT JOIN current_tasks c ON c.assigned_to = u.tracker_id
"""


# ---------------------------------------------------------------- every stored version

def task_versions(tasks: DataFrame, projects: DataFrame, fields=("assigned_to",)) -> DataFrame:
    """One row per task and snapshot: the fact rows of an all-versions report.

    The newest fetch of each (task, snapshot) is kept if its creation day is
    valid and its project is listed in that snapshot.
    """
    staged = tasks.select("id", "snapshot_id", "fetched_at", "modified_date",
                          F.struct(*TASK_TIE_BREAK).alias("_tie"), "project",
                          tracker_date("created_date").alias("created_at"), *fields)
    latest = latest_per_key(staged, ["id", "snapshot_id"], ("fetched_at", "modified_date", "_tie"),
                            ("project", "created_at", *fields)).drop("_tie")
    return in_listed_project(latest.where(F.col("created_at").isNotNull()), projects)


def tasks_per_user_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tasks per user counting every stored snapshot version, deleted tasks included."""
    t = open_tables(spark, source_dir)
    versions = task_versions(t.tasks, t.projects)
    per_assignee = versions.groupBy("assigned_to").agg(F.count(F.lit(1)).alias("total_task_count"))
    users = dashboard_tracker_ids(t.app_users, t.app_accounts)
    return per_user(users, per_assignee, ["total_task_count"]).select("user_id", "total_task_count")


SQL_TASK_VERSIONS = f"""
task_versions AS (
  SELECT v.* FROM (
    SELECT * FROM tracker_tasks
    QUALIFY row_number() OVER (PARTITION BY id, snapshot_id ORDER BY fetched_at DESC, modified_date DESC,
                                                                  {sql_tie_break('tracker_tasks')}) = 1
  ) v
  WHERE {sql_day('v.created_date')} IS NOT NULL
    AND EXISTS (SELECT 1 FROM tracker_projects p WHERE p.id = v.project AND p.snapshot_id = v.snapshot_id)
)"""

TASKS_PER_USER_ALL_VERSIONS_SQL = f"""
WITH {SQL_TASK_VERSIONS}, {SQL_TRACKER_IDS}
SELECT u.user_id,
  CAST((SELECT count(*) FROM task_versions v WHERE v.assigned_to = u.tracker_id) AS BIGINT) AS total_task_count
FROM tracker_ids u
"""


def status_counts_per_snapshot(tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """(project, snapshot_id, status_name, task_count): task versions of each snapshot.

    Each version takes the status name of its own snapshot: the latest fetch
    in that snapshot naming the (project, status).
    """
    versions = task_versions(tasks, projects, ("status",))
    named_rows = tasks.where(F.col("status_extra_info.name").isNotNull())
    names = (named_rows.groupBy("project", "status", "snapshot_id")
             .agg(F.max(F.struct("fetched_at", F.col("status_extra_info.name").alias("n")))
                  .getField("n").alias("status_name")))
    counts = versions.groupBy("project", "status", "snapshot_id").agg(F.count(F.lit(1)).alias("n"))
    return (counts.join(names, ["project", "status", "snapshot_id"], "left")
            .groupBy("project", "snapshot_id", "status_name").agg(F.sum("n").alias("task_count")))


def status_counts_all_versions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project and status name, task versions across all snapshots, each named as in its own snapshot."""
    t = open_tables(spark, source_dir)
    return (status_counts_per_snapshot(t.tasks, t.projects)
            .groupBy("project", "status_name").agg(F.sum("task_count").alias("task_count"))
            .select(id_text("project").alias("project_original_id"), "status_name", "task_count"))


STATUS_COUNTS_ALL_VERSIONS_SQL = f"""
WITH {SQL_TASK_VERSIONS},
snapshot_names AS (
  SELECT project, status, snapshot_id, status_extra_info.name AS status_name
  FROM tracker_tasks WHERE status_extra_info.name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project, status, snapshot_id
                             ORDER BY fetched_at DESC, status_extra_info.name DESC) = 1
)
SELECT CAST(v.project AS VARCHAR) AS project_original_id, n.status_name, CAST(count(*) AS BIGINT) AS task_count
FROM task_versions v
LEFT JOIN snapshot_names n ON n.project = v.project AND n.status = v.status AND n.snapshot_id = v.snapshot_id
GROUP BY ALL
"""


# ---------------------------------------------------------------- approximate figures

def approx_active_assignees_per_project(spark: SparkSession, source_dir: str,
                                        relative_error: float = 0.01) -> DataFrame:
    """Per project, an estimate of the distinct assignees of its current tasks.

    A HyperLogLog++ sketch per project: mergeable map-side, so a project
    holding a large share of all tasks costs one small sketch per partition.
    """
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("assigned_to",))
    return (cur.groupBy("project")
            .agg(F.approx_count_distinct("assigned_to", rsd=relative_error).cast("long").alias("assignee_estimate"))
            .select(id_text("project").alias("project_original_id"), "assignee_estimate"))


def approx_completion_days_median_per_project(spark: SparkSession, source_dir: str,
                                              accuracy: int = 10000) -> DataFrame:
    """Per project, an approximate median of finished-minus-created days, and the exact count.

    A mergeable quantile sketch per project; its rank error is at most
    ``n / accuracy``.
    """
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("finished_at",)).where(F.col("finished_at").isNotNull())
    return (cur.groupBy("project")
            .agg(F.percentile_approx(_duration_days(), 0.5, accuracy).cast("long").alias("median_days"),
                 F.count(F.lit(1)).alias("completed_count"))
            .select(id_text("project").alias("project_original_id"), "median_days", "completed_count"))


# ---------------------------------------------------------------- risk view

def overdue_tasks_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project, current unfinished tasks whose due day has passed, and the worst delay.

    "Today" is the date of the project's newest snapshot; a task is overdue
    when its due day is before it and it has no finish date. Projects without
    overdue tasks have no row.
    """
    from sprintlake.operators.snapshots import project_last_snapshot, snapshot_dates

    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("due_at", "finished_date"))
    as_of = (project_last_snapshot(t.projects)
             .join(F.broadcast(snapshot_dates(t.projects)), F.col("last_snapshot_id") == F.col("snapshot_id"))
             .select(F.col("last_project").alias("project"), F.col("snapshot_date").alias("as_of")))
    late = (cur.where(F.col("finished_date").isNull() & F.col("due_at").isNotNull())
            .join(as_of, "project", "inner").where(F.col("due_at") < F.col("as_of")))
    return (late.groupBy("project")
            .agg(F.count(F.lit(1)).alias("overdue_count"),
                 F.max(F.datediff("as_of", "due_at")).cast("long").alias("max_days_overdue"))
            .select(id_text("project").alias("project_original_id"), "overdue_count", "max_days_overdue"))


OVERDUE_TASKS_PER_PROJECT_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
as_of AS (
  SELECT p.id AS project,
    (SELECT CAST(min(q.fetched_at) AS DATE) FROM tracker_projects q WHERE q.snapshot_id = max(p.snapshot_id)) AS d
  FROM tracker_projects p GROUP BY p.id
)
SELECT CAST(c.project AS VARCHAR) AS project_original_id, CAST(count(*) AS BIGINT) AS overdue_count,
       CAST(max(a.d - {sql_day('c.due_date')}) AS BIGINT) AS max_days_overdue
FROM current_tasks c JOIN as_of a ON a.project = c.project
WHERE c.finished_date IS NULL AND {sql_day('c.due_date')} < a.d
GROUP BY c.project
"""


# ---------------------------------------------------------------- flow

def time_in_status_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project and status name, the days tasks spent in the status between snapshots.

    Each stored version of a task (one per snapshot, as in the all-versions
    reports) holds its status until the task's next version: the span is the
    difference of the two snapshot dates and counts for the project and
    status name of the earlier version. A task's newest version has no span
    yet. The window is partitioned by task, so it holds one task's versions.
    """
    from pyspark.sql import Window

    from sprintlake.operators.snapshots import snapshot_dates

    t = open_tables(spark, source_dir)
    versions = task_versions(t.tasks, t.projects, ("status",))
    named_rows = t.tasks.where(F.col("status_extra_info.name").isNotNull())
    names = (named_rows.groupBy("project", "status", "snapshot_id")
             .agg(F.max(F.struct("fetched_at", F.col("status_extra_info.name").alias("n")))
                  .getField("n").alias("status_name")))
    dates = F.broadcast(snapshot_dates(t.projects))
    w = Window.partitionBy("id").orderBy("snapshot_id")
    spans = (versions.join(names, ["project", "status", "snapshot_id"], "left")
             .withColumn("next_snapshot_id", F.lead("snapshot_id").over(w))
             .where(F.col("next_snapshot_id").isNotNull())
             .join(dates, "snapshot_id")
             .join(dates.select(F.col("snapshot_id").alias("next_snapshot_id"),
                                F.col("snapshot_date").alias("next_date")), "next_snapshot_id")
             .withColumn("days", F.datediff("next_date", "snapshot_date")))
    return (spans.groupBy("project", "status_name")
            .agg(F.count(F.lit(1)).alias("spans"), F.sum("days").cast("long").alias("total_days"))
            .select(id_text("project").alias("project_original_id"), "status_name", "spans", "total_days",
                    rounded_ratio("total_days", "spans").alias("avg_days")))


TIME_IN_STATUS_PER_PROJECT_SQL = f"""
WITH {SQL_TASK_VERSIONS},
snapshot_names AS (
  SELECT project, status, snapshot_id, status_extra_info.name AS status_name
  FROM tracker_tasks WHERE status_extra_info.name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project, status, snapshot_id
                             ORDER BY fetched_at DESC, status_extra_info.name DESC) = 1
),
dates AS (SELECT snapshot_id, CAST(min(fetched_at) AS DATE) AS d FROM tracker_projects GROUP BY 1),
ordered AS (
  SELECT v.project, v.snapshot_id, n.status_name,
    lead(v.snapshot_id) OVER (PARTITION BY v.id ORDER BY v.snapshot_id) AS next_snapshot_id
  FROM task_versions v
  LEFT JOIN snapshot_names n ON n.project = v.project AND n.status = v.status AND n.snapshot_id = v.snapshot_id
),
spans AS (
  SELECT o.project, o.status_name, a.d, b.d AS next_d
  FROM ordered o JOIN dates a ON a.snapshot_id = o.snapshot_id JOIN dates b ON b.snapshot_id = o.next_snapshot_id
)
SELECT CAST(project AS VARCHAR) AS project_original_id, status_name, CAST(count(*) AS BIGINT) AS spans,
  CAST(sum(next_d - d) AS BIGINT) AS total_days,
  {sql_round2('CAST(sum(next_d - d) AS BIGINT)', 'CAST(count(*) AS BIGINT)')} AS avg_days
FROM spans WHERE next_d IS NOT NULL
GROUP BY ALL
"""
