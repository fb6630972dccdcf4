"""Dashboard rows per user and per project, administrator totals, trends and exports.

Every figure of a row is aggregated per key first (assignee, project) and the
pre-aggregated frames are joined on that key, so no join ever carries task rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.dates import week_start
from sprintlake.functions.ids import id_text
from sprintlake.functions.numbers import rounded_ratio
from sprintlake.operators.current import current_issues, current_tasks, dashboard_tracker_ids, per_user
from sprintlake.plans.access import role_names_per_user
from sprintlake.plans.common import (
    DEFAULT_PERIOD_END, DEFAULT_PERIOD_START, SQL_TRACKER_IDS, check_period, open_tables, sql_current,
    sql_day, sql_round2,
)
from sprintlake.plans.task_metrics import status_counts_per_project


def _task_aggregates(start, end, with_projects: bool = False):
    in_created = F.col("created_at").between(F.lit(start), F.lit(end))
    in_finished = F.col("finished_at").between(F.lit(start), F.lit(end))
    finished = F.col("finished_at").isNotNull()
    aggs = [F.count(F.lit(1)).alias("total_task_count"),
            F.count_if(in_created).alias("created_task_count"),
            F.count_if(in_finished).alias("completed_task_count"),
            F.sum(F.when(finished, F.datediff("finished_at", "created_at"))).alias("_days"),
            F.count_if(finished).alias("_done")]
    if with_projects:
        aggs.insert(1, F.count_distinct("project").alias("total_project_count"))
    return aggs


def user_dashboard(spark: SparkSession, source_dir: str,
                   start=DEFAULT_PERIOD_START, end=DEFAULT_PERIOD_END) -> DataFrame:
    """One row per dashboard user: tasks, projects, created and finished in the period,
    mean completion days and role names."""
    start, end = check_period(start, end)
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("assigned_to", "finished_at"))
    per_assignee = cur.groupBy("assigned_to").agg(*_task_aggregates(start, end, with_projects=True))
    users = dashboard_tracker_ids(t.app_users, t.app_accounts)
    counts = ["total_task_count", "total_project_count", "created_task_count", "completed_task_count"]
    rows = per_user(users, per_assignee, counts).withColumn("avg_days", rounded_ratio("_days", "_done"))
    roles = role_names_per_user(t.app_users, t.app_user_roles, t.app_roles)
    return rows.join(roles, "user_id", "left").select("user_id", *counts, "avg_days", "role_names")


USER_DASHBOARD_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {SQL_TRACKER_IDS},
per_user AS (
  SELECT u.user_id, count(c.id) AS n, count(DISTINCT c.project) AS np,
    count(c.id) FILTER (WHERE c.created_day BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') AS nc,
    count(c.id) FILTER (WHERE {sql_day('c.finished_date')} BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') AS nf,
    CAST(sum({sql_day('c.finished_date')} - c.created_day) AS BIGINT) AS s,
    CAST(count({sql_day('c.finished_date')}) AS BIGINT) AS d
  FROM tracker_ids u LEFT JOIN current_tasks c ON c.assigned_to = u.tracker_id
  GROUP BY u.user_id
)
SELECT p.user_id, CAST(p.n AS BIGINT) AS total_task_count, CAST(p.np AS BIGINT) AS total_project_count,
  CAST(p.nc AS BIGINT) AS created_task_count, CAST(p.nf AS BIGINT) AS completed_task_count,
  {sql_round2('p.s', 'p.d')} AS avg_days,
  coalesce((SELECT list(DISTINCT r.role_name ORDER BY r.role_name) FROM app_user_roles ur
            JOIN app_roles r ON r.role_id = ur.role_id WHERE ur.user_id = p.user_id), []) AS role_names
FROM per_user p
"""


def project_dashboard(spark: SparkSession, source_dir: str,
                      start=DEFAULT_PERIOD_START, end=DEFAULT_PERIOD_END) -> DataFrame:
    """One row per listed project: tasks, issues, created and finished in the period,
    mean completion days and reworks."""
    start, end = check_period(start, end)
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("finished_at",), with_rework=True)
    tasks = cur.groupBy("project").agg(*_task_aggregates(start, end),
                                       F.count_if("is_rework").alias("rework_count"))
    issues = (current_issues(t.issues, t.projects, ()).groupBy("project")
              .agg(F.count(F.lit(1)).alias("issue_count")))
    projects = t.projects.select(F.col("id").alias("project")).distinct()
    rows = projects.join(tasks, "project", "left").join(issues, "project", "left")

    def zero(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return rows.select(id_text("project").alias("project_original_id"),
                       zero("total_task_count").alias("task_count"), zero("issue_count"),
                       zero("created_task_count"), zero("completed_task_count"),
                       rounded_ratio("_days", "_done").alias("avg_days"), zero("rework_count"))


PROJECT_DASHBOARD_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {sql_current('tracker_issues', 'current_issues')},
task_rows AS (
  SELECT c.*, {sql_day('c.finished_date')} AS finished_day,
    c.finished_date IS NULL AND EXISTS (
      SELECT 1 FROM tracker_tasks e WHERE e.id = c.id AND e.finished_date IS NOT NULL
      AND (e.snapshot_id, e.fetched_at, e.modified_date) < (c.snapshot_id, c.fetched_at, c.modified_date)) AS rework
  FROM current_tasks c
),
per_project AS (
  SELECT p.id,
    count(t.id) AS n,
    count(t.id) FILTER (WHERE t.created_day BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') AS nc,
    count(t.id) FILTER (WHERE t.finished_day BETWEEN DATE '2026-01-01' AND DATE '2026-06-30') AS nf,
    CAST(sum(t.finished_day - t.created_day) AS BIGINT) AS s, CAST(count(t.finished_day) AS BIGINT) AS d,
    count(t.id) FILTER (WHERE t.rework) AS nr
  FROM (SELECT DISTINCT id FROM tracker_projects) p LEFT JOIN task_rows t ON t.project = p.id
  GROUP BY p.id
)
SELECT CAST(p.id AS VARCHAR) AS project_original_id, CAST(p.n AS BIGINT) AS task_count,
  CAST((SELECT count(*) FROM current_issues i WHERE i.project = p.id) AS BIGINT) AS issue_count,
  CAST(p.nc AS BIGINT) AS created_task_count, CAST(p.nf AS BIGINT) AS completed_task_count,
  {sql_round2('p.s', 'p.d')} AS avg_days, CAST(p.nr AS BIGINT) AS rework_count
FROM per_project p
"""


def platform_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row: projects in the newest snapshot, current tasks and current issues.

    Three global aggregates, combined by a second global aggregate over their
    three rows rather than by a cross join.
    """
    t = open_tables(spark, source_dir)
    newest = t.projects.agg(F.max("snapshot_id").alias("newest_snapshot"))
    projects = (t.projects.join(F.broadcast(newest), F.col("snapshot_id") == F.col("newest_snapshot"), "left_semi")
                .agg(F.count_distinct("id").alias("n")).select(F.lit("projects").alias("k"), "n"))
    tasks = (current_tasks(t.tasks, t.projects, ()).agg(F.count(F.lit(1)).alias("n"))
             .select(F.lit("tasks").alias("k"), "n"))
    issues = (current_issues(t.issues, t.projects, ()).agg(F.count(F.lit(1)).alias("n"))
              .select(F.lit("issues").alias("k"), "n"))
    parts = projects.unionByName(tasks).unionByName(issues)
    return parts.agg(*[F.coalesce(F.max(F.when(F.col("k") == k, F.col("n"))), F.lit(0)).cast("long").alias(f"total_{k}")
                       for k in ("projects", "tasks", "issues")])


PLATFORM_TOTALS_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {sql_current('tracker_issues', 'current_issues')}
SELECT
  CAST((SELECT count(DISTINCT id) FROM tracker_projects
        WHERE snapshot_id = (SELECT max(snapshot_id) FROM tracker_projects)) AS BIGINT) AS total_projects,
  CAST((SELECT count(*) FROM current_tasks) AS BIGINT) AS total_tasks,
  CAST((SELECT count(*) FROM current_issues) AS BIGINT) AS total_issues
"""


def created_completed_by_week(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weekly trend per project: current tasks created and finished in each ISO week."""
    t = open_tables(spark, source_dir)
    cur = current_tasks(t.tasks, t.projects, ("finished_at",))
    created = cur.select("project", week_start("created_at").alias("week_start"),
                         F.lit(1).alias("c"), F.lit(0).alias("f"))
    finished = (cur.where(F.col("finished_at").isNotNull())
                .select("project", week_start("finished_at").alias("week_start"), F.lit(0).alias("c"),
                        F.lit(1).alias("f")))
    return (created.unionByName(finished).groupBy("project", "week_start")
            .agg(F.sum("c").cast("long").alias("created_count"), F.sum("f").cast("long").alias("completed_count"))
            .select(id_text("project").alias("project_original_id"), "week_start", "created_count",
                    "completed_count"))


CREATED_COMPLETED_BY_WEEK_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
events AS (
  SELECT project, date_trunc('week', created_day) AS w, 1 AS c, 0 AS f FROM current_tasks
  UNION ALL
  SELECT project, date_trunc('week', {sql_day('finished_date')}), 0, 1 FROM current_tasks
  WHERE {sql_day('finished_date')} IS NOT NULL
)
SELECT CAST(project AS VARCHAR) AS project_original_id, CAST(w AS DATE) AS week_start,
       CAST(sum(c) AS BIGINT) AS created_count, CAST(sum(f) AS BIGINT) AS completed_count
FROM events GROUP BY project, w
"""


# The same text both ways. A null name is written as \\N, so that it differs from an empty one.
CSV_FORMAT = {"header": "true", "encoding": "UTF-8", "escape": '"', "nullValue": "\\N", "multiLine": "true",
              "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def export_status_counts_csv(status_counts: DataFrame, path: str) -> None:
    """Write the per-project status breakdown as UTF-8 CSV with a header.

    Fields are quoted where needed; the export replaces an earlier one at
    ``path``. The rows are first aggregated, so the export is small.
    """
    status_counts.write.mode("overwrite").options(**CSV_FORMAT).csv(path)


def read_status_counts_csv(spark: SparkSession, path: str) -> DataFrame:
    """An export's rows, exactly as they were written."""
    schema = "project_original_id string, status_name string, task_count long"
    return spark.read.schema(schema).options(**CSV_FORMAT).csv(path)


def export_metrics_csv(spark: SparkSession, source_dir: str, path: str | None = None) -> DataFrame:
    """Export the per-project status breakdown of current tasks as CSV, and return it.

    The returned frame is read back from the written files, so it shows
    exactly what a download would contain.
    """
    from sprintlake.session import warehouse_dir

    counts = status_counts_per_project(spark, source_dir)
    target = path or f"{warehouse_dir(spark, source_dir, 'exports')}/status_counts_per_project"
    export_status_counts_csv(counts, target)
    return read_status_counts_csv(spark, target)


EXPORT_METRICS_CSV_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
status_names AS (
  SELECT project, status, status_extra_info.name AS status_name
  FROM tracker_tasks WHERE status_extra_info.name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project, status
                             ORDER BY snapshot_id DESC, fetched_at DESC, status_extra_info.name DESC) = 1
)
SELECT CAST(c.project AS VARCHAR) AS project_original_id, n.status_name, CAST(count(*) AS BIGINT) AS task_count
FROM current_tasks c LEFT JOIN status_names n ON n.project = c.project AND n.status = c.status
GROUP BY ALL
"""
