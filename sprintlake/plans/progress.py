"""Planning reports: the state of epics, a flat task list, the calendar's workload and completion forecasts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.dates import calendar, week_start
from sprintlake.functions.ids import id_text
from sprintlake.operators.current import current_tasks, member_entries_of, task_status_names
from sprintlake.operators.snapshots import in_project_last_snapshot, project_last_snapshot, snapshot_dates
from sprintlake.plans.common import SQL_STATUS_NAMES, open_tables, sql_current, sql_day
from sprintlake.schemas import DEFAULT_EPIC_ID, DEFAULT_EPIC_NAME
from sprintlake.session import warehouse_dir
from sprintlake.sources.warehouse import WarehouseStore


def epic_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per epic, its stories and current tasks and how many of them are done.

    Stories and epics are those in their project's newest snapshot. Work
    whose epic is not listed there counts for the project's default epic.
    """
    t = open_tables(spark, source_dir)
    epics = (in_project_last_snapshot(t.epics.select("id", "project", "snapshot_id", "fetched_at", "subject"), t.projects)
             .groupBy("project", id_text("id").alias("epic"))
             .agg(F.max(F.struct("fetched_at", "subject")).getField("subject").alias("epic_name")))
    stories = (in_project_last_snapshot(t.stories, t.projects).groupBy("project", F.col("id").alias("user_story"))
               .agg(F.max(F.struct("fetched_at", "epic", "is_closed", "subject")).alias("s"))
               .select("project", "user_story", id_text("s.epic").alias("epic"), F.col("s.is_closed").alias("is_closed")))
    known = epics.select("project", "epic", F.lit(True).alias("is_known"))
    stories = stories.join(known, ["project", "epic"], "left").select(
        "project", "user_story", "is_closed", F.when(F.col("is_known"), F.col("epic")).otherwise(DEFAULT_EPIC_ID).alias("epic"))
    # Tasks are counted per story before they meet the stories.
    tasks = (current_tasks(t.tasks, t.projects, ("user_story", "finished_at")).groupBy("project", "user_story")
             .agg(F.count(F.lit(1)).alias("tasks"), F.count("finished_at").alias("finished")))
    per_task = tasks.join(stories, ["project", "user_story"], "left").select(
        "project", F.coalesce("epic", F.lit(DEFAULT_EPIC_ID)).alias("epic"), F.lit(0).alias("stories"),
        F.lit(0).alias("closed"), "tasks", "finished")
    per_story = stories.select("project", "epic", F.lit(1).alias("stories"),
                               F.coalesce(F.col("is_closed").cast("int"), F.lit(0)).alias("closed"),
                               F.lit(0).alias("tasks"), F.lit(0).alias("finished"))
    counts = ("stories", "closed", "tasks", "finished")
    work = per_task.unionByName(per_story).groupBy("project", "epic").agg(*[F.sum(c).alias(c) for c in counts])
    defaults = t.projects.select(F.col("id").alias("project"), F.lit(DEFAULT_EPIC_ID).alias("epic"),
                                 F.lit(DEFAULT_EPIC_NAME).alias("epic_name")).distinct()
    names = ("story_count", "closed_story_count", "task_count", "finished_task_count")
    return (epics.unionByName(defaults).join(work, ["project", "epic"], "left")
            .select(id_text("project").alias("project_original_id"), F.col("epic").alias("epic_original_id"), "epic_name",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(n) for c, n in zip(counts, names, strict=True)]))


_SQL_LISTED_STORIES = """
last_snapshots AS (SELECT id AS project, max(snapshot_id) AS snapshot_id FROM tracker_projects GROUP BY id),
epics AS (
  SELECT e.project, e.id, max_by(e.subject, (e.fetched_at, e.subject)) AS epic_name
  FROM tracker_epics e JOIN last_snapshots l ON l.project = e.project AND l.snapshot_id = e.snapshot_id
  GROUP BY e.project, e.id
),
stories AS (
  SELECT s.project, s.id, s.is_closed,
         CASE WHEN EXISTS (SELECT 1 FROM epics e WHERE e.project = s.project AND e.id = s.epic) THEN s.epic ELSE 0 END AS epic
  FROM tracker_stories s JOIN last_snapshots l ON l.project = s.project AND l.snapshot_id = s.snapshot_id
  QUALIFY row_number() OVER (PARTITION BY s.project, s.id ORDER BY s.fetched_at DESC, s.epic DESC NULLS LAST,
                             s.is_closed DESC NULLS LAST, s.subject DESC NULLS LAST) = 1
)"""

EPIC_PROGRESS_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {_SQL_LISTED_STORIES},
listed AS (SELECT project, id, epic_name FROM epics
           UNION ALL SELECT DISTINCT id, 0, 'epicless' FROM tracker_projects),
tasks AS (SELECT c.project, coalesce(s.epic, 0) AS epic, {sql_day('c.finished_date')} AS finished
          FROM current_tasks c LEFT JOIN stories s ON s.project = c.project AND s.id = c.user_story)
SELECT CAST(l.project AS VARCHAR) AS project_original_id, CAST(l.id AS VARCHAR) AS epic_original_id, l.epic_name,
  (SELECT count(*) FROM stories s WHERE s.project = l.project AND s.epic = l.id) AS story_count,
  (SELECT count(*) FROM stories s WHERE s.project = l.project AND s.epic = l.id AND s.is_closed) AS closed_story_count,
  (SELECT count(*) FROM tasks k WHERE k.project = l.project AND k.epic = l.id) AS task_count,
  (SELECT count(k.finished) FROM tasks k WHERE k.project = l.project AND k.epic = l.id) AS finished_task_count
FROM listed l
"""


def _newest_name(rows: DataFrame, keys: Sequence[str], name: str, *more: str) -> DataFrame:
    """The keys with the name, and more columns, of their newest row that has one."""
    newest = F.max(F.struct("snapshot_id", "fetched_at", name, *more)).alias("_row")
    return rows.where(F.col(name).isNotNull()).groupBy(*keys).agg(newest).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in (name, *more)])


def task_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every current task with names in place of ids, for spreadsheets.

    A name is the newest one known, also if its owner has left the tracker.
    Tasks without a known story have neither story nor epic name.
    """
    t = open_tables(spark, source_dir)
    tasks = current_tasks(t.tasks, t.projects, ("subject", "user_story", "status", "assigned_to", "finished_at", "due_at"))
    blank = F.trim(F.coalesce("name", F.lit(""))) == ""
    projects = _newest_name(
        t.projects.select(F.col("id").alias("project"), "snapshot_id", "fetched_at",
                          F.when(blank, F.col("description")).otherwise(F.col("name")).alias("project_name")),
        ["project"], "project_name")
    members = _newest_name(member_entries_of(t.projects).withColumnRenamed("member_id", "assigned_to"),
                           ["assigned_to"], "full_name")
    epics = _newest_name(t.epics.select("project", F.col("id").alias("epic"), "snapshot_id", "fetched_at",
                                        F.col("subject").alias("epic_name")), ["project", "epic"], "epic_name")
    stories = _newest_name(t.stories.select("project", F.col("id").alias("user_story"), "snapshot_id", "fetched_at",
                                            F.col("subject").alias("story_name"), "epic"),
                           ["project", "user_story"], "story_name", "epic")
    stories = stories.join(epics, ["project", "epic"], "left").select(
        "project", "user_story", "story_name", F.coalesce("epic_name", F.lit(DEFAULT_EPIC_NAME)).alias("epic_name"))
    named = (tasks.join(projects, "project", "left").join(task_status_names(t.tasks), ["project", "status"], "left")
             .join(members, "assigned_to", "left").join(stories, ["project", "user_story"], "left"))
    return named.select(
        id_text("id").alias("task_original_id"), F.col("subject").alias("task_name"),
        id_text("project").alias("project_original_id"), "project_name", "epic_name",
        id_text("user_story").alias("story_original_id"), "story_name", "status_name",
        id_text("assigned_to").alias("assignee_original_id"), F.col("full_name").alias("assignee_name"),
        "created_at", F.col("finished_at").alias("completed_at"), F.col("due_at").alias("due_date"))


TASK_REPORT_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')}, {SQL_STATUS_NAMES},
project_names AS (
  SELECT id, CASE WHEN trim(coalesce(name, '')) = '' THEN description ELSE name END AS project_name
  FROM tracker_projects WHERE project_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, fetched_at DESC, project_name DESC) = 1
),
member_names AS (
  SELECT m.id, m.full_name FROM tracker_projects p, unnest(p.members) AS u(m) WHERE m.full_name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY m.id ORDER BY p.snapshot_id DESC, p.fetched_at DESC, m.full_name DESC) = 1
),
epic_names AS (
  SELECT project, id, subject FROM tracker_epics WHERE subject IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project, id ORDER BY snapshot_id DESC, fetched_at DESC, subject DESC) = 1
),
story_names AS (
  SELECT project, id, subject, epic FROM tracker_stories WHERE subject IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project, id
                             ORDER BY snapshot_id DESC, fetched_at DESC, subject DESC, epic DESC NULLS LAST) = 1
)
SELECT CAST(c.id AS VARCHAR) AS task_original_id, c.subject AS task_name, CAST(c.project AS VARCHAR) AS project_original_id,
  p.project_name, CASE WHEN s.id IS NOT NULL THEN coalesce(e.subject, 'epicless') END AS epic_name,
  CAST(c.user_story AS VARCHAR) AS story_original_id, s.subject AS story_name, n.status_name,
  CAST(c.assigned_to AS VARCHAR) AS assignee_original_id, m.full_name AS assignee_name,
  c.created_day AS created_at, {sql_day('c.finished_date')} AS completed_at, {sql_day('c.due_date')} AS due_date
FROM current_tasks c
LEFT JOIN project_names p ON p.id = c.project
LEFT JOIN status_names n ON n.project = c.project AND n.status = c.status
LEFT JOIN member_names m ON m.id = c.assigned_to
LEFT JOIN story_names s ON s.project = c.project AND s.id = c.user_story
LEFT JOIN epic_names e ON e.project = s.project AND e.id = s.epic
"""


def calendar_workload(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The stored calendar, with the current tasks created, finished and due on each day."""
    t = open_tables(spark, source_dir)
    store = WarehouseStore(spark, warehouse or warehouse_dir(spark, source_dir, "calendar"))
    days = calendar(spark)
    if not store.exists("dates/_SUCCESS"):
        store.replace(days, "dates")
    events = current_tasks(t.tasks, t.projects, ("finished_at", "due_at")).select(
        F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), F.col(day).alias("date_date")) for kind, day in
                            (("created", "created_at"), ("completed", "finished_at"), ("due", "due_at"))])).alias("e"))
    kinds = ("created", "completed", "due")
    counts = (events.select("e.*").where(F.col("date_date").isNotNull()).groupBy("date_date")
              .agg(*[F.count_if(F.col("kind") == kind).alias(f"{kind}_count") for kind in kinds]))
    return (store.read("dates", days.schema).join(counts, "date_date", "left")
            .select(*days.columns, *[F.coalesce(f"{kind}_count", F.lit(0)).cast("long").alias(f"{kind}_count") for kind in kinds]))


CALENDAR_WORKLOAD_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
days AS (SELECT CAST(unnest(generate_series(DATE '2020-01-01', DATE '2099-12-31', INTERVAL 1 DAY)) AS DATE) AS d),
created AS (SELECT created_day AS d, count(*) AS n FROM current_tasks GROUP BY 1),
completed AS (SELECT {sql_day('finished_date')} AS d, count(*) AS n FROM current_tasks GROUP BY 1),
due AS (SELECT {sql_day('due_date')} AS d, count(*) AS n FROM current_tasks GROUP BY 1)
SELECT d - DATE '2019-12-31' AS date_id, d AS date_date, month(d) AS month, year(d) AS year, quarter(d) AS quarter,
  isodow(d) AS day_of_week, day(d) AS day_of_month, dayofyear(d) AS day_of_year, isodow(d) >= 6 AS is_weekend,
  coalesce(created.n, 0) AS created_count, coalesce(completed.n, 0) AS completed_count, coalesce(due.n, 0) AS due_count
FROM days LEFT JOIN created USING (d) LEFT JOIN completed USING (d) LEFT JOIN due USING (d)
"""


def weeks_needed(open_tasks: int, weekly: Sequence[int], chance: float) -> int | None:
    """The fewest weeks that finish the open tasks with at least the given chance; None if no week ever will.

    Every week finishes as many tasks as one of ``weekly``, drawn evenly. The
    chances of each total below ``open_tasks`` are worked out for 1, 2, 4, ...
    weeks, then joined to the longest time in which the work is still too
    likely to be unfinished.
    """
    if open_tasks == 0:
        return 0
    finished = np.asarray(weekly, np.int64)
    if not finished.any():
        return None

    def together(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        size = 2 * open_tasks
        return np.fft.irfft(np.fft.rfft(a, size) * np.fft.rfft(b, size), size)[:open_tasks]

    spans = [np.bincount(finished[finished < open_tasks], minlength=open_tasks) / len(finished)]
    while spans[-1].sum() > 1 - chance:
        spans.append(together(spans[-1], spans[-1]))
    weeks, unfinished = 0, None
    for power in reversed(range(len(spans) - 1)):
        longer = spans[power] if unfinished is None else together(unfinished, spans[power])
        if longer.sum() > 1 - chance:
            weeks, unfinished = weeks + 2**power, longer
    return weeks + 1


def completion_forecast_per_project(spark: SparkSession, source_dir: str) -> DataFrame:
    """Weeks until each project's open tasks are finished, at even odds and at 85%.

    Coming weeks are taken to go like the project's past ones: whole weeks
    (Monday to Sunday) from its first finished task up to its newest snapshot.
    """
    t = open_tables(spark, source_dir)
    last = (project_last_snapshot(t.projects).withColumnRenamed("last_snapshot_id", "snapshot_id")
            .join(F.broadcast(snapshot_dates(t.projects)), "snapshot_id")
            .select(F.col("last_project").alias("project"), F.date_sub(week_start("snapshot_date"), 7).alias("last_week")))
    per_week = (current_tasks(t.tasks, t.projects, ("finished_at",))
                .groupBy("project", week_start("finished_at").alias("week")).agg(F.count(F.lit(1)).alias("n")))
    # One entry per week at most, however many tasks a project has.
    pace = (per_week.join(last, "project").groupBy("project", "last_week").agg(
        F.coalesce(F.sum(F.when(F.col("week").isNull(), F.col("n"))), F.lit(0)).alias("open_tasks"),
        F.min("week").alias("first_week"),
        F.collect_list(F.when(F.col("week") <= F.col("last_week"), F.col("n"))).alias("busy")))
    weeks = F.greatest(F.floor(F.datediff("last_week", "first_week") / 7) + 1, F.lit(0))
    idle = F.coalesce(weeks - F.size("busy"), F.lit(0)).cast("int")
    weekly = F.concat("busy", F.array_repeat(F.lit(0).cast("long"), idle))

    def forecast(chance: float):
        @F.pandas_udf("long")
        def needed(open_tasks: pd.Series, weekly: pd.Series) -> pd.Series:
            return pd.Series([weeks_needed(o, w, chance) for o, w in zip(open_tasks, weekly, strict=True)], dtype="Int64")

        return needed("open_tasks", "weekly")

    return pace.withColumn("weekly", weekly).select(
        id_text("project").alias("project_original_id"), "open_tasks",
        forecast(0.5).alias("weeks_p50"), forecast(0.85).alias("weeks_p85"))
