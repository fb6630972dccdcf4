"""How work flows: cycle times from the log of status changes, open work per day, and totals at every level."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sprintlake.functions.ids import id_text
from sprintlake.operators.current import current_tasks
from sprintlake.operators.latest import latest_per_key
from sprintlake.operators.snapshots import in_project_last_snapshot, project_last_snapshot, snapshot_dates
from sprintlake.plans.common import open_tables, sql_current, sql_day
from sprintlake.schemas import DEFAULT_EPIC_ID


def task_cycle_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per task, when work began and ended, the hours it was open in between, and how often it was reopened.

    Work begins with the first change from another status. It has ended if the
    task is closed after its last change, at the moment since which it stayed so.
    """
    columns = ["changed_at", "project", "task", "from_status", "to_status", "to_is_closed"]
    changes = latest_per_key(open_tables(spark, source_dir).task_changes, ["id"], ("snapshot_id", "fetched_at"), columns)
    task = Window.partitionBy("task")
    order = task.orderBy("changed_at", "id")
    at = F.unix_micros("changed_at")
    steps = changes.select("*", F.coalesce("to_is_closed", F.lit(False)).alias("closed"), at.alias("at")).withColumns({
        "was_closed": F.coalesce(F.lag("closed").over(order), F.lit(False)), "until": F.lead("at").over(order)})
    steps = steps.withColumns({
        "started": F.min(F.when(F.col("from_status").isNotNull(), F.col("at"))).over(task),
        "ended": F.max(F.when(F.col("closed") & ~F.col("was_closed"), F.col("at"))).over(task)})
    # Open between this change and the next one, as far as that lies between start and end.
    open_time = F.greatest(F.least("until", "ended") - F.greatest("at", "started"), F.lit(0))
    tasks = steps.groupBy("task").agg(
        F.max(F.struct("changed_at", "id", "project", "closed")).alias("last"), F.first("started").alias("started"), F.first("ended").alias("ended"),
        F.sum(F.when(~F.col("closed") & F.col("until").isNotNull(), open_time).otherwise(0)).alias("worked"),
        F.count_if(F.col("was_closed") & ~F.col("closed")).alias("reopen_count"))
    ended = F.when(F.col("last.closed"), F.col("ended"))
    return tasks.select(
        id_text("task").alias("task_original_id"), id_text("last.project").alias("project_original_id"),
        F.timestamp_micros("started").alias("started_at"), F.timestamp_micros(ended).alias("finished_at"),
        F.when(ended.isNotNull() & F.col("started").isNotNull(), F.col("worked") / 3.6e9).alias("work_hours"), "reopen_count")


TASK_CYCLE_TIMES_SQL = """
WITH changes AS (
  SELECT *, coalesce(to_is_closed, false) AS closed, epoch_us(changed_at) AS us FROM tracker_task_changes
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC NULLS LAST, fetched_at DESC NULLS LAST, changed_at DESC NULLS LAST,
    project DESC NULLS LAST, task DESC NULLS LAST, from_status DESC NULLS LAST, to_status DESC NULLS LAST, to_is_closed DESC NULLS LAST) = 1
),
placed AS (SELECT *, row_number() OVER (PARTITION BY task ORDER BY changed_at, id) AS n FROM changes),
tasks AS (
  SELECT task, max(n) AS last, min(us) FILTER (from_status IS NOT NULL) AS started FROM placed GROUP BY task
),
ends AS (
  SELECT t.*, l.project, CASE WHEN l.closed THEN (
    SELECT min(p.us) FROM placed p WHERE p.task = t.task AND p.n > coalesce(
      (SELECT max(q.n) FROM placed q WHERE q.task = t.task AND NOT q.closed), 0)) END AS ended
  FROM tasks t JOIN placed l ON l.task = t.task AND l.n = t.last
),
spans AS (
  SELECT p.task, sum(greatest(least(q.us, e.ended) - greatest(p.us, e.started), 0)) FILTER (NOT p.closed) AS worked,
    count(*) FILTER (p.closed AND NOT q.closed) AS reopened
  FROM placed p JOIN placed q ON q.task = p.task AND q.n = p.n + 1 JOIN ends e ON e.task = p.task GROUP BY p.task
)
SELECT CAST(e.task AS VARCHAR) AS task_original_id, CAST(e.project AS VARCHAR) AS project_original_id,
  make_timestamp(e.started) AS started_at, make_timestamp(e.ended) AS finished_at,
  CASE WHEN e.started IS NOT NULL AND e.ended IS NOT NULL THEN coalesce(s.worked, 0) / 3.6e9 END AS work_hours,
  CAST(coalesce(s.reopened, 0) AS BIGINT) AS reopen_count
FROM ends e LEFT JOIN spans s ON s.task = e.task
"""


def open_tasks_per_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project and day, its current tasks that were open at the end of the day.

    Tasks are reduced to arrivals and departures per day, whose running sum is
    the answer. A project's window holds its days, not its tasks.
    """
    t = open_tables(spark, source_dir)
    tasks = current_tasks(t.tasks, t.projects, ("finished_at",))
    # A task that was finished before it was created was never open.
    moves = tasks.select("project", F.explode(F.array(
        F.struct(F.col("created_at").alias("day"), F.lit(1).alias("n")),
        F.struct(F.greatest("created_at", "finished_at").alias("day"), F.when(F.col("finished_at").isNotNull(), -1).alias("n")))).alias("move"))
    moves = moves.select("project", "move.*").where("n is not null").groupBy("project", "day").agg(F.sum("n").alias("n"))
    first = moves.groupBy("project").agg(F.min("day").alias("first"))
    last = project_last_snapshot(t.projects).join(F.broadcast(snapshot_dates(t.projects)), F.col("last_snapshot_id") == F.col("snapshot_id"))
    days = first.join(last, F.col("project") == F.col("last_project")).where(F.col("first") <= F.col("snapshot_date")).select(
        "project", F.explode(F.sequence("first", "snapshot_date")).alias("day"))
    so_far = F.sum(F.coalesce("n", F.lit(0))).over(Window.partitionBy("project").orderBy("day"))
    return days.join(moves, ["project", "day"], "left").select(
        id_text("project").alias("project_original_id"), "day", so_far.cast("long").alias("open_count"))


OPEN_TASKS_PER_DAY_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
ends AS (SELECT id, max(snapshot_id) AS snapshot_id FROM tracker_projects GROUP BY id),
dates AS (SELECT snapshot_id, CAST(min(fetched_at) AS DATE) AS day FROM tracker_projects GROUP BY snapshot_id),
days AS (
  SELECT project, CAST(unnest(generate_series(first, day, INTERVAL 1 DAY)) AS DATE) AS day
  FROM (SELECT project, min(created_day) AS first FROM current_tasks GROUP BY project) f
  JOIN ends e ON e.id = f.project JOIN dates USING (snapshot_id)
)
SELECT CAST(d.project AS VARCHAR) AS project_original_id, d.day, (
  SELECT count(*) FROM current_tasks c WHERE c.project = d.project AND c.created_day <= d.day
    AND ({sql_day('c.finished_date')} IS NULL OR {sql_day('c.finished_date')} > d.day)) AS open_count
FROM days d
"""

LEVELS = ("all", "project", "epic", "story")


def hierarchy_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current tasks, finished ones and people for everything, per project, per epic and per story, in one pass.

    Tasks without a listed story count under story and epic '0', and so do
    stories without a listed epic, so that every level adds up to the one above.
    """
    t = open_tables(spark, source_dir)
    tasks = current_tasks(t.tasks, t.projects, ("user_story", "assigned_to", "finished_at"))
    epics = in_project_last_snapshot(t.epics.select("id", "project", "snapshot_id"), t.projects).select("project", F.col("id").alias("epic")).distinct()
    stories = (in_project_last_snapshot(t.stories.select("id", "project", "snapshot_id", "fetched_at", "epic"), t.projects)
               .groupBy("project", F.col("id").alias("user_story")).agg(F.max(F.struct("fetched_at", "epic")).getField("epic").alias("epic")))
    stories = stories.join(epics.withColumn("known", F.lit(True)), ["project", "epic"], "left").select(
        "project", "user_story", id_text("user_story").alias("story"), F.when(F.col("known"), id_text("epic")).alias("epic"))
    # One row per story and person meets the stories.
    people = tasks.groupBy("project", "user_story", "assigned_to").agg(F.count("*").alias("tasks"), F.count("finished_at").alias("finished"))
    rows = people.join(stories, ["project", "user_story"], "left").select(
        id_text("project").alias("project_original_id"), F.coalesce("epic", F.lit(DEFAULT_EPIC_ID)).alias("epic_original_id"),
        F.coalesce("story", F.lit("0")).alias("story_original_id"), "assigned_to", "tasks", "finished")
    keys = ["project_original_id", "epic_original_id", "story_original_id"]
    # grouping_id has a bit for each key that a row leaves open: 7, 3, 1, 0.
    level = F.element_at(F.create_map(*[F.lit(x) for pair in zip((7, 3, 1, 0), LEVELS, strict=True) for x in pair]), F.col("g").cast("int"))
    totals = rows.rollup(*keys).agg(F.grouping_id().alias("g"), F.sum("tasks").alias("task_count"), F.sum("finished").alias("finished_task_count"),
                                    F.count_distinct("assigned_to").alias("assignee_count"))
    return totals.select(level.alias("level"), *keys, "task_count", "finished_task_count", "assignee_count")


HIERARCHY_TOTALS_SQL = f"""
WITH {sql_current('tracker_tasks', 'current_tasks')},
ends AS (SELECT id AS project, max(snapshot_id) AS snapshot_id FROM tracker_projects GROUP BY id),
epics AS (SELECT DISTINCT project, id FROM tracker_epics JOIN ends USING (project, snapshot_id)),
stories AS (SELECT project, id, epic FROM tracker_stories JOIN ends USING (project, snapshot_id)
            QUALIFY row_number() OVER (PARTITION BY project, id ORDER BY fetched_at DESC, epic DESC NULLS LAST) = 1),
placed AS (
  SELECT c.project, coalesce(e.id, 0) AS epic, coalesce(s.id, 0) AS story, c.assigned_to, {sql_day('c.finished_date')} AS finished
  FROM current_tasks c LEFT JOIN stories s ON s.project = c.project AND s.id = c.user_story
  LEFT JOIN epics e ON e.project = c.project AND e.id = s.epic
),
levels AS (
  SELECT 'all' AS level, NULL AS p, NULL AS e, NULL AS s, * FROM placed UNION ALL SELECT 'project', project, NULL, NULL, * FROM placed
  UNION ALL SELECT 'epic', project, epic, NULL, * FROM placed UNION ALL SELECT 'story', project, epic, story, * FROM placed
)
SELECT level, CAST(p AS VARCHAR) AS project_original_id, CAST(e AS VARCHAR) AS epic_original_id, CAST(s AS VARCHAR) AS story_original_id,
  count(*) AS task_count, count(finished) AS finished_task_count, count(DISTINCT assigned_to) AS assignee_count
FROM levels GROUP BY ALL
"""
