"""Project figures over any span of loads, from small summaries stored once per load.

People and tasks are kept as Theta sketches of the ids seen: sketches of several
loads merge without counting anyone twice. Status counts add up exactly. A
report reads summaries, not tasks; only loads that are new or have got more rows
since are read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlake.functions.ids import id_text
from sprintlake.plans.common import open_tables
from sprintlake.plans.task_metrics import SQL_TASK_VERSIONS, status_counts_per_snapshot
from sprintlake.session import warehouse_dir
from sprintlake.sources.warehouse import WarehouseStore

#: Binary logarithm of the ids that a sketch keeps. Up to 2**14 different ids are counted exactly; beyond, the error
#: is below 1 % in two of three cases and practically never above 4 %.
SKETCH_SIZE = 14
TABLE = "activity"
SUMMARIES = T.StructType([
    T.StructField("load_id", T.IntegerType()), T.StructField("run_id", T.StringType()), T.StructField("project", T.LongType()),
    T.StructField("landed_rows", T.LongType()), T.StructField("people", T.BinaryType()), T.StructField("tasks", T.BinaryType())])

STATUS_TABLE = "status_counts"
STATUS_COUNTS = T.StructType([
    T.StructField("load_id", T.IntegerType()), T.StructField("run_id", T.StringType()), T.StructField("project", T.LongType()),
    T.StructField("status_name", T.StringType()), T.StructField("task_count", T.LongType()), T.StructField("landed_rows", T.LongType())])


def _newest(store: WarehouseStore, table: str, schema: T.StructType) -> DataFrame:
    """The summaries of each load's newest run."""
    if not store.exists(table):
        return store.spark.createDataFrame([], schema)
    stored = store.read(table, schema)
    return stored.join(F.broadcast(stored.groupBy("load_id").agg(F.max("run_id").alias("run_id"))), ["load_id", "run_id"], "left_semi")


def _per_load(rows: DataFrame) -> DataFrame:
    return rows.groupBy(F.col("snapshot_id").cast("int").alias("load_id")).agg(F.count("*").alias("landed_rows"))


def _unsummarised(landed: DataFrame, known: DataFrame) -> list[int]:
    """The loads whose number of landed rows isn't the summarised one: one id per load."""
    return [r.load_id for r in landed.join(known, ["load_id", "landed_rows"], "left_anti").collect()]


def summarise(store: WarehouseStore, tasks: DataFrame) -> None:
    """Store the people and tasks of the loads that have no summary, or that have got more rows since."""
    known = _newest(store, TABLE, SUMMARIES).groupBy("load_id").agg(F.sum("landed_rows").alias("landed_rows"))
    loads = _unsummarised(_per_load(tasks), known)
    if loads:
        store.write_loads(tasks.where(F.col("snapshot_id").isin(loads)).groupBy(F.col("snapshot_id").cast("int").alias("load_id"), "project").agg(
            F.count("*").alias("landed_rows"), F.theta_sketch_agg("assigned_to", SKETCH_SIZE).alias("people"),
            F.theta_sketch_agg("id", SKETCH_SIZE).alias("tasks")), TABLE)


def summarise_statuses(store: WarehouseStore, tasks: DataFrame, projects: DataFrame) -> None:
    """Store the status counts of the loads that have none, or that have got more task or project rows since.

    Project rows matter because a task counts only if its load knows its project.
    """
    landed = _per_load(tasks.select("snapshot_id").unionAll(projects.select("snapshot_id")))
    loads = _unsummarised(landed, _newest(store, STATUS_TABLE, STATUS_COUNTS).select("load_id", "landed_rows").distinct())
    if loads:
        counts = status_counts_per_snapshot(*(x.where(F.col("snapshot_id").isin(loads)) for x in (tasks, projects)))
        counts = counts.withColumn("load_id", F.col("snapshot_id").cast("int")).drop("snapshot_id")
        # A load without any counted task keeps one row without a project, so that it isn't read again.
        store.write_loads(landed.where(F.col("load_id").isin(loads)).join(counts, "load_id", "left"), STATUS_TABLE)


def _by_span(summaries: DataFrame) -> DataFrame:
    """Each summary once per span of loads that holds it: as many spans as pairs of loads, whatever the number of tasks."""
    loads = summaries.select("load_id").distinct()
    spans = loads.select(F.col("load_id").alias("first_load")).join(loads.select(F.col("load_id").alias("last_load")), F.expr("first_load <= last_load"))
    return summaries.join(F.broadcast(spans), F.expr("load_id between first_load and last_load"))


def people_active_between_loads(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """For every span of loads and project, about how many different people and tasks it had."""
    store = WarehouseStore(spark, warehouse or warehouse_dir(spark, source_dir, "activity"))
    summarise(store, open_tables(spark, source_dir).tasks)
    merged = _by_span(_newest(store, TABLE, SUMMARIES)).groupBy("project", "first_load", "last_load")
    return merged.agg(*[F.theta_sketch_estimate(F.theta_union_agg(x, SKETCH_SIZE)).alias(y) for x, y in (
        ("people", "assignee_estimate"), ("tasks", "task_estimate"))]).select(
        id_text("project").alias("project_original_id"), "first_load", "last_load", "assignee_estimate", "task_estimate")


def status_counts_between_loads(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """For every span of loads, project and status name, the task versions that the span's loads hold."""
    store = WarehouseStore(spark, warehouse or warehouse_dir(spark, source_dir, "activity"))
    t = open_tables(spark, source_dir)
    summarise_statuses(store, t.tasks, t.projects)
    spans = _by_span(_newest(store, STATUS_TABLE, STATUS_COUNTS)).where("project is not null")
    return spans.groupBy("project", "first_load", "last_load", "status_name").agg(F.sum("task_count").alias("task_count")).select(
        id_text("project").alias("project_original_id"), "first_load", "last_load", "status_name", "task_count")


#: Exact numbers, which the estimates equal while a sketch holds all ids.
PEOPLE_ACTIVE_BETWEEN_LOADS_SQL = """
WITH loads AS (SELECT DISTINCT CAST(snapshot_id AS INTEGER) AS n FROM tracker_tasks)
SELECT CAST(t.project AS VARCHAR) AS project_original_id, a.n AS first_load, b.n AS last_load,
  count(DISTINCT t.assigned_to) AS assignee_estimate, count(DISTINCT t.id) AS task_estimate
FROM tracker_tasks t JOIN loads a ON t.snapshot_id >= a.n JOIN loads b ON t.snapshot_id <= b.n AND a.n <= b.n
GROUP BY ALL
"""

STATUS_COUNTS_BETWEEN_LOADS_SQL = f"""
WITH {SQL_TASK_VERSIONS},
loads AS (SELECT DISTINCT CAST(snapshot_id AS INTEGER) AS n FROM (
  SELECT snapshot_id FROM tracker_tasks UNION ALL SELECT snapshot_id FROM tracker_projects)),
snapshot_names AS (
  SELECT project, status, snapshot_id, status_extra_info.name AS status_name
  FROM tracker_tasks WHERE status_extra_info.name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project, status, snapshot_id
                             ORDER BY fetched_at DESC, status_extra_info.name DESC) = 1
)
SELECT CAST(v.project AS VARCHAR) AS project_original_id, a.n AS first_load, b.n AS last_load, n.status_name,
  count(*) AS task_count
FROM task_versions v
LEFT JOIN snapshot_names n ON n.project = v.project AND n.status = v.status AND n.snapshot_id = v.snapshot_id
JOIN loads a ON v.snapshot_id >= a.n JOIN loads b ON v.snapshot_id <= b.n
GROUP BY ALL
"""
