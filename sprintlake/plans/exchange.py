"""Jobs that move data across the system's edges: tracker fetch and database publication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.dates import calendar
from sprintlake.functions.ids import id_text
from sprintlake.operators.alignment import aligned, column_misfits, value_misfits
from sprintlake.operators.current import member_entries_of, tag_names
from sprintlake.plans.common import open_tables
from sprintlake.plans.warehouse import DIMENSIONS, committed_runs, read_dimension, run_load, table_counts
from sprintlake.schemas import TRACKER_TOOL_ID
from sprintlake.session import warehouse_dir
from sprintlake.sources.jdbc import Database
from sprintlake.sources.payloads import endpoint_requests, fetch_pages, land_snapshot
from sprintlake.sources.warehouse import WarehouseStore

FACTS, BRIDGES = ("fact_tasks", "fact_issues"), ("task_tag", "user_role")


def fetch_tracker_payloads(spark: SparkSession, projects: DataFrame, transport, landing_dir: str,
                           snapshot_id: int, fetched_at=None, partitions: int | None = None) -> DataFrame:
    """Fetch every entity kind of every project in ``projects`` and land it as one snapshot.

    ``projects`` holds the ids in scope (for a user, the projects they are a
    member of); ``transport`` holds the caller's token. Returns
    ``(table_name, rows)`` of the landed snapshot.
    """
    # Fetched pages are stored once (per round) and parsed from storage, so
    # landing several tables never fetches a page twice.
    staged = f"{landing_dir.rstrip('/')}/_pages/snapshot_id={snapshot_id}"
    pages = fetch_pages(endpoint_requests(spark, projects), transport, staged, partitions)
    written = land_snapshot(pages, landing_dir, snapshot_id, fetched_at)
    counts = None
    for table in written:
        landed = (spark.read.parquet(f"{landing_dir.rstrip('/')}/{table}.parquet")
                  .where(F.col("snapshot_id") == snapshot_id)
                  .agg(F.count(F.lit(1)).alias("rows")).select(F.lit(table).alias("table_name"), "rows"))
        counts = landed if counts is None else counts.unionByName(landed)
    return counts


def publication_plan(spark: SparkSession, warehouse: str, published_loads: list[int] = ()) -> DataFrame:
    """``(table_name, write_mode, load_id, row_count)`` of the loads that a publication would write."""
    counts = table_counts(spark, warehouse, [*DIMENSIONS, *FACTS, *BRIDGES])
    appended = F.col("table_name").isin(*FACTS)
    return (counts.where(~appended | ~F.col("load_id").isin(list(published_loads)))
            .select("table_name", F.when(appended, "append").otherwise("replace").alias("write_mode"), "load_id", "row_count"))


def publish(spark: SparkSession, source_dir: str, warehouse: str, database: Database) -> None:
    """Bring the database to the state of the warehouse; a second run changes nothing.

    Facts of loads that the database lacks are appended, each table's all or
    none. Dimensions are replaced, as a new version closes an older one, and so
    are bridges and the calendar. Before anything is written, every table is
    compared with the columns that the database has; whatever these would
    refuse is an error that names it.
    """
    t, store, committed = open_tables(spark, source_dir), WarehouseStore(spark, warehouse), committed_runs(spark, warehouse)

    def stored(table: str) -> DataFrame:
        rows = spark.read.parquet(store.path(table)).join(F.broadcast(committed), ["load_id", "run_id"], "left_semi")
        return rows.drop("run_id", "tag_names")

    tables = {"dates": store.read("dates", calendar(spark).schema)}
    for name, (build, _, _) in DIMENSIONS.items():
        versions = read_dimension(spark, warehouse, name, build(t).schema).drop("first_fetched_at", "snapshot_id")
        tables[name] = versions.withColumn("tool_id", F.lit(TRACKER_TOOL_ID))
    missing = {}
    for name in FACTS:
        held = database.loads(name)
        # One row per load.
        missing[name] = sorted(r.load_id for r in committed.select("load_id").distinct().collect() if r.load_id not in held)
        tables[name] = stored(name).where(F.col("load_id").isin(missing[name]))
    tables |= {name: stored(name) for name in BRIDGES}

    targets = {name: database.columns(name) for name in tables}
    refused = []
    for name, target in targets.items():
        if target is not None:
            found = column_misfits(tables[name].schema, target) or value_misfits(tables[name], target)
            refused += [f"{name}: {x}" for x in found]
    if refused:
        raise ValueError("the database would refuse " + "; ".join(refused))
    for name, rows in tables.items():
        rows = rows if targets[name] is None else aligned(rows, targets[name])
        if name not in FACTS:
            database.replace(rows, name)
        elif missing[name]:
            database.append(rows, name, missing[name])


def publish_warehouse_to_database(spark: SparkSession, source_dir: str, url: str | None = None,
                                  properties: dict[str, str] | None = None, warehouse: str | None = None,
                                  published_loads: list[int] = ()) -> DataFrame:
    """Copy the stored warehouse into the dashboard database.

    The load is run (or finished) first. With a JDBC ``url`` the database is
    brought up to date and says itself which loads it holds. Without one,
    nothing is written. Returns the plan of what is written to a database that
    holds ``published_loads``: ``(table_name, write_mode, load_id, row_count)``.
    """
    wh = run_load(spark, source_dir, warehouse or warehouse_dir(spark, source_dir, "publish"))["warehouse"]
    if url is not None:
        database = Database(spark, url, properties)
        published_loads = database.loads("fact_tasks")
        publish(spark, source_dir, wh, database)
    return publication_plan(spark, wh, published_loads)


#: Characters that the name columns of the dashboard's database take.
NAME_LENGTH = 255


def publish_preflight(spark: SparkSession, source_dir: str, most: int = NAME_LENGTH) -> DataFrame:
    """Names in the landed rows that the database's name columns would refuse, as they are null or too long.

    Also rows that a load would drop are looked at. ``longest`` is the length
    of a thing's longest name that is too long.
    """
    t = open_tables(spark, source_dir)

    def names(table, rows: DataFrame, original_id, name) -> DataFrame:
        table = F.lit(table) if isinstance(table, str) else table
        return rows.select(table.alias("table_name"), F.col("snapshot_id").cast("int").alias("load_id"),
                           original_id.alias("original_id"), name.alias("name")).where(F.col("original_id").isNotNull())

    project = F.when(F.trim(F.coalesce("name", F.lit(""))) == "", F.col("description")).otherwise(F.col("name"))
    roles = t.projects.select("snapshot_id", F.explode("roles").alias("r"))
    tags = t.tasks.select("snapshot_id", F.explode(tag_names("tags")).alias("tag"))
    parts = [names("projects", t.projects, id_text("id"), project),
             names("users", member_entries_of(t.projects), id_text("member_id"), F.col("full_name")),
             names("roles", roles, id_text("r.id"), F.col("r.name")), names("tags", tags, F.col("tag"), F.col("tag"))]
    parts += [names(table, rows, id_text("id"), F.col("subject")) for table, rows in (
        ("epics", t.epics), ("stories", t.stories), ("fact_tasks", t.tasks), ("fact_issues", t.issues))]
    for table, rows in (("status", t.tasks), ("issue_status", t.issues)):
        parts.append(names(table, rows, id_text("status"), F.col("status_extra_info.name")).where("name is not null"))
    attributes = t.issue_attributes.where(F.col("kind").isin("type", "severity", "priority"))
    parts.append(names(F.concat(F.lit("issue_"), "kind"), attributes, id_text("id"), F.col("name")))
    found = None
    for rows in parts:
        # Only refused names leave the scan, as their lengths.
        rows = rows.withColumn("longest", F.length("name").cast("long")).where((F.col("longest") > most) | F.col("name").isNull()).drop("name")
        found = rows if found is None else found.unionByName(rows)
    problem = F.when(F.col("longest").isNull(), "null").otherwise("too long").alias("problem")
    return found.groupBy("table_name", "load_id", "original_id", problem).agg(F.max("longest").alias("longest"))


PUBLISH_PREFLIGHT_SQL = """
WITH names AS (
  SELECT 'projects' AS table_name, snapshot_id, CAST(id AS VARCHAR) AS original_id,
    CASE WHEN trim(coalesce(name, '')) = '' THEN description ELSE name END AS name FROM tracker_projects
  UNION ALL SELECT 'users', snapshot_id, CAST(m.id AS VARCHAR), m.full_name FROM tracker_projects, unnest(members) AS u(m)
  UNION ALL SELECT 'roles', snapshot_id, CAST(r.id AS VARCHAR), r.name FROM tracker_projects, unnest(roles) AS u(r)
  UNION ALL SELECT 'epics', snapshot_id, CAST(id AS VARCHAR), subject FROM tracker_epics
  UNION ALL SELECT 'stories', snapshot_id, CAST(id AS VARCHAR), subject FROM tracker_stories
  UNION ALL SELECT 'fact_tasks', snapshot_id, CAST(id AS VARCHAR), subject FROM tracker_tasks
  UNION ALL SELECT 'fact_issues', snapshot_id, CAST(id AS VARCHAR), subject FROM tracker_issues
  UNION ALL SELECT 'status', snapshot_id, CAST(status AS VARCHAR), status_extra_info.name FROM tracker_tasks WHERE status_extra_info.name IS NOT NULL
  UNION ALL SELECT 'issue_status', snapshot_id, CAST(status AS VARCHAR), status_extra_info.name FROM tracker_issues WHERE status_extra_info.name IS NOT NULL
  UNION ALL SELECT 'issue_' || kind, snapshot_id, CAST(id AS VARCHAR), name FROM issue_attributes WHERE kind IN ('type', 'severity', 'priority')
  UNION ALL SELECT 'tags', snapshot_id, tag[1], tag[1] FROM tracker_tasks, unnest(tags) AS u(tag) WHERE len(tag) > 0
)
SELECT table_name, CAST(snapshot_id AS INTEGER) AS load_id, original_id, CASE WHEN name IS NULL THEN 'null' ELSE 'too long' END AS problem,
  max(length(name)) AS longest
FROM names WHERE original_id IS NOT NULL AND (name IS NULL OR length(name) > 255) GROUP BY ALL
"""
