"""The whole load: landed snapshots to the stored, versioned warehouse.

Layout (under a warehouse folder, by default in the cluster's shared folder):
every table is Parquet partitioned by ``load_id`` (= snapshot id) and
``run_id``. A run writes partitions of its own, then its rows of
``load_manifest`` last. The manifest is the commit record: readers take each
load from the newest run listed there. A load or reload stopped at any point
leaves readers with what they had; running it again loads exactly the
snapshots whose projects the manifest lacks, and after that changes nothing.

Appending a snapshot never rewrites an earlier load's files: what it opens and
closes is a table of its own (see ``versions``), from which current rows are
read. Whole histories get their columns (seq, start/end date, is_current) on
read.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlake.functions.dates import calendar
from sprintlake.functions.ids import id_text
from sprintlake.operators.history import with_history
from sprintlake.operators.snapshots import snapshot_dates
from sprintlake.plans import facts
from sprintlake.plans.common import open_tables, sql_day
from sprintlake.plans.dimensions import DIMENSIONS, story_versions
from sprintlake.plans.versions import PARENTS, VERSIONS, committed_changes, described, give_keys, with_keys, write_changes
from sprintlake.schemas import ISSUE_ATTRIBUTE_KINDS, TRACKER_TABLES, TRACKER_TOOL_ID
from sprintlake.session import saved_columns, warehouse_dir
from sprintlake.sources.tables import TrackerTables
from sprintlake.sources.warehouse import WarehouseStore

MANIFEST_SCHEMA = T.StructType([
    T.StructField("load_date", T.DateType()), T.StructField("tool_id", T.IntegerType()),
    T.StructField("project_original_id", T.StringType()), T.StructField("load_id", T.IntegerType()),
    T.StructField("run_id", T.StringType()),
])


def load_manifest_rows(projects: DataFrame, tool_id: int = 1) -> DataFrame:
    """``(load_id, load_date, tool_id, project_original_id)`` per snapshot and listed project."""
    dates = snapshot_dates(projects)
    pairs = projects.select("snapshot_id", F.col("id").alias("project")).distinct()
    return (pairs.join(F.broadcast(dates), "snapshot_id", "inner")
            .select(F.col("snapshot_id").cast("int").alias("load_id"), F.col("snapshot_date").alias("load_date"),
                    F.lit(tool_id).cast("int").alias("tool_id"), id_text("project").alias("project_original_id")))


LOAD_MANIFEST_SQL = """
SELECT DISTINCT CAST(p.snapshot_id AS INTEGER) AS load_id,
  (SELECT CAST(min(q.fetched_at) AS DATE) FROM tracker_projects q WHERE q.snapshot_id = p.snapshot_id) AS load_date,
  CAST(1 AS INTEGER) AS tool_id, CAST(p.id AS VARCHAR) AS project_original_id
FROM tracker_projects p
"""


RESUME_LOAD_AFTER_STOP_SQL = LOAD_MANIFEST_SQL


class _Restricted(TrackerTables):
    """The landed tables limited to some snapshots (pushed down to the Parquet scans)."""

    def __init__(self, base: TrackerTables, snapshot_filter):
        super().__init__(base.spark, base.source_dir)
        self._filter = snapshot_filter

    def table(self, name: str) -> DataFrame:
        df = super().table(name)
        return df if self._filter is None or "snapshot_id" not in df.columns else df.where(self._filter)


def unfinished_loads(projects: DataFrame, store: WarehouseStore) -> list[int]:
    """Snapshots with a landed project that the manifest lacks, also if other projects of theirs are loaded.

    Collected to the driver on purpose: the list holds one id per snapshot
    (weekly loads), not per row.
    """
    missing = load_manifest_rows(projects.where(F.col("id").isNotNull())).join(
        read_manifest(store.spark, store.root), ["load_id", "project_original_id"], "left_anti")
    return sorted(r.load_id for r in missing.select("load_id").distinct().collect())


LANDED = T.StructType([T.StructField("load_id", T.IntegerType()), T.StructField("table_name", T.StringType()),
                       T.StructField("landed_rows", T.LongType()), T.StructField("newest", T.TimestampType())])


def landed_rows(t: TrackerTables) -> DataFrame:
    """``(load_id, table_name, landed_rows, newest)``: what has landed of each snapshot, told by two narrow columns."""
    parts = [t.table(name).groupBy(F.col("snapshot_id").cast("int").alias("load_id")).agg(
        F.count("*").alias("landed_rows"), F.max("fetched_at").alias("newest")).select(
        "load_id", F.lit(name).alias("table_name"), "landed_rows", "newest") for name in TRACKER_TABLES]
    return reduce(DataFrame.unionByName, parts)


def changed_loads(t: TrackerTables, store: WarehouseStore) -> list[int]:
    """Snapshots of which rows have landed since they were loaded, or that never were. One id per snapshot."""
    listed = t.projects.select(F.col("snapshot_id").cast("int").alias("load_id")).distinct()
    landed = landed_rows(t).join(listed, "load_id", "left_semi")
    if store.exists("landed"):
        known = store.read_committed("landed", LANDED, committed_runs(store.spark, store.root))
        landed = landed.join(known, LANDED.fieldNames(), "left_anti")
    return sorted(r.load_id for r in landed.select("load_id").distinct().collect())


def _stored_rows(t: TrackerTables, name: str) -> DataFrame:
    """The versions of a dimension without surrogates: the load gives keys of its own, also to references."""
    rows = (story_versions(t.stories, t.epics, t.projects, with_epic_keys=False) if name == "stories"
            else DIMENSIONS[name][0](t))
    replaced = [c for c in (facts.SURROGATES[name], *PARENTS) if c in rows.columns]
    return saved_columns(described(name, rows.withColumns({c: F.lit(None).cast("long") for c in replaced})))


def run_load(spark: SparkSession, source_dir: str, warehouse: str | None = None,
             snapshots: list[int] | None = None, reload: bool = False, parallel_writes: int = 4) -> dict:
    """Load every landed snapshot that the manifest lacks (or only ``snapshots``).

    With ``reload`` the given snapshots are loaded again even if finished
    (late rows arrived); readers see their earlier rows until this run commits.
    Returns ``{"warehouse": path, "loaded": [load ids written]}``.
    """
    base = open_tables(spark, source_dir)
    store = WarehouseStore(spark, warehouse or warehouse_dir(spark, source_dir))
    t = _Restricted(base, None if snapshots is None else F.col("snapshot_id").isin(list(snapshots)))
    if reload:
        pending = [r.snapshot_id for r in t.projects.select("snapshot_id").distinct().collect()]
    else:
        pending = unfinished_loads(t.projects, store)
    t = _Restricted(base, F.col("snapshot_id").isin(pending))
    if not pending:
        return {"warehouse": store.root, "loaded": []}

    committed, runs = committed_runs(spark, store.root), all_runs(spark, store.root)
    # Counted first, so that rows which land during the load count as new afterwards. One row per table and snapshot.
    landed = spark.createDataFrame(landed_rows(t).collect(), LANDED)

    def stored_versions(name):
        return store.read_run(name, keyed[name].schema)

    def write_tasks_and_tags():
        # The bridge is built from the stored fact rows of the loads being written.
        stored = facts.write_task_facts(store, t, stored_versions)
        store.write_loads(facts.task_tag_rows(stored, t, stored_versions), "task_tag")

    # Independent tables are written as concurrent Spark jobs, so small tables
    # fill the cluster while the facts run; any failure stops the load before
    # its manifest rows exist.
    with ThreadPoolExecutor(max_workers=parallel_writes) as pool:
        def together(*jobs):
            return [future.result() for future in [pool.submit(job) for job in jobs]]

        built = dict(zip(DIMENSIONS, together(*[partial(_stored_rows, t, name) for name in DIMENSIONS]), strict=True))
        give_keys(store, built, pending)
        keyed = with_keys(store, built)
        # The dimensions come first: the facts take their keys from the stored versions.
        first = [partial(store.write_loads, rows, name) for name, rows in keyed.items()]
        if not store.exists("dates"):
            first.append(lambda: store.replace(calendar(spark), "dates"))
        together(*first)
        together(write_tasks_and_tags, lambda: facts.write_issue_facts(store, t, stored_versions),
                 lambda: write_changes(store, pending, committed, runs),
                 lambda: store.write_loads(facts.user_role_rows(t, stored_versions), "user_role"))
    store.write_loads(landed, "landed")
    # Commit: the manifest rows of these loads are written last.
    manifest = load_manifest_rows(t.projects, TRACKER_TOOL_ID).select(
        *[f.name for f in MANIFEST_SCHEMA.fields if f.name != "run_id"])
    store.write_loads(manifest, "load_manifest")
    return {"warehouse": store.root, "loaded": sorted(int(s) for s in pending)}


def read_manifest(spark: SparkSession, warehouse: str) -> DataFrame:
    """The manifest rows of finished loads (none for a warehouse that holds no finished load)."""
    store = WarehouseStore(spark, warehouse)
    columns = ["load_id", "load_date", "tool_id", "project_original_id"]
    if not store.exists("load_manifest"):
        return spark.createDataFrame([], MANIFEST_SCHEMA).select(*columns)
    return store.read_committed("load_manifest", MANIFEST_SCHEMA, committed_runs(spark, warehouse)).select(*columns).distinct()


def committed_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """``(load_id, run_id)``: the newest run that committed each finished load (one row per load)."""
    store = WarehouseStore(spark, warehouse)
    if not store.exists("load_manifest"):
        return spark.createDataFrame([], "load_id INT, run_id STRING")
    return store.read("load_manifest", MANIFEST_SCHEMA).groupBy("load_id").agg(F.max("run_id").alias("run_id"))


def all_runs(spark: SparkSession, warehouse: str) -> DataFrame:
    """``(run_id)`` of every run that committed any load."""
    store = WarehouseStore(spark, warehouse)
    if not store.exists("load_manifest"):
        return spark.createDataFrame([], "run_id STRING")
    return store.read("load_manifest", MANIFEST_SCHEMA).select("run_id").distinct()


def current_dimension(spark: SparkSession, warehouse: str, name: str, schema: T.StructType) -> DataFrame:
    """The current versions of a stored dimension, with their history columns.

    They are the versions that no load has closed; the histories they end are
    not gone through.
    """
    store, own = WarehouseStore(spark, warehouse), facts.SURROGATES[name]
    changes = committed_changes(spark, store, all_runs(spark, warehouse)).where(F.col("dimension") == name)
    opened = (changes.where("seq is not null").join(changes.where("seq is null").select("key"), "key", "left_anti")
              .select(F.col("key").alias(own), "seq"))
    days = read_manifest(spark, warehouse).select("load_id", F.col("load_date").alias("start_date")).distinct()
    return (store.read_committed(name, schema, committed_runs(spark, warehouse)).join(opened, own)
            .join(F.broadcast(days), "load_id")
            .withColumns({"end_date": F.lit(None).cast("date"), "is_current": F.lit(True)}))


def read_dimension(spark: SparkSession, warehouse: str, name: str, schema: T.StructType,
                   changed_only: bool = False) -> DataFrame:
    """A stored dimension with its history columns, over finished loads only."""
    _, keys, attrs = DIMENSIONS[name]
    store = WarehouseStore(spark, warehouse)
    manifest = read_manifest(spark, warehouse)
    versions = store.read_committed(name, schema, committed_runs(spark, warehouse)).drop("load_id")
    dates = manifest.select(F.col("load_id").cast("long").alias("snapshot_id"),
                            F.col("load_date").alias("snapshot_date")).distinct()
    return with_history(versions, keys, attrs, dates, changed_only)


def table_counts(spark: SparkSession, warehouse: str, tables) -> DataFrame:
    """``(table_name, load_id, row_count)`` of stored tables: committed rows of finished loads only."""
    store = WarehouseStore(spark, warehouse)
    committed = committed_runs(spark, warehouse)
    parts = []
    for name in tables:
        if not store.exists(name):
            continue
        # Only the partition column is read; an empty table (no data files) reads as no rows.
        stored = (spark.read.schema("load_id INT, run_id STRING").parquet(store.path(name))
                  .join(F.broadcast(committed), ["load_id", "run_id"], "left_semi"))
        parts.append(stored.groupBy("load_id").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), F.col("load_id").cast("int"), "row_count"))
    out = spark.createDataFrame([], "table_name STRING, load_id INT, row_count BIGINT")
    for p in parts:
        out = out.unionByName(p)
    return out


STORED_TABLES = [*DIMENSIONS, "fact_tasks", "fact_issues", "task_tag", "user_role", "quarantine_tasks",
                 "quarantine_issues"]


def load_warehouse(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Load every landed snapshot into the warehouse; return row counts per stored table and load.

    A snapshot that is loaded already is loaded again only if rows of it have
    landed since, so late rows are taken in.
    """
    store = WarehouseStore(spark, warehouse or warehouse_dir(spark, source_dir, "load_warehouse"))
    changed = changed_loads(open_tables(spark, source_dir), store)
    if changed:
        run_load(spark, source_dir, store.root, snapshots=changed, reload=True)
    return table_counts(spark, store.root, STORED_TABLES)


# Stored tables by the columns that name a row in them, without its version.
GROWTH_KEYS = {**{name: keys for name, (_, keys, _) in DIMENSIONS.items()}, "fact_tasks": ["original_id"], "fact_issues": ["original_id"],
               "task_tag": ["task_original_id", "tag_name"], "user_role": ["user_original_id", "role_original_id"]}


def added_rows(rows: DataFrame, keys: list[str], name: Column) -> DataFrame:
    """``(table_name, load_id, n, new)``: the rows of each load, and how many keys it was the first to hold.

    Only for the latter are keys shuffled, once.
    """
    first = rows.groupBy(*keys).agg(F.min("load_id").alias("load_id")).groupBy(name.alias("table_name"), "load_id").agg(F.count("*").alias("new"))
    return rows.groupBy(name.alias("table_name"), "load_id").agg(F.count("*").alias("n")).join(first, ["table_name", "load_id"], "left")


def warehouse_growth_per_load(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Rows that each load added to every stored table, and how many of them are new versions of known things.

    Counted from the key columns of the stored tables, after the load has been brought up to date.
    """
    store = WarehouseStore(spark, warehouse or warehouse_dir(spark, source_dir, "growth"))
    if changed := changed_loads(open_tables(spark, source_dir), store):
        run_load(spark, source_dir, store.root, snapshots=changed, reload=True)
    committed, parts = committed_runs(spark, store.root), []
    for table, keys in GROWTH_KEYS.items():
        rows = store.read_committed(table, T.StructType([T.StructField(k, T.StringType()) for k in keys]), committed)
        parts.append(added_rows(rows, keys, F.concat(F.lit("issue_"), "kind") if table == "issue_attributes" else F.lit(table)))
    counts = reduce(DataFrame.unionByName, parts)
    names = [x for x in GROWTH_KEYS if x != "issue_attributes"] + [f"issue_{x}" for x in ISSUE_ATTRIBUTE_KINDS]
    every = committed.select("load_id", F.explode(F.array(*map(F.lit, names))).alias("table_name"))
    added = F.coalesce("n", F.lit(0))
    return every.join(counts, ["load_id", "table_name"], "left").select(
        "load_id", "table_name", added.alias("rows_added"), (added - F.coalesce("new", F.lit(0))).alias("versions_added"))


_SQL_KEPT = """SELECT x.* FROM {0} x JOIN listed l ON l.id = x.project AND l.snapshot_id = x.snapshot_id"""
_SQL_FACTS = """SELECT * FROM (SELECT * FROM {0} QUALIFY row_number() OVER (PARTITION BY id, snapshot_id
  ORDER BY fetched_at DESC, modified_date DESC, project DESC, created_date DESC{1}) = 1) x
  WHERE {2} IS NOT NULL AND EXISTS (SELECT 1 FROM listed l WHERE l.id = x.project AND l.snapshot_id = x.snapshot_id)"""

WAREHOUSE_GROWTH_PER_LOAD_SQL = f"""
WITH listed AS (SELECT DISTINCT id, snapshot_id FROM tracker_projects),
tasks AS ({_SQL_KEPT.format('tracker_tasks')}), issues AS ({_SQL_KEPT.format('tracker_issues')}),
fact_tasks AS ({_SQL_FACTS.format('tracker_tasks', ', tags DESC NULLS LAST', sql_day('x.created_date'))}),
fact_issues AS ({_SQL_FACTS.format('tracker_issues', '', sql_day('x.created_date'))}),
things AS (
  SELECT 'projects' AS table_name, snapshot_id, [CAST(id AS VARCHAR)] AS key,
    [CASE WHEN trim(coalesce(name, '')) = '' THEN description ELSE name END, description] AS attrs FROM tracker_projects
  UNION SELECT 'users', snapshot_id, [CAST(m.id AS VARCHAR)], [m.full_name] FROM tracker_projects, unnest(members) AS u(m) WHERE m.id IS NOT NULL
  UNION SELECT 'roles', snapshot_id, [CAST(r.id AS VARCHAR)], [r.name] FROM tracker_projects, unnest(roles) AS u(r) WHERE r.id IS NOT NULL
  UNION SELECT 'user_role', p.snapshot_id, [CAST(m.id AS VARCHAR), CAST(m.role AS VARCHAR)], [] FROM tracker_projects p, unnest(members) AS u(m)
    WHERE m.id IS NOT NULL AND EXISTS (SELECT 1 FROM tracker_projects q, unnest(q.roles) AS v(r) WHERE q.snapshot_id = p.snapshot_id AND r.id = m.role)
  UNION SELECT 'epics', snapshot_id, [CAST(project AS VARCHAR), CAST(id AS VARCHAR)], [subject] FROM ({_SQL_KEPT.format('tracker_epics')})
  UNION SELECT 'epics', snapshot_id, [CAST(id AS VARCHAR), 'default'], [] FROM listed
  UNION SELECT 'stories', s.snapshot_id, [CAST(s.project AS VARCHAR), CAST(s.id AS VARCHAR)], [s.subject, CAST(s.is_closed AS VARCHAR), CAST(e.id AS VARCHAR)]
    FROM ({_SQL_KEPT.format('tracker_stories')}) s LEFT JOIN tracker_epics e ON e.id = s.epic AND e.project = s.project AND e.snapshot_id = s.snapshot_id
  UNION SELECT 'status', snapshot_id, [CAST(project AS VARCHAR), CAST(status AS VARCHAR)], [status_extra_info.name] FROM tasks WHERE status_extra_info.name IS NOT NULL
  UNION SELECT 'issue_status', snapshot_id, [CAST(project AS VARCHAR), CAST(status AS VARCHAR)], [status_extra_info.name] FROM issues WHERE status_extra_info.name IS NOT NULL
  UNION SELECT 'tags', snapshot_id, [CAST(project AS VARCHAR), tag[1]], [] FROM tasks, unnest(tags) AS u(tag) WHERE len(tag) > 0 AND tag[1] IS NOT NULL
  UNION SELECT 'issue_' || kind, snapshot_id, [CAST(project AS VARCHAR), CAST(id AS VARCHAR)], [name] FROM ({_SQL_KEPT.format('issue_attributes')})
    WHERE kind IN ('type', 'severity', 'priority')
  UNION SELECT 'fact_tasks', snapshot_id, [CAST(id AS VARCHAR)], [] FROM fact_tasks
  UNION SELECT 'fact_issues', snapshot_id, [CAST(id AS VARCHAR)], [] FROM fact_issues
  UNION SELECT 'task_tag', snapshot_id, [CAST(id AS VARCHAR), tag[1]], [] FROM fact_tasks, unnest(tags) AS u(tag) WHERE len(tag) > 0 AND tag[1] IS NOT NULL
),
added AS (SELECT table_name, snapshot_id, count(*) AS n FROM things GROUP BY ALL),
firsts AS (SELECT table_name, snapshot_id, count(*) AS n FROM (
  SELECT table_name, key, min(snapshot_id) AS snapshot_id FROM things GROUP BY table_name, key) GROUP BY ALL)
SELECT CAST(l.snapshot_id AS INTEGER) AS load_id, t.table_name, coalesce(a.n, 0) AS rows_added, coalesce(a.n, 0) - coalesce(f.n, 0) AS versions_added
FROM (SELECT DISTINCT snapshot_id FROM listed) l CROSS JOIN (SELECT DISTINCT table_name FROM things) t
LEFT JOIN added a ON a.table_name = t.table_name AND a.snapshot_id = l.snapshot_id
LEFT JOIN firsts f ON f.table_name = t.table_name AND f.snapshot_id = l.snapshot_id
"""


def load_manifest(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Run (or finish) the load and return its manifest: the projects each finished load covered."""
    result = run_load(spark, source_dir, warehouse or warehouse_dir(spark, source_dir, "load_manifest"))
    return read_manifest(spark, result["warehouse"])


def resume_load_after_stop(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Finish a load that stopped part-way and return the manifest afterwards.

    Snapshots whose projects are all in the manifest are kept as they are;
    every other one is loaded whole by a new run. Readers never see the files
    that the stopped run left.
    """
    return load_manifest(spark, source_dir, warehouse or warehouse_dir(spark, source_dir, "resume_load"))


def append_snapshot(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                    snapshot_id: int | None = None) -> DataFrame:
    """Merge one landed snapshot (default: the newest) into a warehouse holding the earlier ones.

    Facts and versions of that snapshot are appended as a new load; versions
    it supersedes are closed on read. Returns, per dimension, the versions the
    snapshot opened and the versions it closed:
    ``(table_name, load_id, opened, closed)``.
    """
    base = open_tables(spark, source_dir)
    if snapshot_id is None:
        snapshot_id = base.projects.agg(F.max("snapshot_id")).first()[0]
    wh = warehouse or warehouse_dir(spark, source_dir, "append_snapshot")
    # Bring the warehouse up to the snapshot before this one first, gaps included.
    before = [r.snapshot_id for r in base.projects.where(F.col("snapshot_id") < snapshot_id)
              .select("snapshot_id").distinct().collect()]
    if before:
        run_load(spark, source_dir, wh, snapshots=before)
    run_load(spark, source_dir, wh, snapshots=[snapshot_id])
    changes = committed_changes(spark, WarehouseStore(spark, wh), all_runs(spark, wh)).where(F.col("load_id") == snapshot_id)
    names = spark.createDataFrame([(name,) for name in DIMENSIONS], "table_name STRING")
    counts = changes.groupBy(F.col("dimension").alias("table_name")).agg(
        F.count("seq").alias("opened"), F.count_if(F.col("seq").isNull()).alias("closed"))
    return names.join(counts, "table_name", "left").select(
        "table_name", F.lit(snapshot_id).cast("int").alias("load_id"),
        *[F.coalesce(c, F.lit(0)).alias(c) for c in ("opened", "closed")])


def lookup_user_keys(spark: SparkSession, warehouse: str, tracker_ids: DataFrame,
                     schema: T.StructType) -> DataFrame:
    """Bulk lookup: ``tracker_ids.tracker_id`` to the current warehouse user key (null if unknown).

    One left join against the current versions, instead of one query per id.
    """
    current = (current_dimension(spark, warehouse, "users", schema)
               .select(F.col("original_id").alias("_original_id"), "user_id"))
    return tracker_ids.join(current, id_text("tracker_id") == F.col("_original_id"), "left").drop("_original_id")


def warehouse_dimension(spark: SparkSession, source_dir: str, name: str, warehouse: str | None = None):
    """Convenience reader of one stored dimension with history columns (after running the load)."""
    result = run_load(spark, source_dir, warehouse)
    base = open_tables(spark, source_dir)
    build, _, _ = DIMENSIONS[name]
    return read_dimension(spark, result["warehouse"], name, build(base).schema)


__all__ = ["load_warehouse", "load_manifest", "resume_load_after_stop", "append_snapshot", "run_load",
           "read_manifest", "read_dimension", "table_counts", "snapshot_dates", "lookup_user_keys"]
