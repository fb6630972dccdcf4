"""Versioned (type 2) dimensions of the warehouse, one job per dimension.

Every dimension is keyed per tool (tool 1 is the tracker) and, where ids are
only unique per project (statuses, tags, epics, stories, issue attributes),
per project too. Child dimensions point at the surrogate of their project's
(or epic's) last version in the same snapshot; rows whose project is not
listed in that snapshot are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.ids import id_text, surrogate_key
from sprintlake.operators.current import member_entries_of
from sprintlake.operators.history import last_version_in_snapshot, version_rows, with_history
from sprintlake.operators.snapshots import snapshot_dates
from sprintlake.plans.common import open_tables
from sprintlake.schemas import DEFAULT_EPIC_ID, DEFAULT_EPIC_NAME, TOOL_NAMES, TRACKER_TOOL_ID
from sprintlake.session import warehouse_dir
from sprintlake.sources.warehouse import WarehouseStore


def _tool():
    return F.lit(TRACKER_TOOL_ID).cast("int")


# ---------------------------------------------------------------- version rows per dimension

def project_versions(projects: DataFrame) -> DataFrame:
    """Project versions: name (or the description when the name is blank), description, unfinished."""
    name = F.when(F.trim(F.coalesce("name", F.lit(""))) == "", F.col("description")).otherwise(F.col("name"))
    rows = projects.select(id_text("id").alias("original_id"), "snapshot_id", "fetched_at",
                           name.alias("project_name"), "description", F.lit(False).alias("is_finished"))
    return version_rows(rows, ["original_id"], ["project_name", "description", "is_finished"], "project_id")


PROJECT_ATTRS = ["project_name", "description", "is_finished"]


def project_keys_by_snapshot(projects: DataFrame) -> DataFrame:
    """``(project_original_id, snapshot_id, project_id)``: each project's last version per snapshot."""
    last = last_version_in_snapshot(project_versions(projects), ["original_id"], PROJECT_ATTRS, "project_id")
    return last.withColumnRenamed("original_id", "project_original_id")


def _attach_project(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Add ``project_id``; rows whose project has no row in their snapshot are dropped.

    Applied to version rows (already one per key, snapshot and attributes),
    so the join carries the reduced rows, not every raw row.
    """
    return rows.join(project_keys_by_snapshot(projects), ["project_original_id", "snapshot_id"], "inner")


def member_versions(projects: DataFrame) -> DataFrame:
    rows = member_entries_of(projects).select(id_text("member_id").alias("original_id"), "snapshot_id",
                                              "fetched_at", F.col("full_name").alias("user_name"))
    return version_rows(rows, ["original_id"], ["user_name"], "user_id")


def role_versions(projects: DataFrame) -> DataFrame:
    rows = (projects.select("snapshot_id", "fetched_at", F.explode("roles").alias("r"))
            .where(F.col("r.id").isNotNull())
            .select(id_text("r.id").alias("original_id"), "snapshot_id", "fetched_at",
                    F.col("r.name").alias("role_name")))
    return version_rows(rows, ["original_id"], ["role_name"], "role_id")


def status_versions(items: DataFrame, projects: DataFrame) -> DataFrame:
    """Statuses in use by tasks or issues, keyed by (project, status)."""
    rows = (items.where(F.col("status_extra_info.name").isNotNull())
            .select(id_text("project").alias("project_original_id"), id_text("status").alias("original_id"),
                    "snapshot_id", "fetched_at", F.col("status_extra_info.name").alias("status_name")))
    return _attach_project(version_rows(rows, ["project_original_id", "original_id"], ["status_name"], "status_id"),
                           projects)


def tag_versions(tasks: DataFrame, projects: DataFrame) -> DataFrame:
    """Tag names used on tasks, keyed by (project, exact name)."""
    pairs = (tasks.select("project", "snapshot_id", "fetched_at", F.explode("tags").alias("tag"))
             .select(id_text("project").alias("project_original_id"), "snapshot_id", "fetched_at",
                     F.get("tag", 0).alias("original_id"))
             .where(F.col("original_id").isNotNull())
             .withColumn("tag_name", F.col("original_id")))
    return _attach_project(version_rows(pairs, ["project_original_id", "original_id"], ["tag_name"], "tag_id"),
                           projects)


def epic_versions(epics: DataFrame, projects: DataFrame) -> DataFrame:
    """Tracker epics plus each project row's default epic ``'0'``."""
    tracker = epics.select(id_text("project").alias("project_original_id"), id_text("id").alias("original_id"),
                           "snapshot_id", "fetched_at", F.col("subject").alias("epic_name"),
                           F.lit(None).cast("boolean").alias("is_finished"))
    defaults = projects.select(id_text("id").alias("project_original_id"),
                               F.lit(DEFAULT_EPIC_ID).alias("original_id"), "snapshot_id", "fetched_at",
                               F.lit(DEFAULT_EPIC_NAME).alias("epic_name"), F.lit(False).alias("is_finished"))
    versions = version_rows(tracker.unionByName(defaults), ["project_original_id", "original_id"],
                            ["epic_name", "is_finished"], "epic_id")
    return _attach_project(versions, projects)


def story_versions(stories: DataFrame, epics: DataFrame, projects: DataFrame, with_epic_keys: bool = True) -> DataFrame:
    """Stories tied to their epic in the same project and snapshot, else to the default epic.

    Without ``with_epic_keys`` the epic is named by ``epic_original_id`` only and ``epic_id`` is null.
    """
    known = epics.select(F.col("id").alias("_epic"), F.col("project").alias("_epic_project"),
                         F.col("snapshot_id").alias("_epic_snapshot")).distinct()
    cond = ((F.col("epic") == F.col("_epic")) & (F.col("project") == F.col("_epic_project"))
            & (F.col("snapshot_id") == F.col("_epic_snapshot")))
    # Repeats and late copies collapse before the epic lookup joins them.
    grouped = (stories.groupBy("project", "id", "snapshot_id", "subject", "is_closed", "epic")
               .agg(F.min("fetched_at").alias("fetched_at")))
    linked = grouped.join(known, cond, "left")
    rows = linked.select(
        id_text("project").alias("project_original_id"), id_text("id").alias("original_id"), "snapshot_id",
        "fetched_at", F.col("subject").alias("story_name"), F.col("is_closed").alias("is_finished"),
        F.when(F.col("_epic").isNotNull(), id_text("epic")).otherwise(F.lit(DEFAULT_EPIC_ID)).alias("epic_original_id"))
    rows = rows.join(project_keys_by_snapshot(projects).drop("project_id"),
                     ["project_original_id", "snapshot_id"], "left_semi")
    # Dealt by story and snapshot, so that neither the versions nor their order within a snapshot need another shuffle.
    rows = rows.repartition("project_original_id", "original_id", "snapshot_id")
    versions = version_rows(rows, ["project_original_id", "original_id"],
                            ["story_name", "is_finished", "epic_original_id"], "story_id")
    if not with_epic_keys:
        return versions.withColumn("epic_id", F.lit(None).cast("long"))
    epic_keys = (last_version_in_snapshot(epic_versions(epics, projects),
                                          ["project_original_id", "original_id"], ["epic_name", "is_finished"],
                                          "epic_id")
                 .withColumnRenamed("original_id", "epic_original_id"))
    return versions.join(epic_keys, ["project_original_id", "epic_original_id", "snapshot_id"], "left")


def attribute_versions(attributes: DataFrame, projects: DataFrame) -> DataFrame:
    rows = (attributes.where(F.col("kind").isin("type", "severity", "priority"))
            .select("kind", id_text("project").alias("project_original_id"), id_text("id").alias("original_id"),
                    "snapshot_id", "fetched_at", "name"))
    versions = version_rows(rows, ["kind", "project_original_id", "original_id"], ["name"], "attribute_id")
    return _attach_project(versions, projects)


# Stored dimension tables: name -> (version builder, business key, attributes).
DIMENSIONS = {
    "projects": (lambda t: project_versions(t.projects), ["original_id"], PROJECT_ATTRS),
    "users": (lambda t: member_versions(t.projects), ["original_id"], ["user_name"]),
    "roles": (lambda t: role_versions(t.projects), ["original_id"], ["role_name"]),
    "status": (lambda t: status_versions(t.tasks, t.projects), ["project_original_id", "original_id"],
               ["status_name"]),
    "issue_status": (lambda t: status_versions(t.issues, t.projects), ["project_original_id", "original_id"],
                     ["status_name"]),
    "tags": (lambda t: tag_versions(t.tasks, t.projects), ["project_original_id", "original_id"], ["tag_name"]),
    "epics": (lambda t: epic_versions(t.epics, t.projects), ["project_original_id", "original_id"],
              ["epic_name", "is_finished"]),
    "stories": (lambda t: story_versions(t.stories, t.epics, t.projects), ["project_original_id", "original_id"],
                ["story_name", "is_finished", "epic_original_id"]),
    "issue_attributes": (lambda t: attribute_versions(t.issue_attributes, t.projects),
                         ["kind", "project_original_id", "original_id"], ["name"]),
}


# ---------------------------------------------------------------- jobs

def _history(versions: DataFrame, keys, attrs, projects: DataFrame, changed_only: bool = False) -> DataFrame:
    return with_history(versions, keys, attrs, snapshot_dates(projects), changed_only)


HISTORY_COLUMNS = ["load_id", "seq", "start_date", "end_date", "is_current"]


def tools_history(spark: SparkSession, source_dir: str, names: dict[int, str] = TOOL_NAMES,
                  warehouse: str | None = None) -> DataFrame:
    """Versioned dimension of the tools that dashboard users have accounts with.

    Accounts hold only a tool's number; ``names`` gives its name, else it is
    ``tool <number>``. Every run records the names it finds, and a changed
    name opens a version.
    """
    t = open_tables(spark, source_dir)
    store = WarehouseStore(spark, warehouse or warehouse_dir(spark, source_dir, "tools_history"))
    name = F.coalesce(*[F.when(F.col("tool_id") == i, F.lit(x)) for i, x in names.items()],
                      F.concat(F.lit("tool "), F.col("tool_id").cast("string")))
    found = (t.app_accounts.select("tool_id").where(F.col("tool_id").isNotNull()).distinct()
             .select("tool_id", name.alias("tool_name"), F.current_timestamp().alias("first_fetched_at"),
                     F.unix_date(F.current_date()).cast("long").alias("snapshot_id")))
    store.write_loads(found.withColumn("load_id", F.col("snapshot_id").cast("int")), "tools")
    versions = store.read("tools", found.schema)
    days = versions.select("snapshot_id", F.date_from_unix_date(F.col("snapshot_id").cast("int")).alias("snapshot_date")).distinct()
    return (with_history(versions, ["tool_id"], ["tool_name"], days, changed_only=True)
            .select("tool_id", "tool_name", "seq", "start_date", "end_date", "is_current"))


def current_rows_of_tool(dimension: DataFrame, tools: DataFrame, name: str) -> DataFrame:
    """The current rows of a dimension that belong to a tool, named whatever its case; an unknown name is an error."""
    chosen = tools.where(F.col("is_current") & (F.lower("tool_name") == name.lower())).select("tool_id")
    if chosen.isEmpty():
        raise ValueError(f"no tool is named {name}")
    return dimension.where("is_current").join(chosen, "tool_id", "left_semi")


def projects_history(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Versioned project dimension, one version per project and snapshot.

    The versions are written to the warehouse partitioned by ``load_id`` and
    the history columns are derived when they are read back.
    """
    t = open_tables(spark, source_dir)
    store = WarehouseStore(spark, warehouse or warehouse_dir(spark, source_dir, "projects_history"))
    versions = project_versions(t.projects)
    store.write_loads(versions.withColumn("load_id", F.col("snapshot_id").cast("int")), "projects")
    stored = store.read_run("projects", versions.schema)
    out = _history(stored, ["original_id"], PROJECT_ATTRS, t.projects)
    return out.select("project_id", _tool().alias("tool_id"), "original_id", *PROJECT_ATTRS, *HISTORY_COLUMNS)


def members_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned tracker-user dimension from project member lists, one version per user and snapshot."""
    t = open_tables(spark, source_dir)
    out = _history(member_versions(t.projects), ["original_id"], ["user_name"], t.projects)
    return out.select("user_id", _tool().alias("tool_id"), "original_id", "user_name",
                      F.lit(None).cast("string").alias("email"), F.lit(None).cast("string").alias("description"),
                      *HISTORY_COLUMNS)


def members_history_changed_only(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tracker-user dimension that opens a new version only when the name changes."""
    t = open_tables(spark, source_dir)
    out = _history(member_versions(t.projects), ["original_id"], ["user_name"], t.projects, changed_only=True)
    return out.select("user_id", _tool().alias("tool_id"), "original_id", "user_name", *HISTORY_COLUMNS)


def roles_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned tracker-role dimension from the roles listed in project rows."""
    t = open_tables(spark, source_dir)
    out = _history(role_versions(t.projects), ["original_id"], ["role_name"], t.projects)
    return out.select("role_id", _tool().alias("tool_id"), "original_id", "role_name", *HISTORY_COLUMNS)


def task_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned dimension of the task statuses in use, per project."""
    t = open_tables(spark, source_dir)
    out = _history(status_versions(t.tasks, t.projects), ["project_original_id", "original_id"], ["status_name"],
                   t.projects)
    return out.select("status_id", _tool().alias("tool_id"), "project_original_id", "original_id", "project_id",
                      "status_name", F.lit(None).cast("string").alias("description"), *HISTORY_COLUMNS)


def issue_status_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned dimension of the issue statuses in use, per project."""
    t = open_tables(spark, source_dir)
    out = _history(status_versions(t.issues, t.projects), ["project_original_id", "original_id"], ["status_name"],
                   t.projects)
    return out.select("status_id", _tool().alias("tool_id"), "project_original_id", "original_id", "project_id",
                      "status_name", *HISTORY_COLUMNS)


def tags_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned tag dimension, names kept apart per project and compared exactly."""
    t = open_tables(spark, source_dir)
    out = _history(tag_versions(t.tasks, t.projects), ["project_original_id", "original_id"], ["tag_name"],
                   t.projects)
    return out.select("tag_id", _tool().alias("tool_id"), "project_original_id", "original_id", "project_id",
                      "tag_name", *HISTORY_COLUMNS)


def epics_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned epic dimension, with each project's default epic for stories without one."""
    t = open_tables(spark, source_dir)
    out = _history(epic_versions(t.epics, t.projects), ["project_original_id", "original_id"],
                   ["epic_name", "is_finished"], t.projects)
    return out.select("epic_id", _tool().alias("tool_id"), "project_original_id", "original_id", "project_id",
                      "epic_name", "is_finished", *HISTORY_COLUMNS)


def default_epics(spark: SparkSession, source_dir: str) -> DataFrame:
    """One placeholder epic per project and snapshot.

    ``seq`` counts the project's snapshots so far; the key equals the default
    epic's version key in the epic dimension. The window holds one project's
    snapshots, a handful of rows.
    """
    t = open_tables(spark, source_dir)
    from pyspark.sql import Window

    pairs = t.projects.select(id_text("id").alias("project_original_id"), "snapshot_id").distinct()
    w = Window.partitionBy("project_original_id").orderBy("snapshot_id")
    newest = F.max("snapshot_id").over(Window.partitionBy("project_original_id"))
    return pairs.select(
        surrogate_key(_tool(), "project_original_id", F.lit(DEFAULT_EPIC_ID), "snapshot_id",
                      F.lit(DEFAULT_EPIC_NAME), F.lit(False)).alias("epic_id"),
        "project_original_id", F.col("snapshot_id").cast("int").alias("load_id"),
        F.lit(DEFAULT_EPIC_ID).alias("original_id"), F.lit(DEFAULT_EPIC_NAME).alias("epic_name"),
        F.lit(False).alias("is_finished"), F.dense_rank().over(w).cast("int").alias("seq"),
        (F.col("snapshot_id") == newest).alias("is_current"))


def stories_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned user-story dimension, each story tied to its epic or its project's default epic."""
    t = open_tables(spark, source_dir)
    out = _history(story_versions(t.stories, t.epics, t.projects), ["project_original_id", "original_id"],
                   ["story_name", "is_finished", "epic_original_id"], t.projects)
    return out.select("story_id", "project_original_id", "original_id", "epic_id", "epic_original_id",
                      "story_name", "is_finished", *HISTORY_COLUMNS)


def issue_attribute_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Versioned issue type, severity and priority dimensions, per project."""
    t = open_tables(spark, source_dir)
    out = _history(attribute_versions(t.issue_attributes, t.projects),
                   ["kind", "project_original_id", "original_id"], ["name"], t.projects)
    return out.select("kind", "attribute_id", "project_original_id", "original_id", "project_id", "name",
                      *HISTORY_COLUMNS)


# ---------------------------------------------------------------- DuckDB reference SQL
# Surrogate keys are opaque, so the reference SQL states every other column;
# OPEN_VALUE_COLUMNS names the surrogates per job (the first one must be unique).

OPEN_VALUE_COLUMNS = {
    "projects_history": ["project_id"],
    "members_history": ["user_id"],
    "members_history_changed_only": ["user_id"],
    "roles_history": ["role_id"],
    "task_status_history": ["status_id", "project_id"],
    "issue_status_history": ["status_id", "project_id"],
    "tags_history": ["tag_id", "project_id"],
    "epics_history": ["epic_id", "project_id"],
    "default_epics": ["epic_id"],
    "stories_history": ["story_id", "epic_id"],
    "issue_attribute_history": ["attribute_id", "project_id"],
}


def sql_history(candidates: str, keys: list[str], attrs: list[str], changed_only: bool = False) -> str:
    """DuckDB CTEs ending in ``hist``: versions of ``candidates`` with history columns."""
    k = ", ".join(keys)
    a = ", ".join(attrs)
    order = "snapshot_id, first_fetched_at, " + ", ".join(f"{x} NULLS FIRST" for x in attrs)
    kept = "vers"
    extra = ""
    if changed_only:
        lag_diff = " OR ".join(f"lag({x}) OVER w IS DISTINCT FROM {x}" for x in attrs)
        extra = f""",
kept AS (
  SELECT * EXCLUDE (keep) FROM (
    SELECT *, row_number() OVER w = 1 OR {lag_diff} AS keep FROM vers
    WINDOW w AS (PARTITION BY {k} ORDER BY {order})) WHERE keep
)"""
        kept = "kept"
    return f"""
cand AS ({candidates}),
vers AS (SELECT {k}, snapshot_id, {a}, min(fetched_at) AS first_fetched_at FROM cand GROUP BY ALL){extra},
dates AS (SELECT snapshot_id, CAST(min(fetched_at) AS DATE) AS d FROM tracker_projects GROUP BY 1),
hist AS (
  SELECT v.*, CAST(v.snapshot_id AS INTEGER) AS load_id, CAST(row_number() OVER w AS INTEGER) AS seq,
    dt.d AS start_date, lead(dt.d) OVER w AS end_date, lead(v.snapshot_id) OVER w IS NULL AS is_current
  FROM {kept} v JOIN dates dt USING (snapshot_id)
  WINDOW w AS (PARTITION BY {k} ORDER BY {order})
)"""


_LISTED = "EXISTS (SELECT 1 FROM tracker_projects p WHERE p.id = x.project AND p.snapshot_id = x.snapshot_id)"
_HIST_COLS = "load_id, seq, start_date, end_date, is_current"

PROJECTS_HISTORY_SQL = f"""
WITH {sql_history('''SELECT CAST(id AS VARCHAR) AS original_id, snapshot_id, fetched_at,
  CASE WHEN trim(coalesce(name, '')) = '' THEN description ELSE name END AS project_name, description,
  false AS is_finished FROM tracker_projects''', ['original_id'], ['project_name', 'description', 'is_finished'])}
SELECT CAST(1 AS INTEGER) AS tool_id, original_id, project_name, description, is_finished, {_HIST_COLS} FROM hist
"""

_MEMBER_CANDIDATES = """SELECT CAST(m.id AS VARCHAR) AS original_id, p.snapshot_id, p.fetched_at,
  m.full_name AS user_name FROM tracker_projects p, unnest(p.members) AS u(m) WHERE m.id IS NOT NULL"""

MEMBERS_HISTORY_SQL = f"""
WITH {sql_history(_MEMBER_CANDIDATES, ['original_id'], ['user_name'])}
SELECT CAST(1 AS INTEGER) AS tool_id, original_id, user_name, CAST(NULL AS VARCHAR) AS email,
       CAST(NULL AS VARCHAR) AS description, {_HIST_COLS} FROM hist
"""

MEMBERS_HISTORY_CHANGED_ONLY_SQL = f"""
WITH {sql_history(_MEMBER_CANDIDATES, ['original_id'], ['user_name'], changed_only=True)}
SELECT CAST(1 AS INTEGER) AS tool_id, original_id, user_name, {_HIST_COLS} FROM hist
"""

ROLES_HISTORY_SQL = f"""
WITH {sql_history('''SELECT CAST(r.id AS VARCHAR) AS original_id, p.snapshot_id, p.fetched_at, r.name AS role_name
  FROM tracker_projects p, unnest(p.roles) AS u(r) WHERE r.id IS NOT NULL''', ['original_id'], ['role_name'])}
SELECT CAST(1 AS INTEGER) AS tool_id, original_id, role_name, {_HIST_COLS} FROM hist
"""


def _status_candidates(table: str) -> str:
    return f"""SELECT CAST(x.project AS VARCHAR) AS project_original_id, CAST(x.status AS VARCHAR) AS original_id,
  x.snapshot_id, x.fetched_at, x.status_extra_info.name AS status_name FROM {table} x
  WHERE x.status_extra_info.name IS NOT NULL AND {_LISTED}"""


TASK_STATUS_HISTORY_SQL = f"""
WITH {sql_history(_status_candidates('tracker_tasks'), ['project_original_id', 'original_id'], ['status_name'])}
SELECT CAST(1 AS INTEGER) AS tool_id, project_original_id, original_id, status_name,
       CAST(NULL AS VARCHAR) AS description, {_HIST_COLS} FROM hist
"""

ISSUE_STATUS_HISTORY_SQL = f"""
WITH {sql_history(_status_candidates('tracker_issues'), ['project_original_id', 'original_id'], ['status_name'])}
SELECT CAST(1 AS INTEGER) AS tool_id, project_original_id, original_id, status_name, {_HIST_COLS} FROM hist
"""

TAGS_HISTORY_SQL = f"""
WITH {sql_history(f'''SELECT CAST(x.project AS VARCHAR) AS project_original_id, tag[1] AS original_id,
  x.snapshot_id, x.fetched_at, tag[1] AS tag_name FROM tracker_tasks x, unnest(x.tags) AS u(tag)
  WHERE len(tag) > 0 AND tag[1] IS NOT NULL AND {_LISTED}''', ['project_original_id', 'original_id'], ['tag_name'])}
SELECT CAST(1 AS INTEGER) AS tool_id, project_original_id, original_id, tag_name, {_HIST_COLS} FROM hist
"""

_EPIC_CANDIDATES = f"""SELECT CAST(x.project AS VARCHAR) AS project_original_id, CAST(x.id AS VARCHAR) AS original_id,
  x.snapshot_id, x.fetched_at, x.subject AS epic_name, CAST(NULL AS BOOLEAN) AS is_finished
  FROM tracker_epics x WHERE {_LISTED}
  UNION ALL
  SELECT CAST(id AS VARCHAR), '0', snapshot_id, fetched_at, 'epicless', false FROM tracker_projects"""

EPICS_HISTORY_SQL = f"""
WITH {sql_history(_EPIC_CANDIDATES, ['project_original_id', 'original_id'], ['epic_name', 'is_finished'])}
SELECT CAST(1 AS INTEGER) AS tool_id, project_original_id, original_id, epic_name, is_finished, {_HIST_COLS}
FROM hist
"""

DEFAULT_EPICS_SQL = """
WITH pairs AS (SELECT DISTINCT CAST(id AS VARCHAR) AS project_original_id, snapshot_id FROM tracker_projects)
SELECT project_original_id, CAST(snapshot_id AS INTEGER) AS load_id, '0' AS original_id, 'epicless' AS epic_name,
  false AS is_finished,
  CAST((SELECT count(*) FROM pairs q WHERE q.project_original_id = p.project_original_id
        AND q.snapshot_id <= p.snapshot_id) AS INTEGER) AS seq,
  snapshot_id = (SELECT max(q.snapshot_id) FROM pairs q WHERE q.project_original_id = p.project_original_id)
    AS is_current
FROM pairs p
"""

STORIES_HISTORY_SQL = f"""
WITH {sql_history(f'''SELECT CAST(x.project AS VARCHAR) AS project_original_id, CAST(x.id AS VARCHAR) AS original_id,
  x.snapshot_id, x.fetched_at, x.subject AS story_name, x.is_closed AS is_finished,
  CASE WHEN EXISTS (SELECT 1 FROM tracker_epics e WHERE e.id = x.epic AND e.project = x.project
                    AND e.snapshot_id = x.snapshot_id) THEN CAST(x.epic AS VARCHAR) ELSE '0' END AS epic_original_id
  FROM tracker_stories x WHERE {_LISTED}''', ['project_original_id', 'original_id'],
                  ['story_name', 'is_finished', 'epic_original_id'])}
SELECT project_original_id, original_id, epic_original_id, story_name, is_finished, {_HIST_COLS} FROM hist
"""

ISSUE_ATTRIBUTE_HISTORY_SQL = f"""
WITH {sql_history(f'''SELECT x.kind, CAST(x.project AS VARCHAR) AS project_original_id,
  CAST(x.id AS VARCHAR) AS original_id, x.snapshot_id, x.fetched_at, x.name FROM issue_attributes x
  WHERE x.kind IN ('type', 'severity', 'priority') AND {_LISTED}''',
                  ['kind', 'project_original_id', 'original_id'], ['name'])}
SELECT kind, project_original_id, original_id, name, {_HIST_COLS} FROM hist
"""
