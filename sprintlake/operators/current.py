"""Current tasks and issues, and the lookups the metrics join to them.

An item (task or issue) is *current* when its newest row, by
(snapshot_id, fetched_at, modified_date), belongs to its project's newest
snapshot and has a valid creation date. Items whose project was deleted, or
that vanished from a later snapshot, are not current.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sprintlake.functions.dates import tracker_date
from sprintlake.functions.ids import tracker_account_id
from sprintlake.operators.latest import ITEM_ORDER, latest_per_key
from sprintlake.operators.snapshots import in_project_last_snapshot, last_snapshots, project_last_snapshot
from sprintlake.schemas import TRACKER_TOOL_ID


def tag_names(tags) -> Column:
    """Names of a task's tags: element 0 of each ``[name, color]`` pair.

    Null names and empty pairs are skipped; order and repeats are kept.
    """
    tags = F.col(tags) if isinstance(tags, str) else tags
    names = F.transform(F.coalesce(tags, F.array().cast("array<array<string>>")), lambda t: F.get(t, 0))
    return F.filter(names, lambda n: n.isNotNull())


def task_fields() -> dict[str, Column]:
    """Plain task fields a metric may ask for, selected before the newest-row pick.

    Only the fields a job asks for are shuffled. Fields parsed from text
    (``DERIVED_FIELDS``: dates, tag names) are computed after the pick.
    """
    return {
        "project": F.col("project"),
        "status": F.col("status"),
        "status_name": F.col("status_extra_info.name"),
        "assigned_to": F.col("assigned_to"),
        "user_story": F.col("user_story"),
        "story": F.col("user_story_extra_info.id"),
        "finished_date": F.col("finished_date"),
        "subject": F.col("subject"),
        "is_blocked": F.col("is_blocked"),
    }


# Tie-break among rows that share (snapshot_id, fetched_at, modified_date) but
# differ otherwise: compare these raw columns in this order, a null losing to
# any value. The wide text columns come last and are only compared by jobs
# that read them, so other jobs never scan or shuffle them; rows that tie on
# every narrow column differ only in columns such jobs do not use.
TASK_TIE_BREAK = ("project", "status", "status_extra_info", "assigned_to", "user_story",
                  "user_story_extra_info", "finished_date", "created_date", "due_date", "is_blocked")
TASK_WIDE_TIE_BREAK = ("tags", "subject")
ISSUE_TIE_BREAK = ("project", "status", "status_extra_info", "owner", "type", "severity", "priority",
                   "created_date")
ISSUE_WIDE_TIE_BREAK = ("subject",)

# Fields that need a wide column in the tie-break.
_WIDE_SOURCES = {"tag_names": "tags", "subject": "subject"}


# Fields computed from raw text after the newest row is picked: name -> (raw column, parser).
DERIVED_FIELDS = {
    "created_at": ("created_date", tracker_date),
    "finished_at": ("finished_date", tracker_date),
    "due_at": ("due_date", tracker_date),
    "completed_at": ("modified_date", tracker_date),
    "tag_names": ("tags", tag_names),
}


def tie_break(narrow: Sequence[str], wide: Sequence[str], wanted: Sequence[str] = ()) -> list[str]:
    """The tie-break columns for a job reading ``wanted`` fields: the wide ones up to the last that it reads."""
    needed = {_WIDE_SOURCES[f] for f in wanted if f in _WIDE_SOURCES}
    return [*narrow, *wide[: max((i + 1 for i, c in enumerate(wide) if c in needed), default=0)]]


def issue_fields() -> dict[str, Column]:
    """Plain issue fields a metric may ask for, selected before the newest-row pick."""
    return {
        "project": F.col("project"),
        "status": F.col("status"),
        "status_name": F.col("status_extra_info.name"),
        "owner": F.col("owner"),
        "type": F.col("type"),
        "severity": F.col("severity"),
        "priority": F.col("priority"),
        "subject": F.col("subject"),
    }


def _current(rows: DataFrame, projects: DataFrame, fields: dict[str, Column], tie_columns: tuple,
             wanted: Sequence[str], extra_aggs: Sequence[Column] = (),
             extra_inputs: dict[str, Column] | None = None) -> DataFrame:
    names = list(dict.fromkeys(["project", "created_at", *wanted]))
    # Fields parsed from text (dates, tag names) are computed after the pick,
    # on one row per item instead of every raw row; the raw text is carried.
    derived = {n: DERIVED_FIELDS[n] for n in names if n in DERIVED_FIELDS}
    carried = [n for n in names if n not in derived]
    raw = sorted({src for src, _ in derived.values()} - set(ITEM_ORDER) - set(carried))
    staged = rows.select("id", *ITEM_ORDER, F.struct(*tie_break(*tie_columns, names)).alias("_tie"),
                         *[fields[n].alias(n) for n in carried], *raw,
                         *[c.alias(n) for n, c in (extra_inputs or {}).items()])
    later = None
    if not extra_aggs:
        # Only a row of its project's newest snapshot can be current, so other snapshots aren't read but for
        # the ids in them: an item of an ended project may live on elsewhere.
        ends = last_snapshots(projects)
        can_be = F.col("snapshot_id").isin(ends)
        later = (rows.where((F.col("snapshot_id") > min(ends, default=0)) & ~can_be)
                 .select(F.col("id").alias("_later_id"), F.col("snapshot_id").alias("_later_snapshot")))
        staged = staged.where(can_be)
    latest = latest_per_key(staged, ["id"], (*ITEM_ORDER, "_tie"), [*carried, *raw], extra_aggs).drop("_tie")
    latest = latest.select(*[c for c in latest.columns if c not in raw],
                           *[parse(src).alias(n) for n, (src, parse) in derived.items()])
    current = in_project_last_snapshot(latest, projects).where(F.col("created_at").isNotNull())
    if later is None:
        return current
    return current.join(later, (F.col("id") == F.col("_later_id")) & (F.col("_later_snapshot") > F.col("snapshot_id")),
                        "left_anti")


def current_tasks(tasks: DataFrame, projects: DataFrame,
                  fields: Sequence[str] = ("status", "assigned_to", "finished_at"),
                  with_rework: bool = False, finished: Callable[[str], Column] = F.col) -> DataFrame:
    """Current tasks: ``id``, the order columns, ``project``, ``created_at`` and ``fields``.

    With ``with_rework`` a boolean ``is_rework`` is added: the newest row has
    no finish date while an earlier row had one, as ``finished`` reads it from
    the raw text. It needs no window: the newest row is unfinished, so any
    finished row of the task is earlier.
    """
    if not with_rework:
        return _current(tasks, projects, task_fields(), (TASK_TIE_BREAK, TASK_WIDE_TIE_BREAK), fields)
    wanted = [*fields, "finished_date"]
    out = _current(tasks, projects, task_fields(), (TASK_TIE_BREAK, TASK_WIDE_TIE_BREAK), wanted,
                   extra_aggs=[F.count("_finished_any").alias("_finished_rows")],
                   extra_inputs={"_finished_any": finished("finished_date")})
    out = out.withColumn("is_rework", finished("finished_date").isNull() & (F.col("_finished_rows") > 0))
    return out.drop("_finished_rows")


def current_issues(issues: DataFrame, projects: DataFrame,
                   fields: Sequence[str] = ("type", "severity", "priority"),
                   tie_columns: tuple = (ISSUE_TIE_BREAK, ISSUE_WIDE_TIE_BREAK)) -> DataFrame:
    """Current issues: ``id``, the order columns, ``project``, ``created_at`` and ``fields``."""
    return _current(issues, projects, issue_fields(), tie_columns, fields)


def task_status_names(tasks: DataFrame) -> DataFrame:
    """``(project, status, status_name)``: the name of each project's status.

    Taken from the newest task row (by snapshot and fetch time) that names the
    status. The result has one row per status in use, so it is small.
    """
    named = tasks.where(F.col("status_extra_info.name").isNotNull())
    return (named.groupBy("project", "status")
            .agg(F.max(F.struct("snapshot_id", "fetched_at", F.col("status_extra_info.name").alias("n")))
                 .getField("n").alias("status_name")))


def issue_attribute_names(attributes: DataFrame, projects: DataFrame) -> DataFrame:
    """``(kind, project, attribute, name)`` as of each project's newest snapshot.

    Of the attribute rows in that snapshot, the latest fetch names the value.
    """
    last = project_last_snapshot(projects)
    cond = (F.col("project") == F.col("last_project")) & (F.col("snapshot_id") == F.col("last_snapshot_id"))
    in_last = attributes.join(last, cond, "left_semi")
    return (in_last.groupBy("kind", "project", F.col("id").alias("attribute"))
            .agg(F.max(F.struct("fetched_at", "name")).getField("name").alias("name")))


def name_issues(issues: DataFrame, names: DataFrame) -> DataFrame:
    """Add ``type_name``, ``severity_name``, ``priority_name`` to issues.

    Inner joins: an issue lacking any of the three names is left out.
    """
    out = issues
    for kind in ("type", "severity", "priority"):
        lookup = names.where(F.col("kind") == kind).select(
            F.col("project").alias(f"_{kind}_project"), F.col("attribute").alias(f"_{kind}_id"),
            F.col("name").alias(f"{kind}_name"))
        cond = (F.col("project") == F.col(f"_{kind}_project")) & (F.col(kind) == F.col(f"_{kind}_id"))
        out = out.join(lookup, cond, "inner").drop(f"_{kind}_project", f"_{kind}_id")
    return out


def dashboard_tracker_ids(app_users: DataFrame, app_accounts: DataFrame) -> DataFrame:
    """``(user_id, tracker_id)`` for every dashboard user; ``tracker_id`` may be null.

    The tracker id is the user's tracker account, trimmed and read as an
    integer. Copies of an account row count once.
    """
    accounts = (app_accounts.where(F.col("tool_id") == TRACKER_TOOL_ID)
                .select(F.col("user_id").alias("_account_user"),
                        tracker_account_id("account").alias("tracker_id"))
                .distinct())
    users = app_users.select("user_id")
    return (users.join(accounts, F.col("user_id") == F.col("_account_user"), "left")
            .drop("_account_user"))


def per_user(users: DataFrame, per_assignee: DataFrame, zero_fill: Sequence[str] = ()) -> DataFrame:
    """Attach per-assignee aggregates to dashboard users through their tracker id.

    ``per_assignee`` is keyed by ``assigned_to`` and already aggregated, so the
    join carries one row per tracker user, not one per task.
    """
    joined = users.join(per_assignee, F.col("tracker_id") == F.col("assigned_to"), "left")
    for c in zero_fill:
        joined = joined.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("long")))
    return joined.drop("assigned_to", "tracker_id")


def member_entries_of(projects: DataFrame) -> DataFrame:
    """``(member_id, full_name, role, project, snapshot_id, fetched_at)``: one row per listed member.

    Entries with a null member id are skipped.
    """
    return (projects.select(F.col("id").alias("project"), "snapshot_id", "fetched_at",
                            F.explode("members").alias("m"))
            .where(F.col("m.id").isNotNull())
            .select(F.col("m.id").alias("member_id"), F.col("m.full_name").alias("full_name"),
                    F.col("m.role").alias("role"), "project", "snapshot_id", "fetched_at"))
