"""Shared parameters, checks and reference-SQL fragments of the jobs."""

from __future__ import annotations

import datetime

from pyspark.sql import SparkSession

from sprintlake.session import apply_job_conf
from sprintlake.sources.tables import TrackerTables

# The dashboard's default report period: the first half of 2026, both ends included.
DEFAULT_PERIOD_START = datetime.date(2026, 1, 1)
DEFAULT_PERIOD_END = datetime.date(2026, 6, 30)


def open_tables(spark: SparkSession, source_dir: str) -> TrackerTables:
    apply_job_conf(spark)
    return TrackerTables(spark, source_dir)


def check_period(start, end) -> tuple[datetime.date, datetime.date]:
    """Validate a report period before any plan is built."""
    if start is None or end is None:
        raise ValueError("a period needs both a start and an end date")
    if isinstance(start, str):
        start = datetime.date.fromisoformat(start)
    if isinstance(end, str):
        end = datetime.date.fromisoformat(end)
    if start > end:
        raise ValueError(f"period start {start} is after its end {end}")
    return start, end


# ---- DuckDB reference SQL fragments -------------------------------------------------
# The reference SQL states each job's result independently of the Spark plan
# (windows and correlated subqueries instead of aggregates and semi-joins); the
# tests run it on DuckDB over the same tables and compare.


def sql_day(expr: str) -> str:
    """DuckDB: the calendar day of an ISO date text, or NULL."""
    head = f"substr({expr}, 1, 10)"
    return (f"(CASE WHEN regexp_full_match({head}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"AND try_cast({head} AS DATE) BETWEEN DATE '2020-01-01' AND DATE '2099-12-31' "
            f"THEN try_cast({head} AS DATE) END)")


# Tie-break after (snapshot_id, fetched_at, modified_date): fixed raw columns, NULL last.
SQL_TIE_BREAK = {
    "tracker_tasks": ("project", "status", "status_extra_info", "assigned_to", "user_story",
                      "user_story_extra_info", "finished_date", "created_date", "due_date", "is_blocked", "tags",
                      "subject"),
    "tracker_issues": ("project", "status", "status_extra_info", "owner", "type", "severity", "priority",
                       "created_date", "subject"),
}


def sql_tie_break(table: str) -> str:
    return ", ".join(f"{c} DESC NULLS LAST" for c in SQL_TIE_BREAK[table])


def sql_current(table: str, name: str) -> str:
    """DuckDB CTEs ``{name}``: current rows of a tracker item table, with day columns."""
    return f"""
{name}_latest AS (
  SELECT * FROM {table}
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, fetched_at DESC, modified_date DESC,
                                                      {sql_tie_break(table)}) = 1
),
{name} AS (
  SELECT l.*, {sql_day('l.created_date')} AS created_day
  FROM {name}_latest l
  WHERE l.snapshot_id = (SELECT max(p.snapshot_id) FROM tracker_projects p WHERE p.id = l.project)
    AND {sql_day('l.created_date')} IS NOT NULL
)"""


SQL_TRACKER_IDS = """
tracker_ids AS (
  SELECT u.user_id, a.tracker_id
  FROM app_users u
  LEFT JOIN (SELECT DISTINCT user_id, try_cast(trim(account) AS BIGINT) AS tracker_id
             FROM app_accounts WHERE tool_id = 1) a ON a.user_id = u.user_id
)"""

SQL_STATUS_NAMES = """
status_names AS (
  SELECT project, status, status_extra_info.name AS status_name
  FROM tracker_tasks WHERE status_extra_info.name IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY project, status
                             ORDER BY snapshot_id DESC, fetched_at DESC, status_extra_info.name DESC) = 1
)"""


def sql_round2(total: str, count: str) -> str:
    """DuckDB: total/count rounded half away from zero to 2 decimals, exactly."""
    return (f"(CASE WHEN {count} > 0 THEN CAST(sign({total}) * ((200 * abs({total}) + {count}) // (2 * {count})) "
            f"AS DOUBLE) / 100 END)")
