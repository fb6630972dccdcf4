"""Data-quality report: how many raw rows break each integrity rule the warehouse relies on.

Each rule is a lookup or a filter with a global count, so every rule yields
exactly one row, zero included. Lookups are reduced to distinct keys first, so
no side carries more than one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.dates import tracker_date
from sprintlake.functions.ids import tracker_account_id
from sprintlake.operators.current import member_entries_of
from sprintlake.plans.common import open_tables, sql_day


def _count(rows: DataFrame, table: str, rule: str) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), "violations")


def _missing(rows: DataFrame, keys: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    cond = None
    for left, right in pairs:
        c = F.col(left) == F.col(right)
        cond = c if cond is None else cond & c
    return rows.join(keys, cond, "left_anti")


def _flag(rows: DataFrame, keys: DataFrame, pairs: list[tuple[str, str]], flag: str) -> DataFrame:
    """The rows with a flag that is null where their key is missing; ``keys`` are distinct, so no row is multiplied."""
    cond = F.lit(True)
    for left, right in pairs:
        cond = cond & (F.col(left) == F.col(right))
    return rows.join(keys.withColumn(flag, F.lit(True)), cond, "left").drop(*[right for _, right in pairs])


def violation_counts(t) -> DataFrame:
    tasks, projects, stories, epics = t.tasks, t.projects, t.stories, t.epics
    project_keys = projects.select(F.col("id").alias("p_id"), F.col("snapshot_id").alias("p_snap")).distinct()
    story_keys = stories.select(F.col("id").alias("s_id"), F.col("snapshot_id").alias("s_snap")).distinct()
    member_keys = (member_entries_of(projects)
                   .select(F.col("member_id").alias("m_id"), F.col("snapshot_id").alias("m_snap")).distinct())
    epic_keys = epics.select(F.col("id").alias("e_id"), F.col("project").alias("e_project"),
                             F.col("snapshot_id").alias("e_snap")).distinct()
    attr_keys = t.issue_attributes.select(F.col("kind").alias("a_kind"), F.col("id").alias("a_id"),
                                          F.col("project").alias("a_project"),
                                          F.col("snapshot_id").alias("a_snap")).distinct()

    # One pass over tasks for all rules on single rows.
    flagged = _flag(tasks, project_keys, [("project", "p_id"), ("snapshot_id", "p_snap")], "_project_found")
    flagged = _flag(flagged, story_keys, [("user_story", "s_id"), ("snapshot_id", "s_snap")], "_story_found")
    flagged = _flag(flagged, member_keys, [("assigned_to", "m_id"), ("snapshot_id", "m_snap")], "_member_found")
    broken = {
        "invalid_created_date": tracker_date("created_date").isNull(),
        "unknown_project": F.col("_project_found").isNull(),
        "unknown_story": F.col("user_story").isNotNull() & F.col("_story_found").isNull(),
        "unknown_assignee": F.col("assigned_to").isNotNull() & F.col("_member_found").isNull(),
    }
    counts = flagged.agg(*[F.count_if(is_broken).alias(rule) for rule, is_broken in broken.items()])
    rules = [counts.select(F.explode(F.array(*[
        F.struct(F.lit("tracker_tasks").alias("table_name"), F.lit(rule).alias("rule"), F.col(rule).alias("violations"))
        for rule in broken])).alias("r")).select("r.*")]
    copies = (tasks.groupBy(*tasks.columns).agg(F.count(F.lit(1)).alias("n"))
              .agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("violations"))
              .select(F.lit("tracker_tasks").alias("table_name"), F.lit("repeated_row").alias("rule"), "violations"))
    rules.append(copies)
    rules.append(_count(_missing(stories.where(F.col("epic").isNotNull()), epic_keys,
                                 [("epic", "e_id"), ("project", "e_project"), ("snapshot_id", "e_snap")]),
                        "tracker_stories", "unknown_epic"))
    # One pass over issues: left joins to distinct attribute keys (so no row is
    # multiplied) set a found-flag per kind; a row missing any kind counts once.
    flagged = t.issues
    for kind in ("type", "severity", "priority"):
        keys = (attr_keys.where(F.col("a_kind") == kind)
                .select(F.col("a_id").alias(f"_{kind}_id"), F.col("a_project").alias(f"_{kind}_project"),
                        F.col("a_snap").alias(f"_{kind}_snap"), F.lit(True).alias(f"_{kind}_found")))
        cond = ((F.col(kind) == F.col(f"_{kind}_id")) & (F.col("project") == F.col(f"_{kind}_project"))
                & (F.col("snapshot_id") == F.col(f"_{kind}_snap")))
        flagged = flagged.join(keys, cond, "left")
    found_all = F.coalesce(F.col("_type_found") & F.col("_severity_found") & F.col("_priority_found"), F.lit(False))
    rules.append(_count(flagged.where(~found_all), "tracker_issues", "unknown_attribute"))
    members_any = member_entries_of(projects).select(F.col("member_id").alias("any_id")).distinct()
    accounts = (t.app_accounts.where(F.col("tool_id") == 1)
                .withColumn("_tracker_id", tracker_account_id("account")))
    rules.append(_count(_missing(accounts, members_any, [("_tracker_id", "any_id")]), "app_accounts", "unknown_account"))
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


def constraint_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per (table, rule) with the number of raw rows breaking it, zeros included."""
    return violation_counts(open_tables(spark, source_dir))


CONSTRAINT_VIOLATIONS_SQL = f"""
WITH members AS (
  SELECT DISTINCT m.id AS member_id, p.snapshot_id FROM tracker_projects p, unnest(p.members) AS u(m)
  WHERE m.id IS NOT NULL
)
SELECT 'tracker_tasks' AS table_name, 'invalid_created_date' AS rule,
  CAST((SELECT count(*) FROM tracker_tasks WHERE {sql_day('created_date')} IS NULL) AS BIGINT) AS violations
UNION ALL SELECT 'tracker_tasks', 'unknown_project', CAST((SELECT count(*) FROM tracker_tasks t WHERE NOT EXISTS
  (SELECT 1 FROM tracker_projects p WHERE p.id = t.project AND p.snapshot_id = t.snapshot_id)) AS BIGINT)
UNION ALL SELECT 'tracker_tasks', 'unknown_story', CAST((SELECT count(*) FROM tracker_tasks t WHERE t.user_story IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tracker_stories s WHERE s.id = t.user_story AND s.snapshot_id = t.snapshot_id)) AS BIGINT)
UNION ALL SELECT 'tracker_tasks', 'unknown_assignee', CAST((SELECT count(*) FROM tracker_tasks t WHERE t.assigned_to IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = t.assigned_to AND m.snapshot_id = t.snapshot_id)) AS BIGINT)
UNION ALL SELECT 'tracker_tasks', 'repeated_row',
  CAST((SELECT count(*) FROM tracker_tasks) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tracker_tasks)) AS BIGINT)
UNION ALL SELECT 'tracker_stories', 'unknown_epic', CAST((SELECT count(*) FROM tracker_stories s WHERE s.epic IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM tracker_epics e WHERE e.id = s.epic AND e.project = s.project
                  AND e.snapshot_id = s.snapshot_id)) AS BIGINT)
UNION ALL SELECT 'tracker_issues', 'unknown_attribute', CAST((SELECT count(*) FROM tracker_issues i WHERE
  NOT EXISTS (SELECT 1 FROM issue_attributes a WHERE a.kind = 'type' AND a.id = i.type AND a.project = i.project
              AND a.snapshot_id = i.snapshot_id)
  OR NOT EXISTS (SELECT 1 FROM issue_attributes a WHERE a.kind = 'severity' AND a.id = i.severity
              AND a.project = i.project AND a.snapshot_id = i.snapshot_id)
  OR NOT EXISTS (SELECT 1 FROM issue_attributes a WHERE a.kind = 'priority' AND a.id = i.priority
              AND a.project = i.project AND a.snapshot_id = i.snapshot_id)) AS BIGINT)
UNION ALL SELECT 'app_accounts', 'unknown_account', CAST((SELECT count(*) FROM app_accounts a WHERE a.tool_id = 1
  AND NOT EXISTS (SELECT 1 FROM members m WHERE m.member_id = try_cast(trim(a.account) AS BIGINT))) AS BIGINT)
"""
