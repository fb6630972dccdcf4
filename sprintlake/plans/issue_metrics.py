"""Issue metrics: current issues per project by type, severity and priority.

An issue's type, severity and priority names come from the attribute rows of
its project's newest snapshot; issues lacking any of the three are left out.
Names are compared exactly, so ``bug`` or ``Bug `` is not ``Bug``.
"""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sprintlake.functions.ids import id_text
from sprintlake.operators.current import current_issues, issue_attribute_names, name_issues
from sprintlake.operators.groups import alike_word_sets, components
from sprintlake.plans.common import open_tables, sql_current, sql_day
from sprintlake.schemas import PRIORITIES, REPORTED_ISSUE_TYPES, SEVERITIES
from sprintlake.session import saved


def named_current_issues(t) -> DataFrame:
    """Current issues by project, type, severity and priority, counted (``n``) before their names are joined."""
    cur = (current_issues(t.issues, t.projects, ("type", "severity", "priority"))
           .groupBy("project", "type", "severity", "priority").agg(F.count(F.lit(1)).alias("n")))
    return name_issues(cur, issue_attribute_names(t.issue_attributes, t.projects))


def issue_counts_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per project and type name, current issues; closed issues count too."""
    t = open_tables(spark, source_dir)
    return (named_current_issues(t).groupBy("project", "type_name").agg(F.sum("n").alias("issue_count"))
            .select(id_text("project").alias("project_original_id"), "type_name", "issue_count"))


SQL_NAMED_ISSUES = f"""
{sql_current('tracker_issues', 'current_issues')},
attr_names AS (
  SELECT a.kind, a.project, a.id, a.name FROM issue_attributes a
  WHERE a.snapshot_id = (SELECT max(p.snapshot_id) FROM tracker_projects p WHERE p.id = a.project)
  QUALIFY row_number() OVER (PARTITION BY a.kind, a.project, a.id ORDER BY a.fetched_at DESC, a.name DESC) = 1
),
named_issues AS (
  SELECT c.id, c.project, ty.name AS type_name, se.name AS severity_name, pr.name AS priority_name
  FROM current_issues c
  JOIN attr_names ty ON ty.kind = 'type' AND ty.project = c.project AND ty.id = c.type
  JOIN attr_names se ON se.kind = 'severity' AND se.project = c.project AND se.id = c.severity
  JOIN attr_names pr ON pr.kind = 'priority' AND pr.project = c.project AND pr.id = c.priority
)"""

ISSUE_COUNTS_BY_TYPE_SQL = f"""
WITH {SQL_NAMED_ISSUES}
SELECT CAST(project AS VARCHAR) AS project_original_id, type_name, CAST(count(*) AS BIGINT) AS issue_count
FROM named_issues GROUP BY ALL
"""


def _report_grid(projects: DataFrame, grid: list[tuple[str, ...]], names: list[str]) -> DataFrame:
    """Every listed project times a fixed value grid, by exploding a literal array.

    The grid is a constant list of values (at most 45 entries), so this adds a
    bounded number of rows per project without a join.
    """
    cells = F.array(*[F.struct(*[F.lit(v).alias(n) for v, n in zip(cell, names)]) for cell in grid])
    return (projects.select(F.col("id").alias("project")).distinct()
            .select("project", F.inline(cells)))


def issue_counts_by_severity_priority(spark: SparkSession, source_dir: str,
                                      severity: str = "Important", priority: str = "High") -> DataFrame:
    """For one severity and priority, each project's Bug, Enhancement and Question counts.

    Exactly three rows per listed project, zeros included; other types are ignored.
    """
    if severity not in SEVERITIES:
        raise ValueError(f"unknown severity {severity!r}; expected one of {SEVERITIES}")
    if priority not in PRIORITIES:
        raise ValueError(f"unknown priority {priority!r}; expected one of {PRIORITIES}")
    t = open_tables(spark, source_dir)
    picked = named_current_issues(t).where((F.col("severity_name") == severity) & (F.col("priority_name") == priority))
    counts = picked.groupBy("project", "type_name").agg(F.sum("n").alias("issue_count"))
    grid = _report_grid(t.projects, [(ty,) for ty in REPORTED_ISSUE_TYPES], ["type_name"])
    return (grid.join(counts, ["project", "type_name"], "left")
            .select(id_text("project").alias("project_original_id"), "type_name",
                    F.coalesce("issue_count", F.lit(0)).cast("long").alias("issue_count")))


ISSUE_COUNTS_BY_SEVERITY_PRIORITY_SQL = f"""
WITH {SQL_NAMED_ISSUES}
SELECT CAST(p.id AS VARCHAR) AS project_original_id, ty.type_name,
  CAST((SELECT count(*) FROM named_issues n WHERE n.project = p.id AND n.type_name = ty.type_name
        AND n.severity_name = 'Important' AND n.priority_name = 'High') AS BIGINT) AS issue_count
FROM (SELECT DISTINCT id FROM tracker_projects) p,
     (VALUES ('Bug'), ('Enhancement'), ('Question')) ty(type_name)
"""


def issue_type_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every severity and priority at once, each project's Bug, Enhancement and Question counts.

    45 rows per listed project (5 severities x 3 priorities x 3 types), zeros included.
    """
    t = open_tables(spark, source_dir)
    named = named_current_issues(t)
    counts = (named.groupBy("project", "severity_name", "priority_name", "type_name")
              .agg(F.sum("n").alias("issue_count")))
    cells = list(itertools.product(SEVERITIES, PRIORITIES, REPORTED_ISSUE_TYPES))
    grid = _report_grid(t.projects, cells, ["severity_name", "priority_name", "type_name"])
    return (grid.join(counts, ["project", "severity_name", "priority_name", "type_name"], "left")
            .select(id_text("project").alias("project_original_id"), "severity_name", "priority_name",
                    "type_name", F.coalesce("issue_count", F.lit(0)).cast("long").alias("issue_count")))


ISSUE_TYPE_MATRIX_SQL = f"""
WITH {SQL_NAMED_ISSUES},
grid AS (
  SELECT * FROM (VALUES ('Wishlist'), ('Minor'), ('Normal'), ('Important'), ('Critical')) s(severity_name),
                (VALUES ('Low'), ('Normal'), ('High')) q(priority_name),
                (VALUES ('Bug'), ('Enhancement'), ('Question')) y(type_name)
)
SELECT CAST(p.id AS VARCHAR) AS project_original_id, g.severity_name, g.priority_name, g.type_name,
  CAST((SELECT count(*) FROM named_issues n WHERE n.project = p.id AND n.type_name = g.type_name
        AND n.severity_name = g.severity_name AND n.priority_name = g.priority_name) AS BIGINT) AS issue_count
FROM (SELECT DISTINCT id FROM tracker_projects) p, grid g
"""


def duplicate_issue_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current issues of a project whose subjects say nearly the same, by group, for triage to merge.

    Subjects are compared by their distinct words, whatever their case, order
    and punctuation: 80% of the words that two have together must be in both.
    A group is named by its smallest issue id. Issues without words are in none.
    """
    t = open_tables(spark, source_dir)
    words = F.array_sort(F.array_distinct(F.regexp_extract_all(F.lower("subject"), F.lit(r"[\p{L}\p{Nd}]+"), F.lit(0))))
    issues = saved(current_issues(t.issues, t.projects, ("subject",), (("project", "subject", "created_date"), ()))
                   .select("id", "project", words.alias("words")).where(F.size("words") > 0))
    # Issues with the same words are one from here on, named by the smallest id.
    sets = saved(issues.groupBy("project", "words").agg(F.min("id").alias("name"), F.count(F.lit(1)).alias("issues")))
    groups = components(alike_word_sets(sets.select(F.col("name").alias("id"), "project", "words"), "project"))
    named = sets.join(groups, F.col("name") == F.col("id"), "left").select(
        "project", "words", "issues", F.coalesce("component", "name").alias("first"))
    sizes = named.groupBy("first").agg(F.sum("issues").alias("group_size")).where("group_size > 1")
    return (issues.join(named.join(sizes, "first"), ["project", "words"])
            .select(id_text("project").alias("project_original_id"), id_text("id").alias("issue_original_id"),
                    id_text("first").alias("group_original_id"), "group_size"))


DUPLICATE_ISSUE_GROUPS_SQL = f"""
WITH RECURSIVE latest AS (
  SELECT * FROM tracker_issues
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY snapshot_id DESC, fetched_at DESC, modified_date DESC,
    project DESC NULLS LAST, subject DESC NULLS LAST, created_date DESC NULLS LAST) = 1
),
issues AS (
  SELECT id, project, list_distinct(regexp_extract_all(lower(subject), '[\\p{{L}}\\p{{Nd}}]+')) AS words
  FROM latest l WHERE snapshot_id = (SELECT max(p.snapshot_id) FROM tracker_projects p WHERE p.id = l.project)
    AND {sql_day('created_date')} IS NOT NULL
),
links AS (
  SELECT x.id AS a, y.id AS b FROM issues x JOIN issues y ON x.project = y.project
  WHERE len(x.words) > 0 AND len(y.words) > 0 AND 5 * len(list_intersect(x.words, y.words))
    >= 4 * (len(x.words) + len(y.words) - len(list_intersect(x.words, y.words)))
),
reached AS (SELECT a, b FROM links UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
firsts AS (SELECT a AS id, min(b) AS first, count(*) AS group_size FROM reached GROUP BY a)
SELECT CAST(i.project AS VARCHAR) AS project_original_id, CAST(i.id AS VARCHAR) AS issue_original_id,
  CAST(f.first AS VARCHAR) AS group_original_id, f.group_size
FROM issues i JOIN firsts f ON f.id = i.id WHERE f.group_size > 1
"""
