"""Semantics on small tables built here, including odd rows.

All tracker rows below are made up for the tests.
"""

import datetime
import math
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from sprintlake.functions.dates import tracker_date, week_start
from sprintlake.functions.numbers import rounded_ratio
from sprintlake.plans import task_metrics
from sprintlake.schemas import TABLE_SCHEMAS
from tests.oracle import data_dir


def ts(day, hour=2):
    return datetime.datetime(2026, 6, day, hour, 0, 0)


def task(id_, snap, fetched, project, status, name, created, finished=None, assigned=None, modified=None,
         tags=None):
    return (id_, snap, fetched, project, f"Task {id_}", status, {"name": name}, assigned, None, None, False,
            created, modified or created, finished, None, tags)


@pytest.fixture(scope="module")
def small(spark):
    """Two projects over three weekly snapshots; project 2 is deleted after snapshot 1."""
    root = tempfile.mkdtemp(prefix="small-")
    members = [(10, "Ann", 1), (11, "Bob ", 2)]
    roles = [(1, "Dev"), (2, "QA")]
    projects = [(1, s, ts(1 + 7 * (s - 1)), "Alpha", None, members, roles) for s in (1, 2, 3)]
    projects += [(2, 1, ts(1), " ", "Beta project", members[:1], roles[:1])]
    c = "2026-05-01T09:30:00.000Z"
    tasks = [
        # done, then reopened: a rework
        task(100, 1, ts(1), 1, 3, "Done", c, "2026-05-07T17:00:00.000Z", 10),
        task(100, 2, ts(8), 1, 2, "In progress", c, None, 10, "2026-06-05T00:00:00.000Z"),
        task(100, 3, ts(15), 1, 2, "In progress", c, None, 10, "2026-06-05T00:00:00.000Z"),
        # done, open, done again: not a rework
        task(101, 1, ts(1), 1, 3, "Done", c, "2026-05-03T00:00:00.000Z", 11),
        task(101, 2, ts(8), 1, 2, "In progress", c, None, 11, "2026-06-06T00:00:00.000Z"),
        task(101, 3, ts(15), 1, 3, "Done", c, "2026-06-10T00:00:00.000Z", 11, "2026-06-10T00:00:00.000Z"),
        # unusable creation date: never current
        task(102, 3, ts(15), 1, 1, "New", "n/a"),
        # vanished after snapshot 1: not current
        task(103, 1, ts(1), 1, 1, "New", c),
        # late re-fetch of snapshot 2 after snapshot 3 began: must not win
        task(104, 3, ts(15), 1, 1, "New", c, None, 10, "2026-06-01T00:00:00.000Z"),
        task(104, 2, ts(16), 1, 3, "Done", c, "2026-06-02T00:00:00.000Z", 10, "2026-06-02T00:00:00.000Z"),
        # two rows equal in order but not in content: the assigned one wins
        task(105, 3, ts(15), 1, 1, "New", c, None, None),
        task(105, 3, ts(15), 1, 1, "New", c, None, 11),
        # exact repeat
        task(106, 3, ts(15), 1, 1, "New", c, None, 10, None, [["UI", None], ["ui", "red"], [], [None, None]]),
        task(106, 3, ts(15), 1, 1, "New", c, None, 10, None, [["UI", None], ["ui", "red"], [], [None, None]]),
        # project 2 exists only in snapshot 1, which is its newest: its task is current
        task(200, 1, ts(1), 2, 7, "Open", c, None, 10),
    ]
    data = {"tracker_projects": projects, "tracker_tasks": tasks}
    for name, ddl in TABLE_SCHEMAS.items():
        rows = data.get(name, [])
        spark.createDataFrame(rows, ddl).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_status_counts_follow_current_rows(spark, small):
    got = _rows(task_metrics.status_counts_per_project(spark, small))
    # Current in project 1: 100 (In progress), 101 (Done), 104 (New), 105 (New), 106 (New); project 2: 200.
    assert got == [("1", "Done", 1), ("1", "In progress", 1), ("1", "New", 3), ("2", "Open", 1)]


def test_reworks_count_tasks_not_reopenings(spark, small):
    # 100 is reworked; 101 was finished again. 104's late row belongs to snapshot 2, which precedes its
    # newest (unfinished) row, so it counts as reworked too.
    assert _rows(task_metrics.reworks_per_project(spark, small)) == [("1", 2), ("2", 0)]


def test_tie_rows_prefer_values_over_nulls(spark, small):
    got = dict(task_metrics.assignee_counts_per_project(spark, small)
               .select("user_id", "total_cards").where("project_original_id = '1'").collect())
    assert got == {"10": 3, "11": 2}


def test_tags_are_exact_and_counted_once(spark, small):
    assert _rows(task_metrics.tag_counts_per_project(spark, small)) == [("1", "UI", 1), ("1", "ui", 1)]


def test_tracker_dates(spark):
    cases = [("2025-03-01T23:30:00.000-03:00", datetime.date(2025, 3, 1)), ("2019-12-31T10:00:00Z", None),
             ("2025-02-31", None), ("2025-13-45T00:00:00Z", None), ("31/02/2025", None), ("", None), (None, None),
             ("2099-12-31", datetime.date(2099, 12, 31)), ("2100-01-01", None), ("2024-1-05", None)]
    df = spark.createDataFrame([(s,) for s, _ in cases], "s string")
    got = [r.d for r in df.select(tracker_date("s").alias("d")).collect()]
    assert got == [d for _, d in cases]


def test_week_start_is_monday(spark):
    df = spark.createDataFrame([(datetime.date(2026, 6, d),) for d in range(1, 15)], "d date")
    for r in df.select("d", week_start("d").alias("w")).collect():
        assert r.w.weekday() == 0 and 0 <= (r.d - r.w).days < 7


def test_rounding_is_half_away_from_zero(spark):
    cases = [(603, 200, 3, 1.01), (-603, 200, 3, -1.01), (1, 8, 1, 0.13), (-1, 8, 1, -0.13), (5, 3, 1, 1.67),
             (0, 5, 1, 0.0), (7, 0, 1, None)]
    df = spark.createDataFrame([(s, n) for s, n, _, _ in cases], "s long, n long")
    for (s, n, div, want), r in zip(cases, df.collect()):
        got = df.where((F.col("s") == s) & (F.col("n") == n)).select(rounded_ratio("s", "n", div).alias("x")).first().x
        assert got == want, (s, n, div, got)


@pytest.mark.parametrize("source", ["sf0.01", "odd"])
def test_approximate_figures_are_within_their_bounds(spark, source):
    src = data_dir(source)
    from sprintlake.operators.current import current_tasks
    from sprintlake.sources.tables import TrackerTables

    t = TrackerTables(spark, src)
    cur = current_tasks(t.tasks, t.projects, ("assigned_to", "finished_at"))
    exact = {r.p: r.n for r in cur.groupBy(F.col("project").cast("string").alias("p"))
             .agg(F.count_distinct("assigned_to").alias("n")).collect()}
    for r in task_metrics.approx_active_assignees_per_project(spark, src).collect():
        n = exact[r.project_original_id]
        assert abs(r.assignee_estimate - n) <= (1 if n < 20 else 0.05 * n)
    days = {}
    for r in cur.where("finished_at is not null").select(
            F.col("project").cast("string").alias("p"), F.datediff("finished_at", "created_at").alias("d")).collect():
        days.setdefault(r.p, []).append(r.d)
    for r in task_metrics.approx_completion_days_median_per_project(spark, src).collect():
        values = sorted(days[r.project_original_id])
        n = len(values)
        assert r.completed_count == n
        target = math.ceil(n / 2)
        slack = max(1, int(0.01 * n))
        ranks = [i + 1 for i, v in enumerate(values) if v == r.median_days]
        assert any(abs(k - target) <= slack for k in ranks)
