"""Forecasts, the audit of the stored warehouse and the scans behind current items, on small rows made up for the test."""

import itertools
import os
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from sprintlake.operators.current import current_tasks
from sprintlake.plans import progress
from sprintlake.plans.verification import ROW_COUNTS, verify_warehouse
from sprintlake.plans.warehouse import committed_runs, run_load
from sprintlake.sources.tables import TrackerTables
from sprintlake.sources.warehouse import WarehouseStore
from tests.oracle import data_dir


@pytest.mark.parametrize("weekly", [[1], [0, 3], [2, 0, 5], [1, 1, 4]])
@pytest.mark.parametrize("chance", [0.5, 0.85])
def test_forecast_equals_all_draws(weekly, chance):
    for open_tasks in (1, 2, 7):
        weeks = progress.weeks_needed(open_tasks, weekly, chance)
        if weeks > 9:
            continue

        def done(n):
            draws = list(itertools.product(weekly, repeat=n))
            return sum(sum(d) >= open_tasks for d in draws) / len(draws)

        assert done(weeks) >= chance - 1e-9
        assert done(weeks - 1) <= chance + 1e-9


def test_forecast_without_work_or_pace():
    assert progress.weeks_needed(0, [], 0.5) == 0
    assert progress.weeks_needed(3, [], 0.5) is None
    assert progress.weeks_needed(3, [0, 0], 0.5) is None
    assert progress.weeks_needed(5000, [1], 0.85) == 5000


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_forecast_covers_projects_with_current_tasks(spark, source):
    t = TrackerTables(spark, data_dir(source))
    current = current_tasks(t.tasks, t.projects, ("finished_at",)).groupBy("project").agg(
        F.count_if(F.col("finished_at").isNull()).alias("n")).collect()
    rows = progress.completion_forecast_per_project(spark, data_dir(source)).collect()
    assert {r.project_original_id: r.open_tasks for r in rows} == {str(r.project): r.n for r in current}
    for r in rows:
        assert (r.weeks_p50 == 0) == (r.open_tasks == 0)
        assert r.weeks_p50 is None or r.weeks_p50 <= r.weeks_p85


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_every_landed_row_is_accounted_for(spark, source):
    t = TrackerTables(spark, data_dir(source))
    rows = verify_warehouse(spark, data_dir(source), None).collect()
    assert sum(r.landed_rows for r in rows) == t.tasks.count() + t.issues.count()
    for r in rows:
        assert r.landed_rows == sum(r[c] for c in ROW_COUNTS[1:])
        assert r.broken_keys == 0


def test_audit_names_a_load_with_missing_rows(spark):
    source, folder = data_dir("sf0.001"), tempfile.mkdtemp(prefix="wh-audit-")
    run_load(spark, source, folder, snapshots=[1, 2])
    run = committed_runs(spark, folder).where("load_id = 2").first().run_id
    store = WarehouseStore(spark, folder, run)
    rows = spark.read.parquet(f"{store.path('fact_tasks')}/load_id=2/run_id={run}").limit(5).withColumn("load_id", F.lit(2))
    store.write_loads(spark.createDataFrame(rows.collect(), rows.schema), "fact_tasks")
    with pytest.raises(ValueError, match="fact_tasks of load 2"):
        verify_warehouse(spark, source, folder)


def test_current_tasks_skip_files_of_other_snapshots(spark):
    t = TrackerTables(spark, data_dir("sf0.001"))
    path = os.path.join(tempfile.mkdtemp(prefix="landed-"), "tasks")
    t.tasks.write.partitionBy("snapshot_id").parquet(path)
    landed = spark.read.schema(t.tasks.schema).parquet(path)
    # All projects end in the newest snapshot here.
    projects = t.projects.withColumn("snapshot_id", F.lit(6).cast("long"))
    plan = current_tasks(landed, projects, ("status",))._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^\]]*\(snapshot_id#\d+L = 6\)", plan)


def test_item_that_left_an_ended_project_is_not_current_there(spark):
    projects = spark.createDataFrame([(1, 1), (2, 1), (2, 2), (2, 3), (3, 3)], "id long, snapshot_id long")
    t = TrackerTables(spark, data_dir("sf0.001"))
    row = t.tasks.where(F.substring("created_date", 1, 4) == "2026").limit(1).drop("id", "project", "snapshot_id")
    # Task 10 stayed in the ended project 1, 11 moved on to project 2 and vanished, 12 is in the newest snapshot.
    places = spark.createDataFrame([(10, 1, 1), (11, 1, 1), (11, 2, 2), (12, 2, 3)], "id long, project long, snapshot_id long")
    tasks = spark.createDataFrame(row.collect(), row.schema).crossJoin(places)
    assert sorted(r.id for r in current_tasks(tasks, projects, ("status",)).collect()) == [10, 12]
