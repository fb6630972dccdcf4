"""Stored summaries: read instead of the tasks, and made anew only for loads that changed."""

from pyspark.sql import functions as F

from sprintlake.plans import summaries
from sprintlake.plans.task_metrics import status_counts_all_versions
from sprintlake.sources.tables import TrackerTables
from sprintlake.sources.warehouse import WarehouseStore
from tests.oracle import data_dir


def _stored(store):
    rows = store.read(summaries.STATUS_TABLE, summaries.STATUS_COUNTS)
    return {(r.load_id, r.run_id) for r in rows.select("load_id", "run_id").distinct().collect()}


def test_the_longest_span_equals_counts_over_all_versions(spark, tmp_path):
    src = data_dir("sf0.001")
    spans = summaries.status_counts_between_loads(spark, src, str(tmp_path))
    first, last = spans.agg(F.min("first_load"), F.max("last_load")).first()
    whole = spans.where((F.col("first_load") == first) & (F.col("last_load") == last)).drop("first_load", "last_load")
    assert sorted(map(str, whole.collect())) == sorted(map(str, status_counts_all_versions(spark, src).collect()))


def test_only_loads_with_new_rows_are_summarised_again(spark, tmp_path):
    t = TrackerTables(spark, data_dir("sf0.001"))
    loads = sorted(r[0] for r in t.tasks.select("snapshot_id").distinct().collect())
    late = (F.col("snapshot_id") == loads[1]) & (F.col("id") % 2 == 0)
    summaries.summarise_statuses(WarehouseStore(spark, str(tmp_path)), t.tasks.where(~late), t.projects)
    before = _stored(WarehouseStore(spark, str(tmp_path)))
    summaries.summarise_statuses(WarehouseStore(spark, str(tmp_path)), t.tasks.where(~late), t.projects)
    assert _stored(WarehouseStore(spark, str(tmp_path))) == before
    summaries.summarise_statuses(WarehouseStore(spark, str(tmp_path)), t.tasks, t.projects)
    assert {load for load, _ in _stored(WarehouseStore(spark, str(tmp_path))) - before} == {loads[1]}


def test_a_load_without_known_projects_has_no_counts_and_is_not_read_again(spark, tmp_path):
    t = TrackerTables(spark, data_dir("sf0.001"))
    for _ in range(2):
        summaries.summarise_statuses(WarehouseStore(spark, str(tmp_path)), t.tasks, t.projects.where("false"))
    rows = WarehouseStore(spark, str(tmp_path)).read(summaries.STATUS_TABLE, summaries.STATUS_COUNTS)
    assert rows.where("project is not null").isEmpty()
    assert rows.count() == t.tasks.select("snapshot_id").distinct().count()
