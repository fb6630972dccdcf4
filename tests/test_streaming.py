"""Streaming jobs: any batching and order of landed files gives the batch result,
and a rerun after more files land continues without counting anything twice."""

import os
import tempfile
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.sql import functions as F

from sprintlake.plans import issue_metrics, task_metrics
from sprintlake.sources.tables import read_table
from sprintlake.streaming import metrics
from tests.oracle import assert_same, data_dir

TABLES = ("tracker_projects", "tracker_tasks", "tracker_issues", "issue_attributes")


def _land(spark, src, dst, parts):
    """Land each table as a folder of files, one per hash bucket in ``parts``."""
    for name in TABLES:
        df = read_table(spark, src, name).withColumn("_bucket", F.abs(F.xxhash64("id", "fetched_at")) % 3)
        for b in parts:
            (df.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.mode("append")
             .parquet(os.path.join(dst, f"{name}.parquet")))


def test_streams_match_batch_results_across_batches_and_restarts(spark):
    src = data_dir("odd")
    landing = tempfile.mkdtemp(prefix="landing-")
    _land(spark, src, landing, [2, 0])
    metrics.stream_status_counts_per_project(spark, landing, max_files_per_batch=1).collect()
    metrics.stream_reworks_per_project(spark, landing, max_files_per_batch=1).collect()
    metrics.stream_issue_counts_by_type(spark, landing, max_files_per_batch=1).collect()
    _land(spark, src, landing, [1])
    # Reruns resume from their checkpoints and see only the new files.
    assert_same(metrics.stream_status_counts_per_project(spark, landing, max_files_per_batch=2), src,
                task_metrics.STATUS_COUNTS_PER_PROJECT_SQL)
    assert_same(metrics.stream_reworks_per_project(spark, landing, max_files_per_batch=2), src,
                task_metrics.REWORKS_PER_PROJECT_SQL)
    assert_same(metrics.stream_issue_counts_by_type(spark, landing, max_files_per_batch=2), src,
                issue_metrics.ISSUE_COUNTS_BY_TYPE_SQL)


def test_keys_of_a_block_are_taken_together():
    state = SimpleNamespace(exists=False)
    state.update = lambda value: vars(state).update(exists=True, get=value)

    def changes(*rows):
        frame = pd.DataFrame(rows, columns=["kind", "key", "rank", "entry", "mark"])
        return sorted(tuple(x) for out in metrics.changed_entries((0,), iter([frame]), state) for x in out.values.tolist())

    first = [("task", "1", "b", "open", True), ("task", "2", "a", "open", True), ("task", "3", "a", "open", False)]
    assert changes(*first) == [("task", "open", 2)]
    # An older row changes nothing, a newer one takes the old entry back, and a mark makes an entry count.
    assert changes(("task", "1", "a", "done", True), ("task", "2", "b", "done", True), ("task", "3", "", None, True)) == [("task", "done", 1)]
    assert changes(("task", "1", "c", None, False)) == [("task", "open", -1)]


def test_continuous_load_equals_batch_load(spark):
    from sprintlake.plans import warehouse
    from sprintlake.sources.warehouse import WarehouseStore
    from sprintlake.streaming.loads import stream_snapshot_load
    from tests.test_warehouse import _snapshot

    src = data_dir("sf0.001")
    landing = tempfile.mkdtemp(prefix="landing-load-")
    tables = ("tracker_projects", "tracker_tasks", "tracker_stories", "tracker_epics", "tracker_issues",
              "issue_attributes")
    streamed = tempfile.mkdtemp(prefix="wh-stream-")
    for parts in ([0, 2], [1]):
        for name in tables:
            df = read_table(spark, src, name).withColumn("_bucket", F.abs(F.xxhash64("id", "fetched_at")) % 3)
            for b in parts:
                (df.where(F.col("_bucket") == b).drop("_bucket").coalesce(1).write.mode("append")
                 .parquet(os.path.join(landing, f"{name}.parquet")))
        # Each round of landed files is picked up by rerunning the stream on the same warehouse.
        stream_snapshot_load(spark, landing, warehouse=streamed, max_files_per_batch=2)
    batch = tempfile.mkdtemp(prefix="wh-batch-")
    warehouse.run_load(spark, landing, batch)
    names = [*warehouse.STORED_TABLES, "load_manifest"]
    # Versions are numbered as they arrive, so the numbers themselves may differ.
    assert _snapshot(WarehouseStore(spark, streamed), spark, names, with_keys=False) == \
        _snapshot(WarehouseStore(spark, batch), spark, names, with_keys=False)


@pytest.mark.parametrize(("job", "sql"), [("status_counts_per_project", task_metrics.STATUS_COUNTS_PER_PROJECT_SQL),
                                          ("issue_counts_by_type", issue_metrics.ISSUE_COUNTS_BY_TYPE_SQL)])
def test_first_rows_are_counted_without_python(spark, monkeypatch, tmp_path, job, sql):
    """However many rows have landed at once, only keys that an earlier batch holds too are compared one by one."""
    compared = []
    monkeypatch.setattr(metrics, "changes_of_block", lambda *frames: compared.append(frames))
    monkeypatch.setattr(metrics, "changed_entries", lambda *block: compared.append(block))
    src = tmp_path / "landed"
    src.mkdir()
    for name in TABLES:
        (src / f"{name}.parquet").symlink_to(f"{data_dir('odd')}/{name}.parquet")
    assert_same(getattr(metrics, f"stream_{job}")(spark, str(src)), data_dir("odd"), sql)
    root = metrics.stream_dir(spark, str(src), job)
    newest = spark.read.parquet(f"{root}/newest")
    assert newest.count() == newest.select("kind", "key").distinct().count()
    assert not compared
