"""The ingest report counts rows read, exact repeats and quarantined rows per snapshot."""

import os
import tempfile

from sprintlake.plans import staging
from sprintlake.plans.common import sql_day
from tests.oracle import data_dir, duckdb_rows


def _report(spark, wh, name):
    rows = spark.read.parquet(os.path.join(wh, f"ingest_report_{name}")).collect()
    return {r.snapshot_id: (r.rows_read, r.repeated_rows, r.quarantined_rows) for r in rows}


def test_task_and_story_reports(spark):
    src = data_dir("odd")
    wh = tempfile.mkdtemp(prefix="wh-staging-")
    staging.ingest_task_snapshots(spark, src, warehouse=wh).count()
    staging.ingest_story_snapshots(spark, src, warehouse=wh).count()
    _, tasks = duckdb_rows(src, f"""
        SELECT snapshot_id, count(*),
          count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tracker_tasks d WHERE d.snapshot_id = t.snapshot_id)),
          (SELECT count(*) FROM (SELECT DISTINCT * FROM tracker_tasks d WHERE d.snapshot_id = t.snapshot_id)
           WHERE {sql_day('created_date')} IS NULL)
        FROM tracker_tasks t GROUP BY snapshot_id""")
    assert _report(spark, wh, "tasks") == {r[0]: tuple(r[1:]) for r in tasks}
    _, stories = duckdb_rows(src, """
        SELECT snapshot_id, count(*),
          count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM tracker_stories d WHERE d.snapshot_id = t.snapshot_id)),
          0
        FROM tracker_stories t GROUP BY snapshot_id""")
    assert _report(spark, wh, "stories") == {r[0]: tuple(r[1:]) for r in stories}
