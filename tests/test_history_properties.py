"""Properties of every versioned dimension: one current version per key, gapless ``seq``,
each ``end_date`` equal to the next version's ``start_date``, and no dependence on partitioning."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from sprintlake.operators.history import version_rows, with_history
from sprintlake.plans import dimensions
from tests.oracle import data_dir, normalize

JOBS = {
    "projects_history": ["original_id"],
    "members_history": ["original_id"],
    "members_history_changed_only": ["original_id"],
    "roles_history": ["original_id"],
    "task_status_history": ["project_original_id", "original_id"],
    "issue_status_history": ["project_original_id", "original_id"],
    "tags_history": ["project_original_id", "original_id"],
    "epics_history": ["project_original_id", "original_id"],
    "stories_history": ["project_original_id", "original_id"],
    "issue_attribute_history": ["kind", "project_original_id", "original_id"],
}


@pytest.mark.parametrize("name", sorted(JOBS))
def test_history_invariants(spark, name):
    keys = JOBS[name]
    hist = getattr(dimensions, name)(spark, data_dir("odd"))
    per_key = hist.groupBy(*keys).agg(F.count_if("is_current").alias("current"), F.count("*").alias("n"),
                                      F.max("seq").alias("max_seq"), F.min("seq").alias("min_seq"))
    assert per_key.where("current != 1 OR max_seq != n OR min_seq != 1").count() == 0
    w = Window.partitionBy(*keys).orderBy("seq")
    chained = hist.withColumn("next_start", F.lead("start_date").over(w))
    assert chained.where(~F.col("end_date").eqNullSafe(F.col("next_start"))).count() == 0
    assert chained.where(F.col("is_current") != F.col("next_start").isNull()).count() == 0


def test_history_ignores_partitioning(spark):
    rows = spark.createDataFrame(
        # Made-up versions of two keys, with a repeat and a late row.
        [("a", 1, "2026-06-01 02:00:00", "x"), ("a", 1, "2026-06-01 03:00:00", "x"),
         ("a", 2, "2026-06-08 02:00:00", "y"), ("a", 1, "2026-06-09 02:00:00", "z"),
         ("b", 2, "2026-06-08 02:00:00", None), ("b", 3, "2026-06-15 02:00:00", None)],
        "k string, snapshot_id long, fetched_at string, v string").withColumn("fetched_at", F.to_timestamp("fetched_at"))
    dates = spark.createDataFrame([(1, "2026-06-01"), (2, "2026-06-08"), (3, "2026-06-15")],
                                  "snapshot_id long, d string").select("snapshot_id",
                                                                       F.to_date("d").alias("snapshot_date"))

    def run(df):
        out = with_history(version_rows(df, ["k"], ["v"], "vid"), ["k"], ["v"], dates)
        return normalize(out.select("k", "v", "load_id", "seq", "start_date", "end_date", "is_current", "vid")
                         .collect())

    base = run(rows)
    assert run(rows.repartition(5, "v")) == base
    assert run(rows.coalesce(1)) == base
    # Key a: (1, x), then (1, z) first fetched later in snapshot 1, then (2, y).
    assert sorted((r[3], r[1]) for r in base if r[0] == "a") == [(1, "x"), (2, "z"), (3, "y")]
