"""Snapshot dates and each project's newest snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def snapshot_dates(projects: DataFrame) -> DataFrame:
    """``(snapshot_id, snapshot_date)``: the UTC day of a snapshot's first project fetch.

    One row per snapshot, so its size is bounded by the number of loads, not
    by the data; joins may broadcast it.
    """
    return (projects.groupBy("snapshot_id")
            .agg(F.to_date(F.min("fetched_at")).alias("snapshot_date")))


def project_last_snapshot(projects: DataFrame) -> DataFrame:
    """``(last_project, last_snapshot_id)``: the newest snapshot listing each project."""
    return (projects.groupBy(F.col("id").alias("last_project"))
            .agg(F.max("snapshot_id").alias("last_snapshot_id")))


def last_snapshots(projects: DataFrame) -> list[int]:
    """Every snapshot that is the newest of some project.

    Collected, so that scans can skip the files of all others: the list holds
    one id per load at most.
    """
    last = project_last_snapshot(projects).where(F.col("last_snapshot_id").isNotNull())
    return sorted(r[0] for r in last.select("last_snapshot_id").distinct().collect())


def in_project_last_snapshot(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Rows whose ``snapshot_id`` is the newest snapshot of their ``project``.

    A semi-join on (project, snapshot): items of deleted projects, and items
    whose newest row predates their project's newest snapshot (deleted
    items), drop out.
    """
    last = project_last_snapshot(projects)
    cond = (F.col("project") == F.col("last_project")) & (F.col("snapshot_id") == F.col("last_snapshot_id"))
    return rows.join(last, cond, "left_semi")


def project_snapshot_pairs(projects: DataFrame) -> DataFrame:
    """``(pair_project, pair_snapshot_id)``: distinct projects listed per snapshot."""
    return projects.select(F.col("id").alias("pair_project"),
                           F.col("snapshot_id").alias("pair_snapshot_id")).distinct()


def in_listed_project(rows: DataFrame, projects: DataFrame) -> DataFrame:
    """Rows whose project has a project row in the same snapshot."""
    pairs = project_snapshot_pairs(projects)
    cond = (F.col("project") == F.col("pair_project")) & (F.col("snapshot_id") == F.col("pair_snapshot_id"))
    return rows.join(pairs, cond, "left_semi")
