"""Run reference SQL on DuckDB over the landed tables and compare with Spark output."""

from __future__ import annotations

import datetime
import decimal
import os

import duckdb

TABLES = (
    "tracker_projects", "tracker_tasks", "tracker_stories", "tracker_epics", "tracker_issues",
    "issue_attributes", "tracker_task_changes", "tracker_users", "app_users", "app_accounts", "app_user_roles", "app_roles",
    "app_permissions", "app_role_permissions",
)


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict())
    return v


def normalize(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def assert_same(spark_df, source_dir: str, sql: str, open_columns=()) -> None:
    """Compare a job with its reference SQL as multisets of rows.

    ``open_columns`` are surrogate keys whose values are opaque: they are
    checked for being non-null and for identifying rows together, and left
    out of the comparison.
    """
    cols, expected = duckdb_rows(source_dir, sql)
    if open_columns:
        from pyspark.sql import functions as F

        assert [c for c in spark_df.columns if c not in open_columns] == cols, (spark_df.columns, cols)
        stats = spark_df.agg(F.count("*").alias("n"), F.count_distinct(*open_columns).alias("d"),
                             *[F.count_if(F.col(c).isNull()).alias(f"null_{c}") for c in open_columns]).first()
        assert stats["n"] == stats["d"], f"{open_columns} do not identify rows"
        for c in open_columns:
            assert stats[f"null_{c}"] == 0, f"{c} has nulls"
        spark_df = spark_df.select(*cols)
    assert spark_df.columns == cols, (spark_df.columns, cols)
    got = normalize(spark_df.collect())
    want = normalize(expected)
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in Spark: {sorted(gs - ws, key=str)[:5]}; "
            f"only in DuckDB: {sorted(ws - gs, key=str)[:5]}")
