"""Arguments are validated before any plan is built; the publication plan matches the stored warehouse."""

import tempfile

import pytest
from pyspark.sql import types as T

from sprintlake.plans import exchange, issue_metrics, task_metrics, warehouse
from tests.oracle import data_dir


@pytest.mark.parametrize("job", [task_metrics.tasks_per_user_in_period, task_metrics.created_completed_per_user,
                                 task_metrics.created_completed_per_project])
def test_reversed_or_missing_period_is_an_error(spark, job):
    with pytest.raises(ValueError):
        job(spark, data_dir("sf0.001"), start="2026-07-01", end="2026-01-01")
    with pytest.raises(ValueError):
        job(spark, data_dir("sf0.001"), start=None)


def test_unknown_severity_or_priority_is_an_error(spark):
    with pytest.raises(ValueError):
        issue_metrics.issue_counts_by_severity_priority(spark, data_dir("sf0.001"), severity="Blocker")
    with pytest.raises(ValueError):
        issue_metrics.issue_counts_by_severity_priority(spark, data_dir("sf0.001"), priority="Urgent")


def test_other_severity_and_priority_give_three_rows_per_project(spark):
    src = data_dir("sf0.001")
    out = issue_metrics.issue_counts_by_severity_priority(spark, src, severity="Minor", priority="Low")
    projects = spark.read.parquet(f"{src}/tracker_projects.parquet").select("id").distinct().count()
    assert out.count() == 3 * projects
    assert {r.type_name for r in out.collect()} == {"Bug", "Enhancement", "Question"}


def test_publication_plan_lists_every_stored_load(spark):
    src = data_dir("sf0.001")
    wh = tempfile.mkdtemp(prefix="wh-publish-")
    plan = exchange.publish_warehouse_to_database(spark, src, warehouse=wh)
    counts = warehouse.table_counts(spark, wh, ["fact_tasks", "task_tag"])
    got = {(r.table_name, r.load_id): (r.write_mode, r.row_count) for r in plan.collect()}
    for r in counts.collect():
        mode = "replace" if r.table_name == "task_tag" else "append"
        assert got[(r.table_name, r.load_id)] == (mode, r.row_count)
    later = exchange.publish_warehouse_to_database(spark, src, warehouse=wh, published_loads=[1, 2])
    assert later.where("write_mode = 'append' AND load_id IN (1, 2)").count() == 0
    assert later.where("write_mode = 'replace' AND load_id = 1").count() > 0


class RecordedDatabase:
    """Keeps what is written to it in memory, in place of a database."""

    def __init__(self, targets=()):
        self.rows, self.names, self.held, self.targets = {}, {}, {}, dict(targets)

    def loads(self, table):
        return sorted(self.held.get(table, []))

    def columns(self, table):
        return self.targets.get(table)

    def append(self, rows, table, loads=()):
        arriving = rows.collect()
        if table == getattr(self, "stops_at", None):
            raise ConnectionError(table)
        self.names[table] = rows.columns
        self.rows[table] = self.rows.get(table, []) + arriving
        self.held.setdefault(table, set()).update(loads)

    def replace(self, rows, table):
        self.rows.pop(table, None)
        self.append(rows, table)


def test_publishing_twice_changes_nothing(spark):
    src, wh, database = data_dir("sf0.001"), tempfile.mkdtemp(prefix="wh-publish-"), RecordedDatabase()
    warehouse.run_load(spark, src, wh, snapshots=[1, 2])
    exchange.publish(spark, src, wh, database)
    assert database.loads("fact_tasks") == [1, 2]
    warehouse.run_load(spark, src, wh, snapshots=[3])
    exchange.publish(spark, src, wh, database)
    counts = {table: len(rows) for table, rows in database.rows.items()}
    exchange.publish(spark, src, wh, database)
    assert counts == {table: len(rows) for table, rows in database.rows.items()}
    assert database.loads("fact_tasks") == [1, 2, 3] and counts["dates"] == 29220
    assert {"seq", "start_date", "end_date", "is_current", "tool_id"} <= set(database.names["projects"])
    assert "tag_names" not in database.names["fact_tasks"]
    # Versions that load 3 superseded are closed.
    assert all(r.is_current == (r.end_date is None) for r in database.rows["projects"])


def test_a_publication_that_stopped_is_finished_by_the_next(spark, tmp_path):
    src, wh, database = data_dir("sf0.001"), str(tmp_path), RecordedDatabase()
    warehouse.run_load(spark, src, wh, snapshots=[1, 2])
    database.stops_at = "fact_issues"
    with pytest.raises(ConnectionError):
        exchange.publish(spark, src, wh, database)
    assert database.loads("fact_tasks") == [1, 2] and not database.loads("fact_issues")
    tasks, database.stops_at = len(database.rows["fact_tasks"]), None
    exchange.publish(spark, src, wh, database)
    assert database.loads("fact_issues") == [1, 2] and len(database.rows["fact_tasks"]) == tasks
    counts = {r.table_name: r.n for r in warehouse.table_counts(spark, wh, ["fact_tasks", "fact_issues"]).groupBy("table_name").agg({"row_count": "sum"})
              .toDF("table_name", "n").collect()}
    assert counts == {x: len(database.rows[x]) for x in counts}


def test_what_the_database_would_refuse_is_named_before_anything_is_written(spark, tmp_path):
    """The recorded columns are made up for the test."""
    src, wh = data_dir("sf0.001"), str(tmp_path)
    warehouse.run_load(spark, src, wh, snapshots=[1])
    short = {"__CHAR_VARCHAR_TYPE_STRING": "varchar(3)"}
    rows = spark.read.parquet(f"{wh}/user_role").drop("run_id")
    fields = {f.name: f for f in rows.schema.fields}
    role = T.StructType([fields["user_id"], fields["role_id"], T.StructField("LOAD_ID", T.LongType()), fields["role_original_id"],
                         T.StructField("user_original_id", T.StringType(), True, short)])
    dates = T.StructType([T.StructField("date_id", T.StringType()), T.StructField("holiday", T.BooleanType())])
    database = RecordedDatabase({"user_role": role, "dates": dates})
    with pytest.raises(ValueError) as error:
        exchange.publish(spark, src, wh, database)
    for found in ("dates: holiday is missing", "dates: month is not in the target", "dates: date_id is int, the target takes string",
                  "user_role: user_original_id is longer than 3 characters in"):
        assert found in str(error.value)
    assert not database.rows
    database.targets = {"user_role": T.StructType([*role.fields[:4], T.StructField("user_original_id", T.StringType())])}
    exchange.publish(spark, src, wh, database)
    assert database.names["user_role"] == ["user_id", "role_id", "LOAD_ID", "role_original_id", "user_original_id"]
