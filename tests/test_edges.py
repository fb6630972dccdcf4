"""What crosses the system's edges: tracker answers and the exported file."""

import pytest

from sprintlake.plans.dashboards import export_status_counts_csv, read_status_counts_csv
from sprintlake.sources.payloads import fetch_pages, parse_pages

PAGES = "entity string, project long, page int, body string"


# Answers made up for the test: an error page, an error object, a truncated list, rows without an id.
@pytest.mark.parametrize("body", ["<html>gateway error</html>", '{"detail":"throttled"}', '[{"id": 1, "subject": "a"}, {"id"',
                                  '[{"detail":"throttled"}]', "[null]", "", None])
def test_unreadable_answers_fail(spark, body):
    with pytest.raises(Exception, match="unreadable"):
        parse_pages(spark.createDataFrame([("tasks", 7, 0, body)], PAGES), "tasks").collect()


def test_lists_are_read(spark):
    rows = parse_pages(spark.createDataFrame([("tasks", 7, 0, '[{"id": 1, "subject": "a"}]'), ("tasks", 7, 1, " [] ")], PAGES), "tasks")
    assert [(r.id, r.subject) for r in rows.collect()] == [(1, "a")]


def test_requests_spread_over_tasks(spark, tmp_path):
    def transport(entity, project, page):
        from pyspark import TaskContext
        return str(TaskContext.get().partitionId()), 1

    requests = spark.range(40).selectExpr("'tasks' AS entity", "id AS project").coalesce(1)
    assert fetch_pages(requests, transport, str(tmp_path)).select("body").distinct().count() > 1


def test_exported_names_come_back_exactly(spark, tmp_path):
    names = ["two\nlines", "two\r\nlines", 'a "quoted", name', "  padded ", "", None, "back\\slash", "Größe", ","]
    rows = [("1", x, i) for i, x in enumerate(names)]
    export_status_counts_csv(spark.createDataFrame(rows, "project_original_id string, status_name string, task_count long"), f"{tmp_path}/a")
    assert sorted(map(tuple, read_status_counts_csv(spark, f"{tmp_path}/a").collect()), key=lambda r: r[2]) == rows
