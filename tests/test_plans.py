"""Plan checks: metric plans run no Python code and every window is partitioned."""

import contextlib
import importlib
import inspect
import io
import re

import pytest

from tests.oracle import data_dir

# Jobs that only read (the writing jobs are exercised by their own tests).
READ_ONLY_MODULES = ["task_metrics", "issue_metrics", "access", "item_reports", "quality"]
READ_ONLY_EXTRA = [("dashboards", n) for n in ("user_dashboard", "project_dashboard", "platform_totals",
                                               "created_completed_by_week")]
READ_ONLY_EXTRA += [("dimensions", n) for n in ("members_history", "members_history_changed_only", "roles_history",
                                                "task_status_history", "issue_status_history", "tags_history",
                                                "epics_history", "default_epics", "stories_history",
                                                "issue_attribute_history")]


def _jobs():
    out = []
    for m in READ_ONLY_MODULES:
        mod = importlib.import_module(f"sprintlake.plans.{m}")
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            params = list(inspect.signature(fn).parameters)
            if fn.__module__ == mod.__name__ and params[:2] == ["spark", "source_dir"]:
                out.append(pytest.param(fn, id=f"{m}.{name}"))
    for m, name in READ_ONLY_EXTRA:
        out.append(pytest.param(getattr(importlib.import_module(f"sprintlake.plans.{m}"), name), id=f"{m}.{name}"))
    return out


@pytest.mark.parametrize("job", _jobs())
def test_plan_has_no_python_and_no_global_window(spark, job):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        job(spark, data_dir("sf0.001")).explain()
    plan = buf.getvalue()
    assert not re.search(r"BatchEvalPython|ArrowEvalPython|PythonUDF|FlatMapGroupsInPandas|MapInPandas", plan)
    for spec in re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", plan):
        assert unpartitioned(spec) is False, spec


def unpartitioned(spec: str) -> bool:
    """True when a printed window spec starts with a sort order or the frame (no partition key)."""
    first = spec.split(", ")[0].strip()
    return first == "" or bool(re.search(r" (ASC|DESC) NULLS (FIRST|LAST)$", first))


def test_unpartitioned_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(3).withColumn("r", F.row_number().over(Window.orderBy("id")))
    ok = spark.range(3).withColumn("r", F.row_number().over(Window.partitionBy("id").orderBy("id")))
    for frame, expected in ((df, True), (ok, False)):
        buf = io.StringIO()
        with contextlib.redirect_stdout(buf):
            frame.explain()
        specs = re.findall(r"windowspecdefinition\((.*?)specifiedwindowframe", buf.getvalue())
        assert specs and all(unpartitioned(s) is expected for s in specs)
