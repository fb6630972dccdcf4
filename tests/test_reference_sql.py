"""Each job against its DuckDB reference SQL on the small and the odd tables.

A job ``name`` in a plan module is paired with the module constant
``NAME_SQL``; the odd tables hold nulls, repeated rows and repeated keys.
"""

import importlib
import inspect

import pytest

from tests.oracle import assert_same, data_dir

MODULES = ["task_metrics", "issue_metrics", "access", "item_reports", "dashboards", "quality",
           "dimensions", "facts", "staging", "progress", "profiles", "flow", "summaries", "exchange"]


def _pairs():
    out = []
    for m in MODULES:
        try:
            mod = importlib.import_module(f"sprintlake.plans.{m}")
        except ModuleNotFoundError:
            continue
        for name, fn in inspect.getmembers(mod, inspect.isfunction):
            sql = getattr(mod, f"{name.upper()}_SQL", None)
            if fn.__module__ == mod.__name__ and isinstance(sql, str):
                open_columns = getattr(mod, "OPEN_VALUE_COLUMNS", {}).get(name, ())
                out.append(pytest.param(fn, sql, open_columns, id=f"{m}.{name}"))
    return out


PAIRS = _pairs()


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,open_columns", PAIRS)
def test_job_matches_reference_sql(spark, job, sql, open_columns, source):
    src = data_dir(source)
    assert_same(job(spark, src), src, sql, open_columns)
