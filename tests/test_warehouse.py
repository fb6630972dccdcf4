"""The stored warehouse: a load stopped part-way and restarted equals one uninterrupted load."""

import datetime
import os
import re
import tempfile
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from sprintlake.plans import dimensions, verification
from sprintlake.plans import warehouse as W
from sprintlake.plans.common import open_tables
from sprintlake.schemas import TABLE_SCHEMAS
from sprintlake.sources.warehouse import WarehouseStore
from tests.oracle import assert_same, data_dir, normalize


def _snapshot(store, spark, tables, with_keys=True):
    """The committed rows of each table, without run stamps; a table with no data files holds no rows."""
    committed = W.committed_runs(spark, store.root)
    out = {}
    for name in tables:
        try:
            df = spark.read.parquet(store.path(name))
        except Exception:
            out[name] = []
            continue
        df = df.join(committed, ["load_id", "run_id"], "left_semi").drop("run_id")
        if not with_keys:
            df = df.drop(*[c for c, kind in df.dtypes if c.endswith("_id") and c != "snapshot_id" and kind == "bigint"])
        out[name] = normalize(df.select(*sorted(df.columns)).collect())
    return out


def test_resume_after_stop_equals_one_load(spark):
    src = data_dir("sf0.001")
    whole = tempfile.mkdtemp(prefix="wh-whole-")
    W.run_load(spark, src, whole)

    stopped = tempfile.mkdtemp(prefix="wh-stopped-")
    W.run_load(spark, src, stopped, snapshots=[1, 2])
    # A stop during the load of snapshot 3: some of its files are written,
    # including a partial fact partition, but no manifest rows.
    store = WarehouseStore(spark, stopped)
    t = open_tables(spark, src)
    facts, _ = W.facts.task_fact_rows(t)
    partial = facts.where((F.col("snapshot_id") == 3) & (F.col("original_id").substr(-1, 1) < "5"))
    store.write_loads(partial.drop("snapshot_id", "tags"), "fact_tasks")
    projects = dimensions.project_versions(t.projects).where(F.col("snapshot_id") == 3)
    store.write_loads(projects.withColumn("load_id", F.col("snapshot_id").cast("int")), "projects")

    manifest = W.resume_load_after_stop(spark, src, stopped)
    assert_same(manifest, src, W.RESUME_LOAD_AFTER_STOP_SQL)
    tables = [*W.STORED_TABLES, "load_manifest"]
    expected = _snapshot(WarehouseStore(spark, whole), spark, tables)
    assert _snapshot(store, spark, tables) == expected
    # Restarting a finished load changes nothing.
    W.resume_load_after_stop(spark, src, stopped)
    assert _snapshot(store, spark, tables) == expected


def test_stopped_reload_leaves_what_readers_had(spark, tmp_path):
    src, root = data_dir("sf0.001"), str(tmp_path)
    W.run_load(spark, src, root)
    tables = [*W.STORED_TABLES, "load_manifest"]
    before = _snapshot(WarehouseStore(spark, root), spark, tables)
    # A reload stops after it has written a part of one table.
    stopped = WarehouseStore(spark, root)
    projects = dimensions.project_versions(open_tables(spark, src).projects).limit(1)
    stopped.write_loads(projects.withColumn("load_id", F.col("snapshot_id").cast("int")), "projects")
    assert _snapshot(stopped, spark, tables) == before
    W.resume_load_after_stop(spark, src, root)
    assert _snapshot(stopped, spark, tables) == before


def test_late_project_and_gap_are_loaded(spark, tmp_path):
    src, early = data_dir("sf0.001"), tmp_path / "early"
    early.mkdir()
    for name in os.listdir(src):
        if name != "tracker_projects.parquet":
            (early / name).symlink_to(f"{src}/{name}")
    projects = spark.read.parquet(f"{src}/tracker_projects.parquet")
    late = projects.agg(F.max("id")).first()[0]
    projects.where((F.col("snapshot_id") != 3) | (F.col("id") != late)).write.parquet(f"{early}/tracker_projects.parquet")
    wh = str(tmp_path / "warehouse")
    W.run_load(spark, str(early), wh, snapshots=[1, 3])
    W.append_snapshot(spark, src, wh, snapshot_id=6)
    assert_same(W.read_manifest(spark, wh), src, W.LOAD_MANIFEST_SQL)


def test_append_snapshot_closes_superseded_versions(spark):
    src = data_dir("sf0.001")
    wh = tempfile.mkdtemp(prefix="wh-append-")
    changes = {r.table_name: r for r in W.append_snapshot(spark, src, wh, snapshot_id=6).collect()}
    # Every project is listed in every snapshot, so each gets one new version
    # and its previous one is closed.
    n_projects = open_tables(spark, src).projects.where("snapshot_id = 6").select("id").distinct().count()
    assert changes["projects"].opened == n_projects
    assert changes["projects"].closed == n_projects
    history = W.read_dimension(spark, wh, "projects", dimensions.project_versions(open_tables(spark, src).projects).schema)
    current = history.where("is_current").groupBy("original_id").count()
    assert current.where("count > 1").count() == 0
    assert history.where("is_current").count() == n_projects


def test_lookup_user_keys_gives_current_versions(spark):
    src = data_dir("sf0.001")
    wh = tempfile.mkdtemp(prefix="wh-lookup-")
    W.run_load(spark, src, wh)
    schema = dimensions.member_versions(open_tables(spark, src).projects).schema
    users = W.read_dimension(spark, wh, "users", schema)
    ids = spark.createDataFrame([(r.original_id,) for r in users.select("original_id").distinct().collect()]
                                + [("999999999",)], "tracker_id string").select(F.col("tracker_id").cast("long"))
    found = W.lookup_user_keys(spark, wh, ids, schema)
    current = {int(r.original_id): r.user_id for r in users.where("is_current").collect()}
    got = {r.tracker_id: r.user_id for r in found.collect()}
    assert got.pop(999999999) is None
    assert got == current


@pytest.mark.parametrize("source", ["sf0.001", "odd"])
def test_appended_changes_equal_those_in_the_history(spark, tmp_path, source):
    src, root = data_dir(source), str(tmp_path)
    changes = {r.table_name: (r.opened, r.closed) for r in W.append_snapshot(spark, src, root).collect()}
    t = open_tables(spark, src)
    newest = t.projects.agg(F.max("snapshot_id")).first()[0]
    day = W.read_manifest(spark, root).where(F.col("load_id") == newest).first().load_date
    for name, (build, _, _) in W.DIMENSIONS.items():
        history = W.read_dimension(spark, root, name, build(t).schema)
        assert changes[name] == (history.where(F.col("load_id") == newest).count(), history.where(F.col("end_date") == day).count()), name


def test_keys_are_dense_unique_and_kept(spark, tmp_path):
    src, root = data_dir("odd"), str(tmp_path)
    W.run_load(spark, src, root, snapshots=[1, 2, 3])
    tables = [*W.DIMENSIONS, "fact_tasks"]
    first = _snapshot(WarehouseStore(spark, root), spark, tables)
    W.run_load(spark, src, root)
    store = WarehouseStore(spark, root)
    keys = [r.key for r in store.read("versions", W.VERSIONS).select("key").collect()]
    assert sorted(keys) == list(range(1, len(keys) + 1))
    # A reload gives the same keys, in dimensions and in all references to them.
    W.run_load(spark, src, root, snapshots=[1, 2, 3], reload=True)
    both = _snapshot(store, spark, tables)
    assert all(set(first[name]) <= set(both[name]) for name in tables)


@pytest.mark.parametrize("order", [[[1, 2, 3, 4, 5, 6]], [[1], [4, 6], [2, 3], [5]]], ids=["at once", "with gaps"])
def test_current_rows_equal_those_of_the_history(spark, tmp_path, order):
    """Also where earlier loads come late, or again."""
    src, root = data_dir("odd"), str(tmp_path)
    for snapshots in order:
        W.run_load(spark, src, root, snapshots=snapshots)
    W.run_load(spark, src, root, snapshots=[4], reload=True)
    t = open_tables(spark, src)
    for name, (build, _, _) in W.DIMENSIONS.items():
        schema = build(t).schema
        history = W.read_dimension(spark, root, name, schema).where("is_current")
        current = W.current_dimension(spark, root, name, schema)
        assert normalize(current.select(*sorted(history.columns)).collect()) == normalize(history.select(*sorted(history.columns)).collect()), name


def test_growth_counts_what_is_stored(spark, tmp_path):
    src = data_dir("odd")
    assert_same(W.warehouse_growth_per_load(spark, src, str(tmp_path)), src, W.WAREHOUSE_GROWTH_PER_LOAD_SQL)
    # Nothing has landed since, so nothing is loaded again.
    assert not W.changed_loads(open_tables(spark, src), WarehouseStore(spark, str(tmp_path)))
    runs = W.all_runs(spark, str(tmp_path)).count()
    W.load_warehouse(spark, src, str(tmp_path))
    assert W.all_runs(spark, str(tmp_path)).count() == runs == 1


def _exchanges(rows):
    """What each shuffle of the plan is dealt by."""
    plan = rows._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"Exchange hashpartitioning\(([^)]*), \d+\)", re.sub(r"#\d+L?", "", plan))


def test_growth_shuffles_keys_once(spark):
    rows = spark.createDataFrame([("a", 1), ("a", 1), ("b", 1), ("a", 2), ("c", 2), (None, 2), (None, 3)], "original_id STRING, load_id INT")
    added = W.added_rows(rows, ["original_id"], F.lit("projects"))
    assert [x for x in _exchanges(added) if "original_id" in x] == ["original_id"]
    assert sorted(map(tuple, added.collect())) == [("projects", 1, 3, 2), ("projects", 2, 3, 2), ("projects", 3, 1, None)]


def test_versions_are_stored_without_keys_that_the_load_replaces(spark, monkeypatch):
    built = []
    monkeypatch.setattr(W, "saved_columns", lambda rows: built.append(rows) or rows)
    t = open_tables(spark, data_dir("odd"))
    for name in W.DIMENSIONS:
        rows = W._stored_rows(t, name)
        keys = {W.facts.SURROGATES[name], *W.PARENTS} & set(rows.columns)
        assert keys and rows.where(" or ".join(f"{k} is not null" for k in keys)).isEmpty(), name
        # Identities are digests, taken only after the rows were shuffled.
        plan = rows._jdf.queryExecution().executedPlan().toString()
        assert "sha2" in plan.split("Exchange")[0] and "sha2" not in plan.split("Exchange", 1)[1], name
    assert len(built) == len(W.DIMENSIONS)


def test_facts_carry_the_links_of_the_newest_row_without_joining_wide_rows(spark):
    def table(name, rows):
        names = [f.name for f in spark.createDataFrame([], TABLE_SCHEMAS[name]).schema]
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], TABLE_SCHEMAS[name])

    def task(task_id, minute, status, **more):
        return {"id": task_id, "snapshot_id": 1, "fetched_at": datetime.datetime(2026, 1, 5, 0, minute), "project": 7, "subject": "Plan",
                "status": status, "status_extra_info": (f"status {status}",), "created_date": "2026-01-02", "modified_date": "2026-01-03", **more}

    tables = SimpleNamespace(
        tasks=table("tracker_tasks", [task(1, 1, 1), task(1, 2, 2), task(2, 1, 1), task(2, 1, 1), task(None, 1, 2), task(3, 1, 1, project=8),
                                      task(4, 1, 1), task(4, 2, 1, created_date="soon")]),
        projects=table("tracker_projects", [{"id": 7, "snapshot_id": 1, "fetched_at": datetime.datetime(2026, 1, 5), "name": "Seven"}]),
        stories=table("tracker_stories", []), epics=table("tracker_epics", []))
    names = {r.status_id: r.status_name for r in W.DIMENSIONS["status"][0](tables).collect()}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with dimensions too large to be sent to every task.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        facts, quarantined = W.facts.task_fact_rows(tables)
        plan = facts._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "Exchange" not in plan
    found = {r.original_id: names[r.status_id] for r in facts.collect()}
    assert found == {"1": "status 2", "2": "status 1", None: "status 2"}
    assert {r.id: r.quarantine_reason for r in quarantined.collect()} == {3: "unknown_project", 4: "invalid_created_date"}


def _task_tables(spark):
    """Tasks 1 and 2 are single rows; 3 is repeated, 4 has an older fetch, 5 no listed project and 6 no creation day."""
    def table(name, rows):
        names = [f.name for f in spark.createDataFrame([], TABLE_SCHEMAS[name]).schema]
        return spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], TABLE_SCHEMAS[name])

    def task(task_id, minute=1, **more):
        return {"id": task_id, "snapshot_id": 1, "fetched_at": datetime.datetime(2026, 1, 5, 0, minute), "project": 7, "subject": f"Plan {minute}",
                "status": 1, "status_extra_info": ("New",), "created_date": "2026-01-02", "modified_date": "2026-01-03", "tags": [["ui", None]], **more}

    return SimpleNamespace(
        tasks=table("tracker_tasks", [task(1), task(2), task(3), task(3), task(4), task(4, 2), task(5, project=8), task(6, created_date="soon")]),
        projects=table("tracker_projects", [{"id": 7, "snapshot_id": 1, "fetched_at": datetime.datetime(2026, 1, 5), "name": "Seven"}]),
        stories=table("tracker_stories", []), epics=table("tracker_epics", []))


def test_single_rows_become_facts_without_being_compared(spark, monkeypatch):
    compared, pick = [], W.facts.newest_rows

    def newest_rows(rows, *more):
        compared.extend(sorted(r.id for r in rows.collect()))
        return pick(rows, *more)

    monkeypatch.setattr(W.facts, "newest_rows", newest_rows)
    facts, quarantined = W.facts.task_fact_rows(_task_tables(spark))
    assert compared == [3, 3, 4, 4, 5, 6]
    assert {r.original_id: r.task_name for r in facts.collect()} == {"1": "Plan 1", "2": "Plan 1", "3": "Plan 1", "4": "Plan 2"}
    assert {r.id: r.quarantine_reason for r in quarantined.collect()} == {5: "unknown_project", 6: "invalid_created_date"}
    # The same facts where too many rows are repeated to know the single ones.
    monkeypatch.setattr(W.facts, "MOST_HELD", 0)
    all_compared, _ = W.facts.task_fact_rows(_task_tables(spark))
    assert normalize(all_compared.collect()) == normalize(facts.collect())
    assert compared[6:] == [1, 2, 3, 3, 4, 4, 5, 6]


def test_versions_are_stored_with_short_identities(spark, tmp_path):
    W.run_load(spark, data_dir("odd"), str(tmp_path), snapshots=[1])
    stored = WarehouseStore(spark, str(tmp_path)).read("versions", W.VERSIONS)
    lengths = stored.select(F.octet_length("item").alias("item"), F.octet_length("version").alias("version")).distinct().collect()
    assert [tuple(r) for r in lengths] == [(16, 16)]


def test_few_things_in_many_snapshots_are_looked_up_without_a_shuffle(spark, monkeypatch):
    keys = spark.createDataFrame([("a", 1, 11), ("a", 2, 12), ("b", 1, 13), (None, 1, 14)], "original_id STRING, snapshot_id BIGINT, user_id BIGINT")
    rows = spark.createDataFrame([(1, "a", 1), (2, "a", 2), (3, "b", 2), (4, None, 1), (5, "a", None)], "id BIGINT, person STRING, snapshot_id BIGINT")
    on = [("person", "original_id"), ("snapshot_id", "snapshot_id")]
    held = W.facts.resolve_held(rows, keys, on, "user_id", "assignee_id")
    assert "SortMergeJoin" not in held._jdf.queryExecution().executedPlan().toString()
    found = {r.id: r.assignee_id for r in held.collect()}
    assert found == {1: 11, 2: 12, 3: None, 4: None, 5: None}
    # The same where there are too many keys to send them to every task.
    monkeypatch.setattr(W.facts, "MOST_KEYS", 0)
    assert {r.id: r.assignee_id for r in W.facts.resolve_held(rows, keys, on, "user_id", "assignee_id").collect()} == found


def test_audit_compares_only_rows_that_have_others(spark, monkeypatch):
    compared, compare, tables = [], verification.compared_items, _task_tables(spark)

    def compared_items(rows, projects):
        compared.extend(sorted(r.id for r in rows.collect()))
        return compare(rows, projects)

    monkeypatch.setattr(verification, "compared_items", compared_items)
    found = verification.landed_items(tables.tasks, tables.projects)
    assert compared == [3, 3, 4, 4, 5, 6]
    assert normalize(found.collect()) == normalize(compare(tables.tasks, tables.projects).collect())
