"""Keys and succession of the warehouse's dimension versions, stored as two tables beside the dimensions.

``versions`` gives every version a dense number as its surrogate key. A key is
found again by the version's identity, so a load that runs again gives its
versions the same keys, and new ones go on from the highest number given out.

``changes`` says which versions each load opened, with their place in the
item's history, and which it closed. Both tables only grow: current rows are
those that no load has closed, found without going through an item's history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sprintlake.plans.dimensions import DIMENSIONS
from sprintlake.plans.facts import SURROGATES, resolve, snapshot_keys
from sprintlake.session import saved_columns
from sprintlake.sources.warehouse import WarehouseStore

_FIELDS = {"load_id": T.IntegerType(), "dimension": T.StringType(), "item": T.BinaryType(), "version": T.BinaryType(),
           "place": T.IntegerType(), "key": T.LongType(), "seq": T.IntegerType()}
VERSIONS = T.StructType([T.StructField(x, _FIELDS[x]) for x in ("load_id", "dimension", "item", "version", "place", "key")])
#: A row without ``seq`` closes a version.
CHANGES = T.StructType([T.StructField(x, _FIELDS[x]) for x in ("load_id", "dimension", "item", "key", "seq")])

#: Surrogates of other dimensions in a dimension's rows: where they come from, and the columns that name the row there.
PARENTS = {
    "project_id": ("projects", [("project_original_id", "original_id"), ("snapshot_id", "snapshot_id")]),
    "epic_id": ("epics", [("project_original_id", "project_original_id"), ("epic_original_id", "original_id"),
                          ("snapshot_id", "snapshot_id")]),
}
#: monotonically_increasing_id() counts rows in these bits and partitions above them.
_ROW_BITS = 33


def identity(*columns: str) -> Column:
    """128 bits of a digest of the columns: every version is stored and shuffled with two of them, so they are kept short."""
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct(*columns)), 256), 1, 32))


def described(name: str, rows: DataFrame) -> DataFrame:
    """Versions of a dimension with their ``load_id``, ``item``, identity (``version``) and ``place`` within the load."""
    _, keys, attrs = DIMENSIONS[name]
    order = Window.partitionBy(*keys, "snapshot_id").orderBy("first_fetched_at", *attrs)
    placed = rows.withColumns({"load_id": F.col("snapshot_id").cast("int"), "place": F.row_number().over(order)})
    # Digests can't be compressed, so they are taken after the rows were shuffled for their places.
    return placed.withColumns({"item": identity(*keys), "version": identity(*keys, "snapshot_id", *attrs)})


def give_keys(store: WarehouseStore, built: dict[str, DataFrame], loads: list[int]) -> None:
    """Store the versions of some loads with their keys.

    New versions are numbered in the order of load, dimension and identity: each
    task numbers its own rows, and the counts of the tasks before it are added.
    """
    columns = ["load_id", "dimension", "item", "version", "place"]
    rows = reduce(DataFrame.unionByName, [x.withColumn("dimension", F.lit(name)).select(*columns) for name, x in built.items()])
    highest = 0
    if store.exists("versions"):
        stored = store.read("versions", VERSIONS)
        highest = stored.agg(F.max("key")).first()[0] or 0
        known = (stored.where(F.col("load_id").isin(loads)).groupBy("load_id", "dimension", "version").agg(F.min("key").alias("key")))
        rows = rows.join(known, ["load_id", "dimension", "version"], "left").select(*columns, "key")
        rows = saved_columns(rows)
    else:
        rows = rows.withColumn("key", F.lit(None).cast("long"))
    new = saved_columns(rows.where("key is null").orderBy("load_id", "dimension", "version").withColumn("at", F.monotonically_increasing_id()))
    task = F.shiftright("at", _ROW_BITS)
    # One row per task.
    before = {}
    for r in sorted(new.groupBy(task.alias("task")).count().collect()):
        before[r.task] = highest
        highest += r["count"]
    numbered = new.drop("key")
    if before:
        starts = store.spark.createDataFrame(list(before.items()), "task BIGINT, before BIGINT")
        numbered = numbered.join(F.broadcast(starts), task == F.col("task")).withColumn(
            "key", F.col("before") + F.col("at").bitwiseAND((1 << _ROW_BITS) - 1) + 1)
        rows = rows.where("key is not null").unionByName(numbered.select(*columns, "key"))
    store.write_loads(rows, "versions")


def with_keys(store: WarehouseStore, built: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The dimensions' rows with the keys that this run stored for them, also as references to other dimensions."""
    keys = store.read_run("versions", VERSIONS)
    out: dict[str, DataFrame] = {}
    for name in sorted(built, key=lambda x: (x != "projects", x != "epics")):
        own = SURROGATES[name]
        parents = {c: x for c, x in PARENTS.items() if c in built[name].columns and c != own}
        rows = built[name].drop(own, *parents, "item", "place").join(
            keys.where(F.col("dimension") == name).select("load_id", "version", F.col("key").alias(own)), ["load_id", "version"])
        for column, (parent, on) in parents.items():
            rows = resolve(rows, snapshot_keys(None, parent, out.get), on, column, column)
        out[name] = rows.drop("version")
    return out


def committed_changes(spark: SparkSession, store: WarehouseStore, runs: DataFrame) -> DataFrame:
    """The newest committed changes of each load. ``runs`` (run_id) are all runs that committed any load."""
    if not store.exists("changes"):
        return spark.createDataFrame([], CHANGES)
    stored = store.read("changes", T.StructType([*CHANGES.fields, T.StructField("run_id", T.StringType())]))
    stored = stored.join(F.broadcast(runs), "run_id", "left_semi")
    newest = stored.groupBy("load_id").agg(F.max("run_id").alias("run_id"))
    return stored.join(F.broadcast(newest), ["load_id", "run_id"], "left_semi").select(*CHANGES.fieldNames())


def write_changes(store: WarehouseStore, loads: list[int], committed: DataFrame, runs: DataFrame) -> None:
    """Store what this run's loads, and all later ones, open and close.

    Of earlier loads only the versions still open take part. ``committed`` is
    (load_id, run_id) before this run.
    """
    first = min(loads)
    own = store.read_run("versions", VERSIONS)
    others = store.read_committed("versions", VERSIONS, committed.where((F.col("load_id") > first) & ~F.col("load_id").isin(loads)))
    earlier = committed_changes(store.spark, store, runs).where(F.col("load_id") < first)
    closed = earlier.where("seq is null").select("dimension", "key")
    still_open = earlier.where("seq is not null").join(closed, ["dimension", "key"], "left_anti")
    new = own.unionByName(others.select(*own.columns))
    rows = new.select("load_id", "dimension", "item", "key", "place", F.lit(None).cast("int").alias("seq")).unionByName(
        still_open.select("load_id", "dimension", "item", "key", F.lit(0).alias("place"), "seq"))
    item = Window.partitionBy("dimension", "item").orderBy("load_id", "place")
    # Only the first row of an item can be an open version with its seq.
    before = F.coalesce(F.first("seq").over(item) - 1, F.lit(0))
    rows = rows.withColumns({"now": before + F.row_number().over(item), "next": F.lead("load_id").over(item)})
    store.write_loads(saved_columns(rows).select("*", F.explode(F.array(
        F.struct(F.when(F.col("seq").isNull(), F.col("load_id")).alias("at"), F.col("now").cast("int").alias("n")),
        F.struct(F.col("next").alias("at"), F.lit(None).cast("int").alias("n")))).alias("change")).where("change.at is not null").select(
        F.col("change.at").alias("load_id"), "dimension", "item", "key", F.col("change.n").alias("seq")), "changes")
