"""Type 2 slowly changing dimensions as two set operators.

``version_rows`` turns raw rows into *versions*: one per business key,
snapshot and distinct attribute tuple, with the earliest fetch time and a
surrogate key hashed from the version's identity. Versions depend only on
their own snapshot, so each load can be stored in its own partition and
later loads never rewrite earlier ones.

``with_history`` adds the history columns when the versions are read:
``seq`` numbers a key's versions by (snapshot, first fetch), ``start_date``
is the snapshot's date, ``end_date`` the next version's start and
``is_current`` marks the last. The window is partitioned by the business key,
so each partition holds one key's versions (a few per snapshot), whatever the
skew of projects.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sprintlake.functions.ids import surrogate_key


def version_rows(rows: DataFrame, keys: Sequence[str], attrs: Sequence[str], surrogate: str,
                 tool_id: int | None = 1) -> DataFrame:
    """Distinct (key, snapshot, attributes) of ``rows``, with ``first_fetched_at`` and a surrogate.

    ``rows`` holds ``keys``, ``attrs``, ``snapshot_id`` and ``fetched_at``.
    Exact repeats and late copies of a version collapse into one.
    """
    grouped = rows.groupBy(*keys, "snapshot_id", *attrs).agg(F.min("fetched_at").alias("first_fetched_at"))
    parts = ([F.lit(tool_id)] if tool_id is not None else []) + [F.col(c) for c in (*keys, "snapshot_id", *attrs)]
    return grouped.withColumn(surrogate, surrogate_key(*parts))


def last_version_in_snapshot(versions: DataFrame, keys: Sequence[str], attrs: Sequence[str],
                             surrogate: str) -> DataFrame:
    """``(keys, snapshot_id, surrogate)``: the last version of each key within each snapshot.

    "Last" follows the same order as ``seq``: first fetch time, then attributes.
    """
    packed = F.max(F.struct("first_fetched_at", *attrs, surrogate)).getField(surrogate).alias(surrogate)
    return versions.groupBy(*keys, "snapshot_id").agg(packed)


def with_history(versions: DataFrame, keys: Sequence[str], attrs: Sequence[str], dates: DataFrame,
                 changed_only: bool = False) -> DataFrame:
    """Add ``load_id``, ``seq``, ``start_date``, ``end_date``, ``is_current`` to versions.

    With ``changed_only`` a version is kept only when its attributes differ
    (nulls equal) from the previous kept one; as every dropped version equals
    its predecessor, that is a comparison with the directly preceding version.
    ``dates`` is ``(snapshot_id, snapshot_date)``, one row per snapshot, so it
    is broadcast.
    """
    w = Window.partitionBy(*keys).orderBy("snapshot_id", "first_fetched_at", *attrs)
    if changed_only:
        same = reduce(lambda a, b: a & b, [F.lag(c).over(w).eqNullSafe(F.col(c)) for c in attrs])
        versions = (versions.withColumn("_keep", (F.row_number().over(w) == 1) | ~same)
                    .where("_keep").drop("_keep"))
    dated = versions.join(F.broadcast(dates), "snapshot_id", "inner")
    return (dated
            .withColumn("seq", F.row_number().over(w))
            .withColumn("start_date", F.col("snapshot_date"))
            .withColumn("end_date", F.lead("snapshot_date").over(w))
            .withColumn("is_current", F.lead("snapshot_id").over(w).isNull())
            .withColumn("load_id", F.col("snapshot_id").cast("int"))
            .drop("snapshot_date"))
