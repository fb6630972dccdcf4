"""Picking the newest row of each key with one aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Order of an item's rows: snapshot, then fetch time, then the tracker's own
# last-change text. A late re-fetch of an older snapshot therefore never wins
# over a row of a newer snapshot.
ITEM_ORDER = ("snapshot_id", "fetched_at", "modified_date")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   values: Sequence[str], extra_aggs: Sequence[Column] = ()) -> DataFrame:
    """One row per key: the ``values`` of the row with the highest ``order``.

    This is a grouped ``max`` over a struct whose leading fields are the order
    columns: Spark combines a key's rows map-side (partial aggregation) before
    the shuffle, so repeats and late copies shrink early, and a key's rows are
    never gathered in one place. Ties on the order columns are broken by the
    values themselves, which makes the choice deterministic. ``extra_aggs``
    are further aggregates over all rows of the key, computed in the same pass.
    """
    fields = list(dict.fromkeys([*order, *values]))
    packed = F.max(F.struct(*[F.col(c) for c in fields])).alias("_latest")
    grouped = df.groupBy(*keys).agg(packed, *extra_aggs)
    extra_names = [c for c in grouped.columns if c not in (*keys, "_latest")]
    return grouped.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in fields if c not in keys],
                          *extra_names)
