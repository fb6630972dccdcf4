"""Ids: tracker ids as text, surrogate keys and dashboard account links."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_NULL_PART = "\u0000"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def id_text(c) -> Column:
    """A tracker id as decimal text; null stays null."""
    return _col(c).cast("string")


def surrogate_key(*parts) -> Column:
    """A BIGINT key for a row version, hashed from the parts that identify it.

    The key depends only on the version's own identity (business key, load and
    attributes), so it is the same whichever partition computes it and stays
    stable when later loads are appended. Null parts hash as a marker that no
    text value can equal, so (a, null) and (null, a) differ.
    """
    return F.xxhash64(*[F.coalesce(_col(p).cast("string"), F.lit(_NULL_PART)) for p in parts])


def fact_key(tool_id, original_id, load_id) -> Column:
    """Text key of a fact row: unique because a fact has one row per item and load."""
    return F.concat_ws(":", _col(tool_id).cast("string"), _col(original_id), _col(load_id).cast("string"))


def tracker_account_id(account) -> Column:
    """The tracker user id held in a dashboard account: trimmed text read as an integer."""
    return F.trim(_col(account)).try_cast("bigint")
