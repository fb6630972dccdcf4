"""Fitting rows to the columns that a target table has."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Where Spark notes the length of a text column that it has read from a database.
_LENGTH = "__CHAR_VARCHAR_TYPE_STRING"


def text_length(field: T.StructField) -> int | None:
    """The most characters that a target column takes, or None if any number."""
    found = re.search(r"\((\d+)\)", field.metadata.get(_LENGTH, ""))
    return int(found[1]) if found else None


def column_misfits(columns: T.StructType, target: T.StructType) -> list[str]:
    """What keeps columns from being written to a target: missing and extra ones, and types that can't be told from another."""
    own, wanted = ({f.name.lower(): f for f in x.fields} for x in (columns, target))
    found = [f"{x} is missing" for x in wanted if x not in own] + [f"{x} is not in the target" for x in own if x not in wanted]
    for name in own.keys() & wanted.keys():
        a, b = own[name].dataType, wanted[name].dataType
        # Numbers may differ in size, which the database checks; anything else must agree.
        if a != b and not (isinstance(a, T.NumericType) and isinstance(b, T.NumericType)):
            found.append(f"{name} is {a.simpleString()}, the target takes {b.simpleString()}")
    return sorted(found)


def value_misfits(rows: DataFrame, target: T.StructType) -> list[str]:
    """Columns with values that a target refuses: nulls where it takes none, and too long texts. One pass over the rows."""
    own = {x.lower(): x for x in rows.columns}
    checks = {}
    for f in target.fields:
        if f.name.lower() in own:
            column = F.col(own[f.name.lower()])
            if not f.nullable:
                checks[f"{f.name} is null"] = F.count_if(column.isNull())
            if text_length(f):
                checks[f"{f.name} is longer than {text_length(f)} characters"] = F.count_if(F.length(column) > text_length(f))
    if not checks:
        return []
    counts = rows.agg(*[c.alias(str(i)) for i, c in enumerate(checks.values())]).first()
    return [f"{name} in {n} rows" for name, n in zip(checks, counts, strict=True) if n]


def aligned(rows: DataFrame, target: T.StructType) -> DataFrame:
    """The rows with the target's columns, in its order and types."""
    own = {x.lower(): x for x in rows.columns}
    return rows.select(*[F.col(own[f.name.lower()]).cast(f.dataType).alias(f.name) for f in target.fields])
