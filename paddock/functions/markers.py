"""Missing-value markers.

Source files write a missing value as the two characters backslash and
capital N.  Only a whole cell equal to a marker is missing: ``x\\N`` or a
marker with surrounding space is ordinary text.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.functions.casts import quote_name, sql_literal

MARKER = "\\N"


def is_marker(c: Column | str, markers: Iterable[str] = (MARKER,)) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.isin(list(markers))


def without_marker(c: Column | str, markers: Iterable[str] = (MARKER,)) -> Column:
    """The cell, or NULL where it is exactly a marker."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(list(markers)) | col.isNull(), col)


def normalize_nulls(df: DataFrame, markers: Iterable[str] = (MARKER,)) -> DataFrame:
    """Turn every STRING cell exactly equal to a marker into NULL.

    Other columns, column names, order and types are unchanged; it keeps the
    row count and applying it twice equals applying it once.  One projection
    over the input, so it fuses with the scan and whatever follows.
    """
    listed = ", ".join(sql_literal(m) for m in markers)
    exprs = []
    changed = False
    for f in df.schema.fields:
        q = quote_name(f.name)
        if isinstance(f.dataType, StringType):
            exprs.append(f"CASE WHEN {q} IN ({listed}) THEN NULL ELSE {q} END AS {q}")
            changed = True
        else:
            exprs.append(q)
    return df.selectExpr(*exprs) if changed else df
