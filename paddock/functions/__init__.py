"""Column functions: tolerant conversions and marker handling."""

from paddock.functions.casts import (
    as_bigint,
    as_date,
    as_double,
    as_int,
    as_local_datetime,
    as_text,
    as_timestamp,
    clock_on_date,
    clock_seconds,
    clock_to_timestamp,
    elapsed_millis,
)
from paddock.functions.markers import MARKER, is_marker, normalize_nulls, without_marker

__all__ = [
    "MARKER",
    "as_bigint",
    "as_date",
    "as_double",
    "as_int",
    "as_local_datetime",
    "as_text",
    "as_timestamp",
    "clock_on_date",
    "clock_seconds",
    "clock_to_timestamp",
    "elapsed_millis",
    "is_marker",
    "normalize_nulls",
    "without_marker",
]
