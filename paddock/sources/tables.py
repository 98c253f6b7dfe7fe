"""Scanned tables stored as Parquet, one ``<name>.parquet`` per table under a root."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

# The nine motor-racing tables delivered as already-scanned CSV files.
SCANNED_TABLES = (
    "circuits",
    "constructors",
    "status",
    "drivers",
    "races",
    "results",
    "lap_times",
    "pit_stops",
    "qualifying",
)

DELIVERY_LINES = "delivery_lines"


def table_path(root: str, name: str) -> str:
    """Where table ``name`` is stored under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One scanned table.  Lazy: column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(root, name))


def read_tables(spark: SparkSession, root: str, names: Iterable[str] = SCANNED_TABLES) -> dict[str, DataFrame]:
    """Several scanned tables by name, each read lazily."""
    return {name: read_table(spark, root, name) for name in names}
