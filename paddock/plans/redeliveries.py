"""What bundles redelivered under the same path tell over time: the history of each row, and running profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.markers import without_marker
from paddock.operators.history import row_periods
from paddock.operators.running import column_profiles, running_profiles
from paddock.operators.sinks import stored
from paddock.plans.bundles import DELIVERY, bundle_lines, deliveries
from paddock.sources.delivery import named_records


def accepted_deliveries(lines: DataFrame) -> DataFrame:
    """archive and delivered_at of every delivery that isn't refused."""
    return deliveries(lines).where(F.size("empty_tables") == 0).select(*DELIVERY)


def bundle_row_history(spark: SparkSession, root: str) -> DataFrame:
    """The periods in which each row of each table of each path was delivered, written as a table and read back.

    A row is the set of its named values, missing ones left out, so columns
    may move or come empty without ending it.
    """
    lines = bundle_lines(spark, root)
    cells = F.zip_with("names", "fields", lambda n, v: F.struct(n.alias("name"), without_marker(v).alias("value")))
    present = F.array_sort(F.filter(cells, lambda c: c["value"].isNotNull()))
    rows = named_records(lines).withColumn("fields", F.transform(present, lambda c: F.concat(c["name"], F.lit("="), c["value"])))
    periods = row_periods(rows, accepted_deliveries(lines), "archive", "delivered_at", ["table_name", "fields"])
    return stored(periods.withColumnRenamed("archive", "path"), "row_history")


def delivery_profiles(lines: DataFrame) -> DataFrame:
    """One stored profile per accepted delivery, table and column."""
    records = named_records(lines, with_headers=True).join(accepted_deliveries(lines), DELIVERY, "left_semi")
    return stored(column_profiles(records, [*DELIVERY, "table_name"]), "profiles")


def bundle_running_profile(spark: SparkSession, root: str) -> DataFrame:
    """After each delivery, the profile of every column over all data delivered so far, from stored profiles alone."""
    running = running_profiles(delivery_profiles(bundle_lines(spark, root)), ["table_name", "column_name"], "delivered_at")
    return running.withColumnRenamed("delivered_at", "profiled_at")
