"""The history of rows that are delivered again and again, as periods of validity."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F


def row_periods(rows: DataFrame, deliveries: DataFrame, source: str, at: str, row: Sequence[str]) -> DataFrame:
    """When each row of each source was valid: source, ``row``, copies, valid_from and valid_to.

    Every delivery (``source``, ``at``) is complete, so a row that it lacks has
    ended.  A period runs over deliveries in a row that hold the row equally
    often (``copies``).  It begins with the first of them and ends when the
    next delivery comes; ``valid_to`` is NULL while there is none.  Rows of
    deliveries that aren't in ``deliveries`` don't count.
    """
    order = W.partitionBy(source).orderBy(at)
    steps = deliveries.select(source, at, F.row_number().over(order).alias("_step"), F.lead(at).over(order).alias("_next"))
    counts = rows.groupBy(source, at, *row).agg(F.count("*").alias("copies")).join(steps, [source, at])
    same = W.partitionBy(source, *row).orderBy("_step")
    goes_on = (F.lag("_step").over(same) == F.col("_step") - 1) & (F.lag("copies").over(same) == F.col("copies"))
    begun = counts.withColumn("_begins", F.when(goes_on, 0).otherwise(1))
    numbered = begun.withColumn("_period", F.sum("_begins").over(same.rowsBetween(W.unboundedPreceding, 0)))
    periods = numbered.groupBy(source, *row, "_period").agg(
        F.first("copies").alias("copies"), F.min(at).alias("valid_from"), F.max(F.struct("_step", "_next")).alias("last")
    )
    return periods.select(source, *row, "copies", "valid_from", F.col("last._next").alias("valid_to"))


def valid_at(periods: DataFrame, when: dt.datetime) -> DataFrame:
    """The rows as they stood at a time, each as often as it was there."""
    then = periods.where((F.col("valid_from") <= F.lit(when)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(when))))
    return then.withColumn("_copy", F.explode(F.sequence(F.lit(1), "copies"))).drop("_copy", "copies", "valid_from", "valid_to")
