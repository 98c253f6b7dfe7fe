"""Clustered snapshots and repeatable samples: choosing where rows go, and which ones, by their values alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from paddock.functions.casts import quote_name
from paddock.operators.sinks import write_table

LEVELS = 6  # each column's values are dealt into 2**LEVELS ranges of about as many rows


def curve_position(df: DataFrame, columns: Sequence[str]) -> Column:
    """A row's place on a space-filling curve over several columns.

    Each column gives the number of its value's range; the bits of these
    numbers are interleaved, so that rows near each other on the curve are
    near each other in every column.  Ranges follow the rows, so a very common
    value doesn't crowd out the others.  A NULL is in the first range.
    """
    parts = 1 << LEVELS
    shares = F.array(*[F.lit(i / parts) for i in range(1, parts)])
    bounds = df.agg(*[F.percentile_approx(quote_name(c), shares, 1000).alias(f"b{i}") for i, c in enumerate(columns)]).first()
    place = F.lit(0)
    for i, c in enumerate(columns):
        edges = sorted(set(bounds[i] or []))
        number = F.coalesce(F.size(F.filter(F.array(*map(F.lit, edges)), lambda b: b < F.col(quote_name(c)))), F.lit(0)) if edges else F.lit(0)
        number = F.greatest(number, F.lit(0))
        for bit in range(LEVELS):
            place = place + F.shiftleft(F.shiftright(number, bit).bitwiseAND(1), bit * len(columns) + i)
    return place


def write_clustered(df: DataFrame, root: str, name: str, columns: Sequence[str], files: int) -> str:
    """Write a snapshot of about ``files`` files, replacing it, so that filters on any of ``columns`` skip most of them.

    Readers need do nothing: Parquet keeps each file's smallest and largest
    values, and Spark skips files whose values can't match.
    """
    ordered = df.withColumn("_place", curve_position(df, columns))
    dealt = ordered.repartitionByRange(files, "_place", *columns, F.xxhash64(*map(quote_name, df.columns)))
    return write_table(dealt.sortWithinPartitions("_place", *columns).drop("_place"), root, name)


def files_to_read(stored: DataFrame, column: str) -> DataFrame:
    """Per value of a column of a stored table: value, row_count, and files_read, how many files may hold it."""
    values = stored.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count("*").alias("row_count"))
    ranges = stored.groupBy(F.input_file_name().alias("file")).agg(F.min(column).alias("low"), F.max(column).alias("high"))
    found = values.join(F.broadcast(ranges), (F.col("value") >= F.col("low")) & (F.col("value") <= F.col("high")))
    return found.groupBy("value", "row_count").agg(F.count("*").alias("files_read"))


def smallest_draws(df: DataFrame, by: Sequence[str], draw: Column, size: int) -> DataFrame:
    """A random sample of ``size`` rows of each group: those with the smallest draws, ranked from 1 in ``draw_rank``.

    ``draw`` is a hash of what identifies a row, so the sample doesn't depend on
    how the rows are split or ordered, and samples of parts, put together and
    drawn from again, give the sample of the whole.  Each task drops what can't
    be among the smallest before anything is shuffled.
    """
    order = W.partitionBy(*by).orderBy("_draw")
    return df.withColumn("_draw", draw).withColumn("draw_rank", F.row_number().over(order)).where(F.col("draw_rank") <= size).drop("_draw")
