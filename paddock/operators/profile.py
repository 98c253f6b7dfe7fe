"""Profiles of tables: null counts, types, markers, frequent values, distinct counts, keys.

Each profile scans a table once: all per-column counts are computed in one
aggregate (partial aggregation per task, one small final merge), and the
single result row is unfolded into one row per column afterwards.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.functions.casts import quote_name, sql_literal
from paddock.functions.markers import MARKER


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def _unfold(agg_row: DataFrame, items: Sequence[dict[str, str]]) -> DataFrame:
    """Turn the one-row aggregate into one row per item (each item maps output names to SQL text)."""
    structs = ", ".join("named_struct(" + ", ".join(f"{sql_literal(k)}, {v}" for k, v in it.items()) + ")" for it in items)
    return agg_row.selectExpr(f"inline(array({structs}))")


def column_report(df: DataFrame, table: str | None = None, count: str = "null_count") -> DataFrame:
    """One row per column: [table_name,] column_name, ordinal (1-based), dtype (lower case) and a count.

    ``count`` is ``"null_count"`` (cells that are NULL) or ``"non_null_count"``.
    Zero counts are kept.  The type names come from the analysed schema, with
    no job; the counts from a single aggregate over the table.
    """
    fields = df.schema.fields
    if count == "null_count":
        aggs = [f"count_if({quote_name(f.name)} IS NULL) AS n{i}" for i, f in enumerate(fields)]
    else:
        aggs = [f"count({quote_name(f.name)}) AS n{i}" for i, f in enumerate(fields)]
    row = df.selectExpr(*aggs) if aggs else df.agg(F.count(F.lit(1)).alias("_rows"))
    items = []
    for i, f in enumerate(fields):
        item = {}
        if table is not None:
            item["table_name"] = sql_literal(table)
        item["column_name"] = sql_literal(f.name)
        item["ordinal"] = str(i + 1)
        item["dtype"] = sql_literal(f.dataType.simpleString())
        item[count] = f"CAST(n{i} AS BIGINT)"
        items.append(item)
    if not items:
        return row.where(F.lit(False)).select(
            F.lit(table).alias("table_name"), F.lit("").alias("column_name"), F.lit(0).alias("ordinal"),
            F.lit("").alias("dtype"), F.lit(0).cast("bigint").alias(count),
        )
    return _unfold(row, items)


def null_profile(df: DataFrame) -> DataFrame:
    """column_name and null_count for every column holding at least one NULL."""
    return column_report(df).where(F.col("null_count") > 0).select("column_name", "null_count")


def validate_dataset(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Type name and null count of every column of every table, zeros kept.

    One scan per table; the per-table reports are stacked with ``unionByName``.
    """
    reports = [column_report(df, name) for name, df in tables.items()]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def rows_with_null(df: DataFrame, column: str) -> DataFrame:
    """The rows in which ``column`` is NULL; pushed down to the scan when the column is a stored one."""
    return df.where(_q(column).isNull())


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows; repeatable when ``order_by`` is given (a top-k, not a full sort)."""
    if order_by:
        return df.orderBy(*[_q(c) for c in order_by]).limit(n)
    return df.limit(n)


def marker_counts(df: DataFrame, table: str, marker: str = MARKER) -> DataFrame:
    """For every STRING column: cells exactly equal to the marker, and cells already NULL."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    schema = "table_name string, column_name string, marker_count bigint, null_count bigint"
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(cols):
        aggs.append(f"count_if({quote_name(c)} = {sql_literal(marker)}) AS m{i}")
        aggs.append(f"count_if({quote_name(c)} IS NULL) AS n{i}")
    items = [
        {
            "table_name": sql_literal(table),
            "column_name": sql_literal(c),
            "marker_count": f"CAST(m{i} AS BIGINT)",
            "null_count": f"CAST(n{i} AS BIGINT)",
        }
        for i, c in enumerate(cols)
    ]
    return _unfold(df.selectExpr(*aggs), items)


def approx_distinct(tables: Mapping[str, DataFrame], rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column of every table, in one pass each.

    ``rsd`` is the relative standard deviation; 0.01 keeps every column well
    inside a 5% error.  Values are compared as stored (no case or space
    folding).  Each row is unfolded into (table, column, 64-bit hash of its
    value), so one sketch per column is merged partially inside each task and
    the plan does not grow with the sketch size times the number of columns.
    """
    names, frames = [], []
    for t, df in tables.items():
        cells = []
        for f in df.schema.fields:
            q = quote_name(f.name)
            cells.append(f"named_struct('i', {len(names)}, 'h', CASE WHEN {q} IS NOT NULL THEN xxhash64({q}) END)")
            names.append((len(names), t, f.name))
        frames.append(df.selectExpr(f"inline(array({', '.join(cells)}))"))
    spark = next(iter(tables.values())).sparkSession
    est = union_all(frames).groupBy("i").agg(F.approx_count_distinct("h", rsd).alias("approx_distinct"))
    listing = spark.createDataFrame(names, "i int, table_name string, column_name string")
    return listing.join(est, "i", "left").select(
        "table_name", "column_name", F.coalesce("approx_distinct", F.lit(0)).cast("bigint").alias("approx_distinct")
    )


def top_values(tables: Mapping[str, DataFrame], k: int = 5) -> DataFrame:
    """The ``k`` most frequent values of every STRING column of every table (NULL is not a value).

    Ranked by count descending, then value ascending in code-point order.  The
    text cells of all tables are stacked and counted in one aggregate; the
    rank filter lets Spark keep only the top rows per column inside each task
    before the final shuffle, so a column with many distinct values never
    lands in one task whole.
    """
    frames = []
    for t, df in tables.items():
        cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
        if cols:
            structs = ", ".join(
                f"named_struct('table_name', {sql_literal(t)}, 'column_name', {sql_literal(c)}, 'value', {quote_name(c)})" for c in cols
            )
            frames.append(df.selectExpr(f"inline(array({structs}))"))
    if not frames:
        spark = next(iter(tables.values())).sparkSession
        return spark.createDataFrame([], "table_name string, column_name string, rank int, value string, occurrences bigint")
    counts = (
        union_all(frames)
        .where(F.col("value").isNotNull())
        .groupBy("table_name", "column_name", "value")
        .agg(F.count("*").alias("occurrences"))
    )
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("occurrences").desc(), F.col("value").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("table_name", "column_name", F.col("rank").cast("int"), "value", "occurrences")
    )


def key_uniqueness(df: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Row count, distinct keys, keys on several rows, and keys whose rows differ elsewhere.

    NULL key parts group together.  Two aggregations: distinct whole rows per
    key, then per-key counts; both combine partially before each shuffle.
    """
    others = [c for c in df.columns if c not in keys]
    by_row = df.groupBy(*[_q(k) for k in keys], *[_q(c) for c in others]).agg(F.count("*").alias("_n"))
    by_key = by_row.groupBy(*[_q(k) for k in keys]).agg(F.sum("_n").alias("_rows"), F.count("*").alias("_variants"))
    return by_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count("*").cast("bigint").alias("distinct_keys"),
        F.count_if(F.col("_rows") > 1).cast("bigint").alias("repeated_keys"),
        F.count_if(F.col("_variants") > 1).cast("bigint").alias("conflicting_keys"),
    ).select(F.lit(table).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "row_count", "distinct_keys", "repeated_keys", "conflicting_keys")


def exact_duplicates(df: DataFrame, table: str) -> DataFrame:
    """Rows, distinct rows (every column equal, NULLs equal) and the surplus copies."""
    by_row = df.groupBy(*[_q(c) for c in df.columns]).agg(F.count("*").alias("_n"))
    return by_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count("*").cast("bigint").alias("distinct_rows"),
    ).select(
        F.lit(table).alias("table_name"), "row_count", "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("surplus_rows"),
    )


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
