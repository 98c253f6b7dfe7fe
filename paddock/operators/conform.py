"""Conforming tables to contracts, and finding the cells that do not conform."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from paddock.functions.casts import CONVERTER_TYPES, convert_sql, quote_name, sql_literal
from paddock.functions.markers import MARKER, normalize_nulls


def _q(name: str) -> Column:
    return F.col(f"`{name}`")


def conform(df: DataFrame, contract: Mapping[str, str]) -> DataFrame:
    """Cast, by exact (case-sensitive) name, the columns the contract declares.

    Extra columns are kept, declared columns the table lacks are skipped, and
    the table's column order is kept.  A value that cannot be read becomes
    NULL and its row stays.  One projection, fused with the scan.
    """
    fields = df.schema.fields
    if not any(f.name in contract for f in fields):
        return df
    exprs = []
    for f in fields:
        q = quote_name(f.name)
        if f.name in contract:
            exprs.append(f"{convert_sql(f.name, contract[f.name], f.dataType.simpleString())} AS {q}")
        else:
            exprs.append(q)
    return df.selectExpr(*exprs)


def clean_and_conform(df: DataFrame, contract: Mapping[str, str]) -> DataFrame:
    """Markers to NULL, then the contract's casts (the order matters: a marker never fails a cast)."""
    return conform(normalize_nulls(df), contract)


def conform_dataset(tables: Mapping[str, DataFrame], contracts: Mapping[str, Mapping[str, str]]) -> dict[str, DataFrame]:
    """Clean and conform every table with its contract; tables without one only lose their markers."""
    return {name: clean_and_conform(df, contracts.get(name, {})) for name, df in tables.items()}


def checked(df: DataFrame, contract: Mapping[str, str]) -> DataFrame:
    """The raw columns, each declared non-text column converted once (``__typed_<i>``), and ``_failed``.

    ``_failed`` lists (column_name, raw_value) for every cell that is present
    (not NULL, not the marker) but whose conversion gives NULL.  The converted
    values are computed in one projection and referenced by name afterwards,
    so each cell is converted once however often it is used.
    """
    fields = df.schema.fields
    types = {f.name: f.dataType.simpleString() for f in fields}
    declared = [
        (i, f.name, contract[f.name]) for i, f in enumerate(fields)
        if f.name in contract and CONVERTER_TYPES[contract[f.name]] != "string"
    ]
    typed = df.selectExpr(
        *[quote_name(f.name) for f in fields],
        *[f"{convert_sql(name, kind, types[name])} AS __typed_{i}" for i, name, kind in declared],
    )
    marker = sql_literal(MARKER)
    structs = ", ".join(
        f"named_struct('column_name', {sql_literal(name)}, 'raw_value', CAST({quote_name(name)} AS STRING), "
        f"'failed', {quote_name(name)} IS NOT NULL AND CAST({quote_name(name)} AS STRING) <> {marker} AND __typed_{i} IS NULL)"
        for i, name, _ in declared
    )
    if not declared:
        return typed.withColumn("_failed", F.array().cast("array<struct<column_name:string,raw_value:string>>"))
    failed = f"transform(filter(array({structs}), c -> c.failed), c -> named_struct('column_name', c.column_name, 'raw_value', c.raw_value))"
    return typed.withColumn("_failed", F.expr(failed))


def typed_from_checked(df: DataFrame, checked_df: DataFrame, contract: Mapping[str, str]) -> DataFrame:
    """The conformed table from ``checked`` output: converted values, markers NULL, source order."""
    exprs = []
    marker = sql_literal(MARKER)
    for i, f in enumerate(df.schema.fields):
        q = quote_name(f.name)
        kind = contract.get(f.name)
        if kind is not None and CONVERTER_TYPES[kind] != "string":
            exprs.append(f"__typed_{i} AS {q}")
        elif isinstance(f.dataType, StringType):
            exprs.append(f"CASE WHEN {q} = {marker} THEN NULL ELSE {q} END AS {q}")
        else:
            exprs.append(f"{convert_sql(f.name, kind, f.dataType.simpleString()) if kind else q} AS {q}")
    return checked_df.selectExpr(*exprs)


def cast_failures(df: DataFrame, table: str, contract: Mapping[str, str]) -> DataFrame:
    """Per declared non-text column with failures: count, distinct count and the smallest failing text.

    One scan of the table: each row is unfolded into its failing cells only
    (``explode_outer`` keeps Spark from re-evaluating the conversions in an
    inferred filter), counted per distinct failing value with a hash
    aggregate, then summarised per column over the distinct values.
    """
    cells = checked(df, contract).select(F.explode_outer("_failed").alias("c")).where(F.col("c").isNotNull())
    per_value = cells.groupBy(F.col("c.column_name").alias("column_name"), F.col("c.raw_value").alias("value")).agg(
        F.count("*").alias("n")
    )
    return per_value.groupBy("column_name").agg(
        F.sum("n").alias("failures"), F.count("*").alias("distinct_failures"), F.min("value").alias("example")
    ).select(F.lit(table).alias("table_name"), "column_name", "failures", "distinct_failures", "example")


def row_key(columns: tuple[str, ...]) -> Column:
    """The grain columns of a row as text joined by ``|``."""
    return F.concat_ws("|", *[F.coalesce(_q(c).cast("string"), F.lit("")) for c in columns])
