"""Validation, profiling and integrity jobs over the scanned tables.

Every per-table profile scans its table once; the per-table results (a row per
column or a row per table) are stacked with ``unionByName``, so one Spark job
runs the nine scans side by side.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.operators.conform import cast_failures, checked, clean_and_conform, row_key, typed_from_checked
from paddock.operators.contracts import DECLARED, ELAPSED_OVERRIDES, GRAIN, shipped_contracts
from paddock.operators.profile import (
    approx_distinct,
    column_report,
    exact_duplicates,
    key_uniqueness,
    marker_counts,
    top_values,
    union_all,
    validate_dataset,
)
from paddock.operators.sinks import source_slot, stored, work_root, write_table
from paddock.sources.delivery import find_headers, first_headers
from paddock.sources.tables import DELIVERY_LINES, SCANNED_TABLES, read_table, read_tables


def validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Type name and null count of every column of the tables as delivered (markers are not NULL here)."""
    return validate_dataset(read_tables(spark, root))


def cleaned_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """The scanned tables with markers removed and the shipped contracts applied (ids BIGINT)."""
    contracts = shipped_contracts()
    return {name: clean_and_conform(df, contracts.get(name, {})) for name, df in read_tables(spark, root).items()}


def cleaned_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Type name and missing values of every column after cleaning and typing (markers and failed casts count)."""
    return validate_dataset(cleaned_tables(spark, root))


def conformed_dataset_summary(spark: SparkSession, root: str) -> DataFrame:
    """Every table conformed to its contract: per column its position, type and present values."""
    return union_all([column_report(df, name, count="non_null_count") for name, df in cleaned_tables(spark, root).items()])


def marker_count_report(spark: SparkSession, root: str) -> DataFrame:
    """Missing-value markers and NULL cells per text column of every table as delivered."""
    return union_all([marker_counts(df, name) for name, df in read_tables(spark, root).items()])


def cast_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per table and declared non-text column: present values that their declared cast turns into NULL."""
    contracts = shipped_contracts()
    return union_all([cast_failures(df, name, contracts[name]) for name, df in read_tables(spark, root).items()])


def quarantine_contracts() -> dict[str, dict[str, str]]:
    """Declared types with elapsed times read as milliseconds and pit stop clocks on a fixed date."""
    return shipped_contracts(overrides=ELAPSED_OVERRIDES)


def quarantine_bad_rows(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Split every table into cleanly typed rows and quarantined rows; list each failing cell.

    Clean rows are written typed to ``<dest>/clean/<table>``; quarantined rows
    are written unchanged, with the table name, the row key and the failing
    cells, to ``<dest>/quarantine/<table>``.  The result is read back from the
    quarantine folders: one row per failing cell.
    """
    dest = dest or work_root(spark, f"quarantine/{source_slot(root)}")
    contracts = quarantine_contracts()

    def split(item):
        name, df = item
        c = contracts[name]
        # Conversions run once: both outputs come from the checked rows as written.
        tagged = stored(checked(df, c).withColumn("_bad", F.size("_failed") > 0), f"checked_{name}")
        write_table(typed_from_checked(df, tagged.where(~F.col("_bad")), c), f"{dest}/clean", name)
        held = tagged.where("_bad").select(*[F.col(f"`{n}`") for n in df.columns], "_failed")
        write_table(held.withColumn("_row_key", row_key(GRAIN[name])).withColumn("_table", F.lit(name)), f"{dest}/quarantine", name)
        return name

    with ThreadPoolExecutor(max_workers=4) as pool:
        names = list(pool.map(split, read_tables(spark, root).items()))
    frames = []
    for name in names:
        back = spark.read.parquet(f"{dest}/quarantine/{name}")
        frames.append(
            back.select(F.col("_table").alias("table_name"), F.col("_row_key").alias("row_key"), F.explode("_failed").alias("f")).select(
                "table_name", "row_key", "f.column_name", "f.raw_value"
            )
        )
    return union_all(frames)


def schema_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Columns of every delivered table against its declared contract: match, case_only, missing, extra, undeclared.

    Columns of the scanned tables come from their schemas; those of tables
    delivered in archives from the header of the earliest archive.
    """
    found: dict[str, list[str]] = {name: df.columns for name, df in read_tables(spark, root).items()}
    lines = read_table(spark, root, DELIVERY_LINES)
    for name, hdr in first_headers(find_headers(lines)).items():
        found.setdefault(name, list(hdr.names))
    rows = []
    for table, columns in sorted(found.items()):
        declared = [n for n, _ in DECLARED.get(table, ())]
        if table not in DECLARED:
            rows += [(table, c, i + 1, "undeclared") for i, c in enumerate(columns)]
            continue
        present = set(columns)
        lowered = {}
        for d in declared:
            lowered.setdefault(d.lower(), d)
        covered = set()
        for i, c in enumerate(columns):
            if c in declared:
                rows.append((table, c, i + 1, "match"))
            elif c.lower() in lowered and lowered[c.lower()] not in present:
                rows.append((table, c, i + 1, "case_only"))
                covered.add(lowered[c.lower()])
            else:
                rows.append((table, c, i + 1, "extra"))
        rows += [(table, d, None, "missing") for d in declared if d not in present and d not in covered]
    return spark.createDataFrame(rows, "table_name string, column_name string, ordinal int, state string")


def key_uniqueness_check(spark: SparkSession, root: str) -> DataFrame:
    """Row grain of every table: distinct keys, keys on several rows, and keys whose rows disagree."""
    return union_all([key_uniqueness(df, name, GRAIN[name]) for name, df in read_tables(spark, root).items()])


def exact_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows repeated exactly in every table, including the staged archive lines."""
    tables = read_tables(spark, root, (*SCANNED_TABLES, DELIVERY_LINES))
    return union_all([exact_duplicates(df, name) for name, df in tables.items()])


# References from child columns to the id column of the same name in the parent table.
REFERENCES = (
    ("races", "circuitId", "circuits"),
    ("results", "raceId", "races"),
    ("results", "driverId", "drivers"),
    ("results", "constructorId", "constructors"),
    ("results", "statusId", "status"),
    ("lap_times", "raceId", "races"),
    ("lap_times", "driverId", "drivers"),
    ("pit_stops", "raceId", "races"),
    ("pit_stops", "driverId", "drivers"),
    ("qualifying", "raceId", "races"),
    ("qualifying", "driverId", "drivers"),
    ("qualifying", "constructorId", "constructors"),
)


def orphan_reference_check(spark: SparkSession, root: str) -> DataFrame:
    """Per reference: child rows and distinct values pointing at ids missing from the parent table.

    Child rows are counted per id first, so an id that holds a large share of
    them is one row by the time it meets the parent table.
    """
    tables = read_tables(spark, root)
    frames = []
    for child, column, parent in REFERENCES:
        ids = tables[parent].select(F.col(column).alias("_id")).where(F.col("_id").isNotNull())
        values = tables[child].select(F.col(column).alias("_id")).where(F.col("_id").isNotNull())
        orphans = values.groupBy("_id").count().join(ids, "_id", "left_anti")
        frames.append(
            orphans.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("orphan_rows"), F.count("*").alias("orphan_values")).select(
                F.lit(f"{child}.{column}").alias("child"), F.lit(f"{parent}.{column}").alias("parent"), "orphan_rows", "orphan_values"
            )
        )
    return union_all(frames)


def approx_distinct_profile(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct values of every column of every table, one pass per table.

    The tables' cells are stacked first, so all the sketches come from one
    aggregate instead of one small job per table.
    """
    tables = read_tables(spark, root, (*SCANNED_TABLES, DELIVERY_LINES))
    return approx_distinct(tables)


def top_values_profile(spark: SparkSession, root: str) -> DataFrame:
    """The five most frequent values of every text column of every table, markers included."""
    return top_values(read_tables(spark, root))


# --- DuckDB statements of the same results -------------------------------

EXACT_DUPLICATE_ROWS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS distinct_rows, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS surplus_rows"
    for t in (*SCANNED_TABLES, DELIVERY_LINES)
)

KEY_UNIQUENESS_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{','.join(k)}' AS key_columns, "
    f"(SELECT count(*) FROM {t}) AS row_count, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(k)} FROM {t})) AS distinct_keys, "
    f"(SELECT count(*) FROM (SELECT {', '.join(k)} FROM {t} GROUP BY ALL HAVING count(*) > 1)) AS repeated_keys, "
    f"(SELECT count(*) FROM (SELECT {', '.join(k)} FROM (SELECT DISTINCT * FROM {t}) GROUP BY ALL HAVING count(*) > 1)) AS conflicting_keys"
    for t, k in GRAIN.items()
)

ORPHAN_REFERENCE_CHECK_SQL = " UNION ALL ".join(
    f"SELECT '{child}.{col}' AS child, '{parent}.{col}' AS parent, count(*) AS orphan_rows, count(DISTINCT {col}) AS orphan_values "
    f"FROM {child} WHERE {col} IS NOT NULL AND {col} NOT IN (SELECT {col} FROM {parent} WHERE {col} IS NOT NULL)"
    for child, col, parent in REFERENCES
)
