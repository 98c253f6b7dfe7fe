"""Typed snapshot tables and the full refresh: clean, cast, write Parquet, read back.

Writes are plain Parquet folders replaced on each run.  The jobs write under
the cluster's shared checkpoint folder unless a destination is given, then
return a lazy read of what was written, so the result shows what any other
reader of the folder sees.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.casts import as_int, elapsed_millis
from paddock.functions.markers import normalize_nulls
from paddock.operators.conform import clean_and_conform
from paddock.operators.contracts import ELAPSED_OVERRIDES, contract, shipped_contracts
from paddock.plans.casting import duck_elapsed, duck_int
from paddock.operators.layout import files_to_read, smallest_draws, write_clustered
from paddock.operators.profile import union_all
from paddock.operators.sinks import check_destination, publish, source_files, source_slot, work_root, write_table
from paddock.sources.delivery import delivered_tables, empty_files
from paddock.sources.tables import DELIVERY_LINES, SCANNED_TABLES, read_table, read_tables


def _write_and_read(spark: SparkSession, df: DataFrame, name: str, dest: str | None, source: str) -> DataFrame:
    folder = dest or work_root(spark, f"typed/{source_slot(source)}")
    path = write_table(df, folder, name)
    return spark.read.parquet(path)


def typed_lap_times_frame(lap_times: DataFrame) -> DataFrame:
    """Lap times cleaned and typed; the lap time as elapsed milliseconds instead of a timestamp."""
    clean = normalize_nulls(lap_times)
    return clean.select(
        "raceId", "driverId", as_int("lap").alias("lap"), as_int("position").alias("position"),
        elapsed_millis("time").alias("time_ms"), as_int("milliseconds").alias("milliseconds"),
    )


def typed_lap_times(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Lap times cleaned and typed, every row kept, written as a Parquet table folder."""
    return _write_and_read(spark, typed_lap_times_frame(read_table(spark, root, "lap_times")), "lap_times", dest, root)


def typed_pit_stops(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Pit stops cleaned and typed: clock time on a fixed date, duration in milliseconds; written as Parquet."""
    c = contract("pit_stops", overrides=ELAPSED_OVERRIDES["pit_stops"])
    typed = clean_and_conform(read_table(spark, root, "pit_stops"), c).withColumnRenamed("duration", "duration_ms")
    return _write_and_read(spark, typed, "pit_stops", dest, root)


def typed_races(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Races cleaned and typed by the declared contract, written as Parquet."""
    return _write_and_read(spark, clean_and_conform(read_table(spark, root, "races"), contract("races")), "races", dest, root)


def typed_drivers(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Drivers cleaned and typed by the declared contract (birth date a UTC timestamp), written as Parquet."""
    return _write_and_read(spark, clean_and_conform(read_table(spark, root, "drivers"), shipped_contracts()["drivers"]), "drivers", dest, root)


def typed_qualifying(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Qualifying cleaned and typed; session times kept as text and added as milliseconds."""
    q = clean_and_conform(read_table(spark, root, "qualifying"), contract("qualifying"))
    typed = q.withColumns({f"{s}_ms": elapsed_millis(s) for s in ("q1", "q2", "q3")})
    return _write_and_read(spark, typed, "qualifying", dest, root)


def dedup_lap_times(spark: SparkSession, root: str) -> DataFrame:
    """Typed lap times with exact repeated rows removed: one row per driver per lap of a race."""
    lt = read_table(spark, root, "lap_times").repartition("raceId", "driverId").distinct()
    return typed_lap_times_frame(lt)


def driver_snapshot_frame(drivers: DataFrame) -> DataFrame:
    return clean_and_conform(drivers, shipped_contracts()["drivers"]).select("driverId", "forename", "surname", "dob")


def parquet_snapshot(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Cleaned drivers written twice to one snapshot folder and read back: one copy, exact pre-1900 instants.

    The second write replaces the first; no session calendar setting is touched
    (the default writes the proleptic Gregorian calendar that every reader uses).
    """
    folder = dest or work_root(spark, f"snapshots/{source_slot(root)}")
    frame = driver_snapshot_frame(read_table(spark, root, "drivers"))
    write_table(frame, folder, "drivers")
    path = write_table(frame, folder, "drivers")
    return spark.read.parquet(path)


def season_partitioned_export(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Cleaned, de-duplicated lap times written as one folder per season; rows per season read back.

    Rows are dealt out by year and race before the write, so a race is written
    by one task and a large season by many.
    """
    folder = f"{dest or work_root(spark, f'exports/{source_slot(root)}')}/lap_times_by_season"
    laps = dedup_lap_times(spark, root)
    years = read_table(spark, root, "races").select("raceId", as_int("year").alias("year"))
    rows = laps.join(years, "raceId", "left")
    rows.repartition("year", "raceId").write.mode("overwrite").partitionBy("year").parquet(folder)
    back = spark.read.parquet(folder)
    return back.groupBy(F.col("year").cast("int").alias("year")).agg(F.count("*").alias("rows"))


def clustered_laps(spark: SparkSession, root: str, dest: str | None = None, files: int = 32) -> DataFrame:
    """Lap times stored so that one race, and one driver's whole career, are each read from few files.

    Returns for either column and each of its values the rows with it and the
    files that a reader of that value has to open.
    """
    dest = dest or work_root(spark, f"clustered/{source_slot(root)}")
    laps = spark.read.parquet(write_clustered(read_table(spark, root, "lap_times"), dest, "lap_times", ["raceId", "driverId"], files))
    return union_all([files_to_read(laps, c).select(F.lit(c).alias("column_name"), "value", "row_count", "files_read") for c in ("raceId", "driverId")])


def sampled_laps(spark: SparkSession, root: str, size: int = 20) -> DataFrame:
    """A repeatable random sample of laps from every season; exact repeats count once."""
    races = read_table(spark, root, "races").select("raceId", F.col("year").cast("int").alias("year"))
    laps = read_table(spark, root, "lap_times").distinct().join(races, "raceId")
    drawn = smallest_draws(laps, ["year"], F.sha2(F.concat_ws("|", "raceId", "driverId", "lap"), 256), size)
    return drawn.select("year", "draw_rank", "raceId", "driverId", "lap", "position", "time", "milliseconds")


def refresh_tables(
    tables: Mapping[str, DataFrame],
    lines: DataFrame | None,
    contracts: Mapping[str, Mapping[str, str]] | None = None,
) -> dict[str, DataFrame]:
    """Every table of one delivery, cleaned and conformed, ready to write.

    ``tables`` are tables already scanned; ``lines`` (optional) are staged
    archive lines whose CSV members become further tables.  Raises, naming the
    table, when a member is empty or a table has no columns, before anything
    is written.
    """
    contracts = shipped_contracts() if contracts is None else contracts
    out: dict[str, DataFrame] = {}
    for name, df in tables.items():
        if not df.columns:
            raise ValueError(f"table {name!r} has no columns")
        out[name] = clean_and_conform(df, contracts.get(name, {}))
    if lines is not None:
        empty = sorted(r.table_name for r in empty_files(lines).select("table_name").distinct().collect())
        if empty:
            raise ValueError(f"empty member for table(s) {', '.join(empty)}: nothing was written")
        for name, df in delivered_tables(lines).items():
            if name in out:
                raise ValueError(f"table {name!r} is delivered twice")
            out[name] = clean_and_conform(df, contracts.get(name, {}))
    return out


def refresh(
    tables: Mapping[str, DataFrame],
    lines: DataFrame | None,
    dest_root: str,
    contracts: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Full refresh: clean, type and publish every table under ``dest_root``; rows per table read back.

    All inputs are validated and all plans resolved before the first write.
    Each table folder is replaced, never appended to, so rerunning after a
    stop or failure leaves exactly one copy of every table.
    """
    sources = source_files(tables) + (lines.inputFiles() if lines is not None else [])
    spark = (next(iter(tables.values())) if lines is None else lines).sparkSession
    check_destination(spark, dest_root, sources)
    prepared = refresh_tables(tables, lines, contracts)
    return publish(prepared, dest_root)


def full_refresh(spark: SparkSession, root: str, dest: str | None = None) -> DataFrame:
    """Daily full refresh of every scanned and archive-delivered table into one destination root."""
    dest = dest or work_root(spark, f"refresh/{source_slot(root)}")
    return refresh(read_tables(spark, root, SCANNED_TABLES), read_table(spark, root, DELIVERY_LINES), dest)


# --- DuckDB statements of the same results -------------------------------

STRATIFIED_LAP_SAMPLE_SQL = """
SELECT CAST(year AS INTEGER) AS year, CAST(draw_rank AS INTEGER) AS draw_rank, raceId, driverId, lap, position, time, milliseconds
FROM (SELECT *, row_number() OVER (PARTITION BY year ORDER BY sha256(raceId || '|' || driverId || '|' || lap)) AS draw_rank
      FROM (SELECT DISTINCT raceId, driverId, lap, position, l.time, milliseconds, year
            FROM lap_times l JOIN (SELECT raceId, year FROM races) USING (raceId)))
WHERE draw_rank <= 20
"""

_LAP_COLUMNS_SQL = (
    "raceId, driverId, CAST(lap AS INTEGER) AS lap, "
    f"{duck_int('position')} AS position, {duck_elapsed('time')} AS time_ms, {duck_int('milliseconds')} AS milliseconds"
)

TYPED_LAP_TIMES_SQL = f"SELECT {_LAP_COLUMNS_SQL} FROM lap_times"

DEDUP_LAP_TIMES_SQL = f"SELECT {_LAP_COLUMNS_SQL} FROM (SELECT DISTINCT * FROM lap_times)"

SEASON_PARTITIONED_EXPORT_SQL = """
SELECT CAST(x.year AS INTEGER) AS year, count(*) AS rows
FROM (SELECT DISTINCT * FROM lap_times) l LEFT JOIN races x USING (raceId) GROUP BY 1
"""

_SCANNED_COUNTS_SQL = " UNION ALL ".join(f"SELECT '{t}' AS table_name, count(*) AS row_count FROM {t}" for t in SCANNED_TABLES)

FULL_REFRESH_SQL = (
    _SCANNED_COUNTS_SQL
    + " UNION ALL SELECT regexp_replace(member, '\\.csv$', '') AS table_name, "
    + "count(*) FILTER (WHERE line_no > 1 AND line <> '') AS row_count FROM delivery_lines WHERE member LIKE '%.csv' GROUP BY 1"
)

TYPED_QUALIFYING_SQL = f"""
SELECT qualifyId, raceId, driverId, constructorId, CAST(number AS INTEGER) AS number, CAST(position AS INTEGER) AS position,
       nullif(q1, '\\N') AS q1, nullif(q2, '\\N') AS q2, nullif(q3, '\\N') AS q3,
       {duck_elapsed('q1')} AS q1_ms, {duck_elapsed('q2')} AS q2_ms, {duck_elapsed('q3')} AS q3_ms
FROM qualifying
"""

PARQUET_SNAPSHOT_SQL = """
SELECT driverId, nullif(forename, '\\N') AS forename, nullif(surname, '\\N') AS surname,
       CAST(TRY_CAST(regexp_extract(dob, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) AS TIMESTAMP) AS dob
FROM drivers
"""

TYPED_RACES_SQL = """
SELECT raceId, CAST(year AS INTEGER) AS year, CAST(round AS INTEGER) AS round, circuitId, nullif(name, '\\N') AS name,
       TRY_CAST(CASE WHEN regexp_matches(date, '^[0-9]{4}$') THEN date || '-01-01'
                     ELSE regexp_extract(date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) END AS DATE) AS date,
       nullif(time, '\\N') AS time, nullif(url, '\\N') AS url,
       nullif(fp1_date, '\\N') AS fp1_date, nullif(fp1_time, '\\N') AS fp1_time,
       nullif(fp2_date, '\\N') AS fp2_date, nullif(fp2_time, '\\N') AS fp2_time,
       nullif(fp3_date, '\\N') AS fp3_date, nullif(fp3_time, '\\N') AS fp3_time,
       nullif(quali_date, '\\N') AS quali_date, nullif(quali_time, '\\N') AS quali_time,
       nullif(sprint_date, '\\N') AS sprint_date, nullif(sprint_time, '\\N') AS sprint_time
FROM races
"""

TYPED_DRIVERS_SQL = """
SELECT driverId, nullif(driverRef, '\\N') AS driverRef, nullif(number, '\\N') AS number, nullif(code, '\\N') AS code,
       nullif(forename, '\\N') AS forename, nullif(surname, '\\N') AS surname,
       CAST(TRY_CAST(regexp_extract(dob, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) AS TIMESTAMP) AS dob,
       nullif(nationality, '\\N') AS nationality, nullif(url, '\\N') AS url
FROM drivers
"""

TYPED_PIT_STOPS_SQL = f"""
SELECT raceId, driverId, CAST(stop AS INTEGER) AS stop, CAST(lap AS INTEGER) AS lap,
       CASE WHEN regexp_matches(time, '^([0-9]{{1,2}}):([0-5][0-9]):([0-5][0-9])$')
             AND CAST(regexp_extract(time, '^([0-9]{{1,2}})', 1) AS INTEGER) <= 23
            THEN TIMESTAMP '1970-01-01 00:00:00' + CAST(time AS INTERVAL) END AS time,
       {duck_elapsed('duration')} AS duration_ms, {duck_int('milliseconds')} AS milliseconds
FROM pit_stops
"""
