"""Cleaning and conversion jobs over the scanned tables.

Each job takes a SparkSession and the folder holding the scanned tables and
returns a lazy DataFrame.  None of them shuffles except the profile (a global
aggregate) and the preview (a top-k): scan, one projection, done.

The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.functions.casts import (
    as_date,
    as_double,
    as_int,
    as_text,
    as_timestamp,
    clock_to_timestamp,
    elapsed_millis,
)
from paddock.functions.markers import normalize_nulls, without_marker
from paddock.operators.conform import clean_and_conform
from paddock.operators.contracts import contract
from paddock.operators.profile import null_profile, preview
from paddock.sources.tables import read_table


def results_without_markers(spark: SparkSession, root: str) -> DataFrame:
    """Results with every text cell equal to the marker turned into NULL; nothing else changes."""
    return normalize_nulls(read_table(spark, root, "results"))


def conformed_results(spark: SparkSession, root: str) -> DataFrame:
    """Results with markers removed and columns cast by name to their declared types (ids BIGINT)."""
    return clean_and_conform(read_table(spark, root, "results"), contract("results"))


def unplaced_results(spark: SparkSession, root: str) -> DataFrame:
    """Results whose finishing position is missing once markers are removed and positions typed."""
    r = read_table(spark, root, "results")
    return r.where(as_int("position").isNull()).select(
        "resultId", "raceId", "driverId", without_marker("positionText").alias("positionText"), "statusId"
    )


def results_integer_columns(spark: SparkSession, root: str) -> DataFrame:
    """The integer-valued text columns of results as 32-bit integers."""
    r = read_table(spark, root, "results")
    cols = ["number", "position", "milliseconds", "fastestLap", "rank"]
    return r.select("resultId", *[as_int(c).alias(c) for c in cols])


def duration_and_speed_doubles(spark: SparkSession, root: str) -> DataFrame:
    """Pit stop durations and result lap speeds read as doubles, with the text they came from."""
    p = read_table(spark, root, "pit_stops").select(
        F.lit("pit_stops").alias("source"),
        F.col("raceId").alias("id_a"),
        F.col("driverId").alias("id_b"),
        F.col("stop").alias("id_c"),
        F.col("duration").alias("text"),
        as_double("duration").alias("value"),
    )
    r = read_table(spark, root, "results").select(
        F.lit("results").alias("source"),
        F.col("resultId").alias("id_a"),
        F.lit(None).cast("bigint").alias("id_b"),
        F.lit(None).cast("bigint").alias("id_c"),
        F.col("fastestLapSpeed").alias("text"),
        as_double("fastestLapSpeed").alias("value"),
    )
    return p.unionByName(r)


def driver_codes_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Driver numbers and codes kept as exact text (markers NULL), plus the id as decimal text."""
    d = read_table(spark, root, "drivers")
    return d.select(
        "driverId",
        as_text("driverId").alias("driver_id_text"),
        without_marker("number").alias("number"),
        without_marker("code").alias("code"),
    )


def race_dates(spark: SparkSession, root: str) -> DataFrame:
    """Race date text and the calendar date it states (NULL when impossible or unreadable)."""
    r = read_table(spark, root, "races")
    return r.select("raceId", F.col("date").alias("date_text"), as_date("date").alias("date"))


def driver_birth_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Driver birth dates as timestamps at midnight UTC, exact before 1900 too."""
    d = read_table(spark, root, "drivers")
    return d.select("driverId", F.col("dob").alias("dob_text"), as_timestamp("dob").alias("dob"))


def pit_stop_clock_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Pit stop clock times as timestamps on 1970-01-01 UTC; repeated rows kept."""
    p = read_table(spark, root, "pit_stops")
    return p.select("raceId", "driverId", "stop", F.col("time").alias("time_text"), clock_to_timestamp("time").alias("time"))


def lap_time_millis(spark: SparkSession, root: str) -> DataFrame:
    """Lap time text as whole milliseconds, keeping minute and hour forms; repeated rows kept."""
    lt = read_table(spark, root, "lap_times")
    return lt.select("raceId", "driverId", "lap", F.col("time").alias("time_text"), elapsed_millis("time").alias("millis"))


def results_null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Missing values per column of the cleaned, typed results; columns without any left out."""
    return null_profile(conformed_results(spark, root))


def first_races(spark: SparkSession, root: str) -> DataFrame:
    """The twenty races with the smallest raceId, in raceId order: identity, name, date, start time and link as delivered."""
    races = read_table(spark, root, "races").select("raceId", "year", "round", "circuitId", "name", "date", "time", "url")
    return preview(races, 20, order_by=["raceId"])


# --- DuckDB statements of the same results -------------------------------

def duck_int(c: str, to: str = "INTEGER") -> str:
    """DuckDB text for the integer reading of column ``c``."""
    t = f"trim(CAST({c} AS VARCHAR))"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)$') "
        f"THEN TRY_CAST(regexp_replace({t}, '^([+-]?)([0-9]*)(\\.[0-9]*)?$', '\\10\\2') AS {to}) END"
    )


def duck_double(c: str) -> str:
    t = f"trim({c})"
    return (
        f"CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?$') OR {t} = 'NaN' "
        f"THEN TRY_CAST({t} AS DOUBLE) END"
    )


_ELAPSED = "'^(?:(?:([0-9]+):)?([0-9]+):)?([0-9]+)\\.([0-9]{3})$'"


def duck_elapsed(c: str) -> str:
    def part(i: int) -> str:
        return f"coalesce(TRY_CAST(nullif(regexp_extract({c}, {_ELAPSED}, {i}), '') AS BIGINT), 0)"

    return f"CASE WHEN regexp_matches({c}, {_ELAPSED}) THEN {part(1)}*3600000 + {part(2)}*60000 + {part(3)}*1000 + {part(4)} END"


def duck_marker(c: str) -> str:
    return f"CASE WHEN {c} = '\\N' THEN NULL ELSE {c} END"


NULL_MARKERS_SQL = f"""
SELECT resultId, raceId, driverId, constructorId, {duck_marker('number')} AS number, grid,
       {duck_marker('position')} AS position, {duck_marker('positionText')} AS positionText, positionOrder, points, laps,
       {duck_marker('time')} AS time, {duck_marker('milliseconds')} AS milliseconds, {duck_marker('fastestLap')} AS fastestLap,
       {duck_marker('rank')} AS rank, {duck_marker('fastestLapTime')} AS fastestLapTime,
       {duck_marker('fastestLapSpeed')} AS fastestLapSpeed, statusId
FROM results
"""

CONFORMED_RESULTS_SQL = f"""
SELECT resultId, raceId, driverId, constructorId, {duck_int('number')} AS number, TRY_CAST(grid AS INTEGER) AS grid,
       {duck_int('position')} AS position, {duck_marker('positionText')} AS positionText,
       TRY_CAST(positionOrder AS INTEGER) AS positionOrder, points, TRY_CAST(laps AS INTEGER) AS laps,
       {duck_marker('time')} AS time, {duck_int('milliseconds')} AS milliseconds, {duck_int('fastestLap')} AS fastestLap,
       {duck_int('rank')} AS rank, {duck_marker('fastestLapTime')} AS fastestLapTime,
       {duck_double(duck_marker('fastestLapSpeed'))} AS fastestLapSpeed, statusId
FROM results
"""

UNPLACED_RESULTS_SQL = f"""
SELECT resultId, raceId, driverId, {duck_marker('positionText')} AS positionText, statusId
FROM results WHERE ({duck_int('position')}) IS NULL
"""

RESULTS_INTEGER_COLUMNS_SQL = f"""
SELECT resultId, {duck_int('number')} AS number, {duck_int('position')} AS position,
       {duck_int('milliseconds')} AS milliseconds, {duck_int('fastestLap')} AS fastestLap, {duck_int('rank')} AS rank
FROM results
"""

DURATION_AND_SPEED_DOUBLES_SQL = f"""
SELECT 'pit_stops' AS source, raceId AS id_a, driverId AS id_b, stop AS id_c, duration AS text, {duck_double('duration')} AS value
FROM pit_stops
UNION ALL
SELECT 'results', resultId, NULL, NULL, fastestLapSpeed, {duck_double('fastestLapSpeed')} FROM results
"""

DRIVER_CODES_AS_TEXT_SQL = f"""
SELECT driverId, CAST(driverId AS VARCHAR) AS driver_id_text, {duck_marker('number')} AS number, {duck_marker('code')} AS code
FROM drivers
"""

RACE_DATES_SQL = """
SELECT raceId, date AS date_text,
       TRY_CAST(CASE WHEN regexp_matches(date, '^[0-9]{4}$') THEN date || '-01-01'
                     ELSE regexp_extract(date, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) END AS DATE) AS date
FROM races
"""

LAP_TIME_MILLIS_SQL = f"""
SELECT raceId, driverId, lap, time AS time_text, {duck_elapsed('time')} AS millis FROM lap_times
"""

PIT_STOP_CLOCK_TIMESTAMPS_SQL = """
SELECT raceId, driverId, stop, time AS time_text,
       CASE WHEN regexp_matches(time, '^([0-9]{1,2}):([0-5][0-9]):([0-5][0-9])$')
             AND CAST(regexp_extract(time, '^([0-9]{1,2})', 1) AS INTEGER) <= 23
            THEN TIMESTAMP '1970-01-01 00:00:00' + CAST(time AS INTERVAL) END AS time
FROM pit_stops
"""

DRIVER_BIRTH_TIMESTAMPS_SQL = """
SELECT driverId, dob AS dob_text,
       CAST(TRY_CAST(regexp_extract(dob, '^([0-9]{4}-[0-9]{1,2}-[0-9]{1,2})', 1) AS DATE) AS TIMESTAMP) AS dob
FROM drivers
"""

RESULTS_NULL_PROFILE_SQL = f"""
WITH c AS ({CONFORMED_RESULTS_SQL}),
counts AS (
  SELECT * FROM (UNPIVOT (SELECT
      count(*) FILTER (WHERE resultId IS NULL) AS resultId, count(*) FILTER (WHERE raceId IS NULL) AS raceId,
      count(*) FILTER (WHERE driverId IS NULL) AS driverId, count(*) FILTER (WHERE constructorId IS NULL) AS constructorId,
      count(*) FILTER (WHERE number IS NULL) AS number, count(*) FILTER (WHERE grid IS NULL) AS grid,
      count(*) FILTER (WHERE position IS NULL) AS position, count(*) FILTER (WHERE positionText IS NULL) AS positionText,
      count(*) FILTER (WHERE positionOrder IS NULL) AS positionOrder, count(*) FILTER (WHERE points IS NULL) AS points,
      count(*) FILTER (WHERE laps IS NULL) AS laps, count(*) FILTER (WHERE time IS NULL) AS time,
      count(*) FILTER (WHERE milliseconds IS NULL) AS milliseconds, count(*) FILTER (WHERE fastestLap IS NULL) AS fastestLap,
      count(*) FILTER (WHERE rank IS NULL) AS rank, count(*) FILTER (WHERE fastestLapTime IS NULL) AS fastestLapTime,
      count(*) FILTER (WHERE fastestLapSpeed IS NULL) AS fastestLapSpeed, count(*) FILTER (WHERE statusId IS NULL) AS statusId
    FROM c) ON COLUMNS(*) INTO NAME column_name VALUE null_count))
SELECT column_name, null_count FROM counts WHERE null_count > 0
"""

FIRST_RACES_SQL = "SELECT raceId, year, round, circuitId, name, date, time, url FROM races ORDER BY raceId LIMIT 20"
