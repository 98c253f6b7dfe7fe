"""Typed snapshot tables, refresh and export: folder contents, types and laws."""

import math

import pytest
from support import assert_same, duck

from paddock.operators.sinks import publish, table_folders
from paddock.plans import casting, racing, snapshots
from paddock.sources.tables import SCANNED_TABLES


def _types(df):
    return [t for _, t in df.dtypes]


def test_typed_lap_times(spark, sf, tmp_path):
    out = snapshots.typed_lap_times(spark, sf, str(tmp_path))
    assert out.columns == ["raceId", "driverId", "lap", "position", "time_ms", "milliseconds"]
    assert _types(out) == ["bigint", "bigint", "int", "int", "bigint", "int"]
    assert out.count() == duck(sf, "SELECT count(*) FROM lap_times")[1][0][0]
    assert_same(out, sf, snapshots.TYPED_LAP_TIMES_SQL)


def test_typed_pit_stops(spark, sf, tmp_path):
    out = snapshots.typed_pit_stops(spark, sf, str(tmp_path))
    assert out.columns == ["raceId", "driverId", "stop", "lap", "time", "duration_ms", "milliseconds"]
    assert _types(out) == ["bigint", "bigint", "int", "int", "timestamp", "bigint", "int"]
    assert out.count() == duck(sf, "SELECT count(*) FROM pit_stops")[1][0][0]


def test_typed_races_and_drivers(spark, sf, tmp_path):
    races = snapshots.typed_races(spark, sf, str(tmp_path))
    assert _types(races)[:6] == ["bigint", "int", "int", "bigint", "string", "date"]
    assert races.where("fp1_date = '\\\\N' OR time = '\\\\N'").count() == 0
    drivers = snapshots.typed_drivers(spark, sf, str(tmp_path))
    assert drivers.columns == ["driverId", "driverRef", "number", "code", "forename", "surname", "dob", "nationality", "url"]
    assert dict(drivers.dtypes)["dob"] == "timestamp"
    _, raw = duck(sf, "SELECT driverId, forename, surname FROM drivers")
    got = {r.driverId: (r.forename, r.surname) for r in drivers.collect()}
    for i, f, s in raw:
        assert got[i] == (None if f == "\\N" else f, None if s == "\\N" else s)


def test_typed_qualifying(spark, sf, tmp_path):
    out = snapshots.typed_qualifying(spark, sf, str(tmp_path))
    assert out.columns[-3:] == ["q1_ms", "q2_ms", "q3_ms"]
    assert _types(out) == ["bigint"] * 4 + ["int", "int", "string", "string", "string", "bigint", "bigint", "bigint"]


def test_dedup_lap_times(spark, data_dir):
    odd = f"{data_dir}/odd"
    out = snapshots.dedup_lap_times(spark, odd)
    assert_same(out, odd, snapshots.DEDUP_LAP_TIMES_SQL)
    distinct = duck(odd, "SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)")[1][0][0]
    assert out.count() == distinct
    assert out.select("raceId", "driverId", "lap").distinct().count() == distinct


def test_parquet_snapshot_keeps_one_copy_and_old_dates(spark, data_dir, tmp_path):
    sf = f"{data_dir}/sf0.1"
    out = snapshots.parquet_snapshot(spark, sf, str(tmp_path))
    n = duck(sf, "SELECT count(*) FROM drivers")[1][0][0]
    assert out.count() == n
    files = list((tmp_path / "drivers").glob("*.parquet"))
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    back = dict(con.execute(f"SELECT driverId, CAST(dob AS DATE) FROM read_parquet({[str(f) for f in files]})").fetchall())
    _, raw = duck(sf, "SELECT driverId, dob FROM drivers")
    old = 0
    for i, dob in raw:
        if dob != "\\N":
            assert str(back[i]) == dob
            old += dob < "1900"
    assert old > 0


def test_season_partitioned_export(spark, data_dir, tmp_path):
    odd = f"{data_dir}/odd"
    out = snapshots.season_partitioned_export(spark, odd, str(tmp_path))
    distinct = duck(odd, "SELECT count(*) FROM (SELECT DISTINCT * FROM lap_times)")[1][0][0]
    assert sum(r.rows for r in out.collect()) == distinct
    assert any(p.name.startswith("year=") for p in (tmp_path / "lap_times_by_season").iterdir())
    again = snapshots.season_partitioned_export(spark, odd, str(tmp_path))
    assert sum(r.rows for r in again.collect()) == distinct


def test_full_refresh(spark, sf, tmp_path):
    dest = str(tmp_path / "dest")
    out = {r.table_name: r.row_count for r in snapshots.full_refresh(spark, sf, dest).collect()}
    for t in SCANNED_TABLES:
        assert out[t] == duck(sf, f"SELECT count(*) FROM {t}")[1][0][0]
    data_rows = dict(duck(sf, "SELECT regexp_replace(member, '\\.csv$', ''), count(*) FILTER (WHERE line_no > 1 AND line <> '') FROM delivery_lines WHERE member LIKE '%.csv' GROUP BY 1")[1])
    for t, n in data_rows.items():
        assert out[t] == n
    again = {r.table_name: r.row_count for r in snapshots.full_refresh(spark, sf, dest).collect()}
    assert again == out
    assert dict(spark.read.parquet(f"{dest}/pit_stops").dtypes)["time"] == "timestamp"
    assert dict(spark.read.parquet(f"{dest}/driver_standings").dtypes)["driverStandingsId"] == "bigint"


def test_refresh_refuses_overlapping_destination(spark, sf):
    with pytest.raises(ValueError):
        snapshots.full_refresh(spark, sf, sf)


def test_lap_time_consistency(spark, sf):
    assert_same(racing.lap_time_consistency_check(spark, sf), sf, racing.LAP_TIME_CONSISTENCY_CHECK_SQL)


def test_approx_quantiles_within_rank_error(spark, data_dir):
    odd = f"{data_dir}/odd"
    got = {r.raceId: r for r in racing.approx_lap_time_quantiles(spark, odd).collect()}
    _, rows = duck(odd, f"SELECT raceId, {casting.duck_int('milliseconds')} AS ms FROM (SELECT DISTINCT * FROM lap_times)")
    by_race = {}
    for race, ms in rows:
        if ms is not None:
            by_race.setdefault(race, []).append(ms)
    assert set(got) == set(by_race)
    for race, vals in by_race.items():
        vals.sort()
        n = len(vals)
        r = got[race]
        assert r.timed_laps == n
        for q, v in ((0.5, r.p50_ms), (0.9, r.p90_ms), (0.99, r.p99_ms)):
            assert v in vals
            target = math.ceil(q * n)
            lo, hi = vals.index(v) + 1, n - vals[::-1].index(v)
            assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_write_table_keeps_old_instants_for_any_reader(spark, tmp_path):
    import datetime as dt

    import duckdb

    from paddock.functions.casts import as_timestamp
    from paddock.operators.sinks import write_table

    df = spark.createDataFrame([(1, "1500-03-01"), (2, "1896-12-28"), (3, "2001-02-03 04:05:06")], "k int, t string")
    path = write_table(df.select("k", as_timestamp("t").alias("ts")), str(tmp_path), "old")
    back = {r.k: r.ts for r in spark.read.parquet(path).selectExpr("k", "CAST(ts AS STRING) AS ts").collect()}
    assert back == {1: "1500-03-01 00:00:00", 2: "1896-12-28 00:00:00", 3: "2001-02-03 04:05:06"}
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    rows = dict(con.execute(f"SELECT k, ts FROM read_parquet('{path}/*.parquet')").fetchall())
    assert rows[1].replace(tzinfo=None) == dt.datetime(1500, 3, 1)
    assert rows[2].replace(tzinfo=None) == dt.datetime(1896, 12, 28)


def test_snapshot_jobs_match_duckdb(spark, data_dir, tmp_path):
    for d in ("sf0.01", "odd"):
        root = f"{data_dir}/{d}"
        assert_same(snapshots.season_partitioned_export(spark, root, str(tmp_path / d / "e")), root, snapshots.SEASON_PARTITIONED_EXPORT_SQL)
        assert_same(snapshots.full_refresh(spark, root, str(tmp_path / d / "r")), root, snapshots.FULL_REFRESH_SQL)
        assert_same(snapshots.typed_qualifying(spark, root, str(tmp_path / d / "q")), root, snapshots.TYPED_QUALIFYING_SQL)
        assert_same(snapshots.parquet_snapshot(spark, root, str(tmp_path / d / "s")), root, snapshots.PARQUET_SNAPSHOT_SQL)
        assert_same(snapshots.typed_races(spark, root, str(tmp_path / d / "t")), root, snapshots.TYPED_RACES_SQL)
        assert_same(snapshots.typed_drivers(spark, root, str(tmp_path / d / "t")), root, snapshots.TYPED_DRIVERS_SQL)
        assert_same(snapshots.typed_pit_stops(spark, root, str(tmp_path / d / "t")), root, snapshots.TYPED_PIT_STOPS_SQL)


def test_refresh_refuses_an_empty_member_before_any_write(spark, tmp_path):
    import datetime as dt
    import os

    import pytest as _pytest

    at = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up staged lines: one good member and one whose header line is empty.
    lines = spark.createDataFrame(
        [("a.zip", at, "good.csv", 1, "k,v"), ("a.zip", at, "good.csv", 2, "1,x"), ("a.zip", at, "empty.csv", 1, "")],
        "archive string, delivered_at timestamp, member string, line_no long, line string",
    )
    dest = str(tmp_path / "dest")
    with _pytest.raises(ValueError, match="empty"):
        snapshots.refresh({}, lines, dest)
    assert not os.path.exists(dest)


def test_publish_drops_only_its_own_stale_tables(spark, tmp_path):
    dest = tmp_path / "out"
    spark.range(3).write.parquet(str(dest / "someone_elses"))
    publish({"kept": spark.range(4), "dropped": spark.range(5)}, str(dest))
    publish({"kept": spark.range(2)}, str(dest))
    assert table_folders(spark, str(dest)) == ["kept", "someone_elses"]
    assert spark.read.parquet(str(dest / "kept")).count() == 2


def test_publish_refuses_a_destination_inside_a_source(spark, tmp_path, monkeypatch):
    source = str(tmp_path / "in" / "laps.parquet")
    spark.range(3).write.parquet(source)
    tables = {"laps": spark.read.parquet(source)}
    for dest in (source, f"{source}/sub", f"file://{source}/sub", str(tmp_path / "in"), f"{tmp_path}/in/../in/laps.parquet/sub"):
        with pytest.raises(ValueError):
            publish(tables, dest)
    assert publish(tables, str(tmp_path / "elsewhere")).collect()[0].row_count == 3
